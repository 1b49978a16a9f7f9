"""retail_mart: Spark jobs that load retail order lines into a star schema
and answer profitability questions over it.

Sub-packages:

* ``sources``   readers and writers: CSV exports, workbooks, JDBC, tables.
* ``functions`` column expressions shared by the operators.
* ``operators`` DataFrame -> DataFrame steps: cleaning, de-duplication,
  star schema, quality checks, reports, measures and statistics.
* ``plans``     end-to-end jobs that chain operators over a table folder.
* ``streaming`` incremental versions of the load and the monthly trend.
"""

__version__ = "0.1.0"
