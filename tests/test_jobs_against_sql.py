"""Every job with a plain-SQL statement returns the same rows as DuckDB
running that statement over the same tables: the small scale, and the
copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from compare import assert_same_rows
from retail_mart.operators.star import UpsertConflictError
from retail_mart.plans import expected_sql as X
from retail_mart.plans import jobs

PAIRS = [
    (name[: -len("_SQL")].lower(), getattr(X, name))
    for name in sorted(dir(X))
    if name.endswith("_SQL") and not name.startswith("_") and name not in ("STAGING_SELECT", "FACT_SELECT")
]
ORDERED = {"category_report", "category_verification", "category_summary", "subcategory_summary", "monthly_trend",
           "loss_makers"}


def test_every_statement_has_a_job():
    assert PAIRS
    for name, _ in PAIRS:
        assert hasattr(jobs, f"{name}_job"), name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, tables, scale, name, sql):
    folder = os.path.join(tables, scale)
    if (name, scale) == ("upsert_customers", "odd"):  # NULL names beside real ones: two rows for one customer
        with pytest.raises(UpsertConflictError):
            jobs.upsert_customers_job(spark, folder)
        return
    df = getattr(jobs, f"{name}_job")(spark, folder)
    assert_same_rows(df, sql, folder)
    if name in ORDERED:
        assert_same_rows(df, sql, folder, ordered=True)
