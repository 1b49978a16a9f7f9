"""Readers and writers: table folders, CSV exports, workbooks and JDBC."""
