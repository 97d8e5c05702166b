"""The shop's named reports and report jobs.

Every public report is a function ``report(spark, tables_dir) -> DataFrame`` that reads the raw shop
tables from ``tables_dir`` and returns a lazy result. Modules keep, beside each report, a DuckDB SQL
statement (``<REPORT>_SQL``) stating the same result over the raw tables; the test suite runs both and
compares them.
"""
