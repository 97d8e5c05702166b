"""Order-insensitive comparison of Spark and DuckDB results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (int, Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, (datetime, date, str)):
        return value
    return str(value)


def canon_rows(rows):
    return Counter(tuple(canon(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_con, sql):
    got = [tuple(r) for r in spark_df.collect()]
    cur = duck_con.execute(sql)
    want = cur.fetchall()
    want_cols = [d[0] for d in cur.description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in want_cols], (spark_df.columns, want_cols)
    g, w = canon_rows(got), canon_rows(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return len(got)
