"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEED_TABLES = (
    "loan_applications",
    "previous_application",
    "bureau",
    "bureau_balance",
    "bureau_debt_history",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_from_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, root: str, sql: str, rel: float = 1e-9) -> int:
    """Assert equal bags of rows (columns in order); return the row count."""
    s_cols, s_rows = rows_from_spark(spark_df)
    d_cols, d_rows = duck_rows(root, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    # sort on non-float columns first so float noise cannot reorder rows
    float_cols = {
        i for i in range(len(s_cols)) if any(isinstance(r[i], float) for r in s_rows + d_rows)
    }
    key_idx = [i for i in range(len(s_cols)) if i not in float_cols] + sorted(float_cols)

    def key(row):
        return _sort_key(tuple(row[i] for i in key_idx))

    s_sorted = sorted(s_rows, key=key)
    d_sorted = sorted(d_rows, key=key)
    for s_row, d_row in zip(s_sorted, d_sorted):
        for c, a, b in zip(s_cols, s_row, d_row):
            assert same_value(a, b, rel=rel), (c, s_row, d_row)
    return len(s_rows)
