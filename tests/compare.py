"""Frame comparison used by the tests: order-insensitive, tolerant on floats."""

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("card_txn", "txn_scores", "txn_csv_lines", "fp_cost_scenarios")


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if isinstance(x, str) else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, ordered=False, rel=1e-9):
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(spark_cols, a, b):
            assert same_value(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
