"""Comparison helpers: Spark results against the same results computed by DuckDB SQL."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("customer_master", "order_history", "customer_rows", "order_rows", "feed_files", "kpi_summary")


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((0, "") if v is None else (1, str(norm(v))) for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-6):
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con, sql, key_cols=None):
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want_raw]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key_cols:
        kidx = [cols.index(c) for c in key_cols]
        got.sort(key=lambda r: key([r[i] for i in kidx]))
        want.sort(key=lambda r: key([r[i] for i in kidx]))
    else:
        got.sort(key=key)
        want.sort(key=key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert same_value(a, b), f"column {c}: {a!r} != {b!r} in {g} vs {w}"


def plain_upsert(stored, batch, ordered):
    """Mobile per customer after the batch, by the rules one after the other; ``batch`` is in order."""
    last = {}
    for place, (customer, mobile) in enumerate(batch):
        last[customer] = (place, mobile)
    owner = {m: c for c, m in stored.items()}
    claims = {}
    for customer, (_, mobile) in sorted(last.items(), key=lambda x: x[1]):
        if stored.get(customer) != mobile and stored.get(customer) not in ordered and mobile not in claims:
            claims[mobile] = customer
    wanted = {c: m for m, c in claims.items()}

    def applies(customer, seen=()):
        if customer in seen or customer not in wanted:
            return False
        holder = owner.get(wanted[customer])
        return holder is None or applies(holder, (*seen, customer))

    return stored | {c: m for c, m in wanted.items() if applies(c)}
