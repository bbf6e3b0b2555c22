"""Comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import math
from importlib import resources

import duckdb

TABLES = ("impact_items", "event_items", "appeal_records", "stac_collections", "hazard_taxonomy",
          "hazard_labels", "countries", "exchange_rates")


def reference_sql(name):
    return resources.files("hazardscope.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + "|".join(str(_norm(x)) for x in v) + "]"
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, folder, sql, columns=None):
    cols, expected = duckdb_rows(folder, sql)
    columns = columns or spark_df.columns
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    if cols != list(columns):
        idx = [cols.index(c) for c in columns]
        expected = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalise(got), normalise(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; only in Spark: {sorted(gs - es, key=_key)[:5]}; "
            f"only expected: {sorted(es - gs, key=_key)[:5]}")
    return len(g)
