"""Operators on small rows built here, including hot keys split over many partitions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hazardscope.functions.codes import corr_id_date, last_code, quantity, source_from_file_name
from hazardscope.functions.timeparse import parse_iso_utc
from hazardscope.operators import estimates as E
from hazardscope.operators import events as V
from hazardscope.operators.catalog import repaired_link
from hazardscope.operators.ordered import ordered_scan

KEY = ["source", "country", "hazard", "impact_type"]


def series_df(spark, rows):
    data = [("s", "c", "h", "t", f"i{k}", dt.date(y, 1, 1), None if q is None else float(q))
            for k, (y, q) in enumerate(rows)]
    return spark.createDataFrame(data, "source string, country string, hazard string, impact_type string, "
                                       "id string, date date, quantity double")


# Hand-worked cases: rows as (year, quantity) and the expected count, timeframe and estimates.
CASES = [
    ([(2000, 100), (2003, 50), (2007, 30), (2011, 20), (2015, 10), (2019, 5)], 6, 20, [35, 35, 50, 75, 100]),
    ([(2010, 7.5)], 1, 1, [7.5] * 5),
    ([(2010, 7.5), (2010, 2)], 2, 1, [4, 7, 7, 7, 7]),
    ([(2000, 10), (2004, 4), (2009, None)], 3, 10, [7, 7, 7, 10, 10]),
    ([(2000, 10), (2001, 6), (2005, 6), (2009, 1)], 4, 10, [5, 5, 8, 10, 10]),
    ([(2000, -1), (2003, -2)], 2, 4, [-1, -1, -1, -1, -1]),
    ([(2000, None), (2001, None)], 2, 2, [None] * 5),
]


@pytest.mark.parametrize("rows,count,timeframe,expected", CASES)
def test_estimator_cases(spark, rows, count, timeframe, expected):
    for rp in (E.return_periods(series_df(spark, rows), KEY),
               E.periods_from_summary(E.summarize_series(series_df(spark, rows), KEY))):
        r = rp.first()
        assert (r["impact_count"], r["timeframe"]) == (count, timeframe)
        assert [r[f"rp_{p}"] for p in E.PERIODS] == expected


def brute_estimates(rows):
    n = len(rows)
    years = [y for y, _ in rows]
    t = max(years) - min(years) + 1
    qs = sorted((q for _, q in rows if q is not None), reverse=True)
    if n == 1:
        return [rows[0][1]] * 5
    out = []
    for p in E.PERIODS:
        take = qs if p == 1 else qs[:min(max(1, t // p), n)]
        out.append(None if not take else float(math.trunc(sum(take) / len(take))))
    return out


def test_hot_series_estimates_match_brute_force(spark):
    rng = random.Random(5)
    # One hot series of 3,000 rows (with repeats and nulls) and small ones around it.
    rows = [(rng.randint(1960, 2025), rng.choice([None, float(rng.randint(0, 400)) / 4])) for _ in range(3000)]
    rows += [(2001, 8.0)] * 50
    df = series_df(spark, rows).repartition(24)
    for rp in (E.return_periods(df, KEY, salts=7), E.impact_return_periods_from_series(df, salts=7)):
        r = rp.first()
        assert [r[f"rp_{p}"] for p in E.PERIODS] == brute_estimates(rows)


def brute_scan(rows, gap):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for k, g in groups.items():
        g.sort(key=lambda r: (r[1], r[2]))
        breaks, prev = 0, None
        for pos, r in enumerate(g, start=1):
            if prev is not None and (r[1] - prev) >= gap:
                breaks += 1
            out[r[2]] = (pos, prev, breaks)
            prev = r[1]
    return out


def test_ordered_scan_splits_hot_key(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rng = random.Random(11)
        base = dt.datetime(2021, 1, 1)
        rows = []
        for i in range(2000):
            key = "hot" if i < 1700 else rng.choice(["a", "b", None])
            t = base + dt.timedelta(hours=rng.randint(0, 24 * 400), microseconds=rng.choice([0, 1]))
            rows.append((key, t, f"id{i:05d}"))
        df = spark.createDataFrame(rows, "k string, t timestamp, id string")
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        gap = 3 * 86_400_000_000
        out = ordered_scan(df, ["k"], [F.col("t"), F.col("id")], time_col="t", break_micros=gap)
        got = {r["id"]: (r["_pos"], r["_prev_time"], r["_breaks"]) for r in out.collect()}
        expected = brute_scan(rows, dt.timedelta(microseconds=gap))
        assert got == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_hot_key_really_spans_partitions(spark):
    rows = [("hot", dt.datetime(2021, 1, 1) + dt.timedelta(minutes=i), f"{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t timestamp, id string")
    ranged = df.repartitionByRange(16, "k", "t", "id").select(F.spark_partition_id().alias("p")).distinct()
    assert ranged.count() > 1


def test_episode_boundary_cases(spark):
    # Hand-worked episode boundaries: under seven days joins, exactly seven days splits.
    rows = [("e1", "Flood", "2021-01-01 12:00:00"), ("e2", "Flood", "2021-01-08 11:59:59"),
            ("e3", "Flood", "2021-01-15 11:59:59"), ("e4", "Flood", "2021-01-15 11:59:59"),
            ("e5", "Drought", "2021-01-12 00:00:00"), ("e6", None, "2021-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "id string, hazard string, t string").select(
        F.lit("moz").alias("region"), "hazard", "id", F.to_timestamp("t").alias("event_time"),
        F.lit(None).cast("timestamp").alias("fetched_at"))
    got = {r["id"]: (r["delta_sd"], r["event_group"]) for r in V.sessionize(df, ["region", "hazard"]).collect()}
    assert got == {"e1": (0, 0), "e2": (6, 0), "e3": (7, 1), "e4": (0, 1), "e5": (0, 0), "e6": (0, 0)}


def test_column_rules(spark):
    df = spark.createDataFrame(
        [("emdat_impacts_p1.csv", "20210315-MOZ-FL-1", ["MOZ", "AGO"], " 12.5 ", "2021-03-16T16:49:10+02:00"),
         ("_impacts_p1.csv", "20210230-X", None, "46d", "2021-03-16"),
         ("gdacs_x", "99999999-20200101", [], "NaN", "16/03/2021"),
         ("pdc", None, ["X"], "1e3", "2021-03-16 01:02:03.5Z")],
        "f string, c string, codes array<string>, v string, t string")
    got = df.select(source_from_file_name("f").alias("s"), corr_id_date("c").alias("d"), last_code("codes").alias("k"),
                    quantity("v").alias("q"), parse_iso_utc("t").alias("t")).collect()
    assert [r["s"] for r in got] == ["emdat", "desinventar", "gdacs", "pdc"]
    assert [r["d"] for r in got] == [dt.date(2021, 3, 15), None, None, None]
    assert [r["k"] for r in got] == ["AGO", "unknown", "unknown", "X"]
    assert [r["q"] for r in got] == [12.5, None, None, 1000.0]
    assert [r["t"] for r in got] == [dt.datetime(2021, 3, 16, 14, 49, 10), dt.datetime(2021, 3, 16), None,
                                     dt.datetime(2021, 3, 16, 1, 2, 3, 500000)]


def test_link_repair(spark):
    df = spark.createDataFrame([("https://h/collections/x",), ("https://h/a/stac",), ("a/b",), (None,)], "h string")
    assert [r[0] for r in df.select(repaired_link("h")).collect()] == [
        "https://h/stac/collections/x", "https://h/a/stac", "a/b/stac", None]


def test_picked_hazard_code(spark):
    df = spark.createDataFrame([(["EQ", "MH0600"],), (["ZZ9999", "FL"],), (["EQ", "FL"],), ([],), (None,)],
                               "c array<string>")
    assert [r[0] for r in df.select(V.picked_hazard_code("c")).collect()] == ["MH0600", "ZZ9999", "EQ", None, None]


def test_connected_components_long_chain(spark):
    from hazardscope.operators.graph import connected_components

    # A chain of 300 nodes through 299 two-member groups, a star, and isolated nodes.
    chain = [(f"n{i:04d}", f"g{i}") for i in range(299)] + [(f"n{i + 1:04d}", f"g{i}") for i in range(299)]
    star = [(f"s{i}", "hub") for i in range(20)]
    members = spark.createDataFrame(chain + star, "id string, run string")
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(300)] + [(f"s{i}",) for i in range(20)]
                                  + [("lonely",), ("alone",)], "id string")
    got = {r["id"]: r["cluster_id"] for r in connected_components(spark, nodes, members).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(300))
    assert all(got[f"s{i}"] == "s0" for i in range(20))
    assert got["lonely"] == "lonely" and got["alone"] == "alone"


def test_rules_do_not_depend_on_session_zone(spark, odd):
    from hazardscope.plans import appeal_jobs as AJ
    from hazardscope.plans import event_jobs as EJ

    def snapshot():
        a = sorted((r["id"], r["start_datetime"].isoformat()) for r in AJ.filtered_appeals(spark, odd).collect())
        e = sorted(r["id"] for r in EJ.land_event_items(spark, odd).collect())
        return a, e

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(utc[0]) == len(other[0]) and utc[1] == other[1]


def test_legacy_table_and_flatten(spark):
    from pyspark.sql.types import ArrayType, StringType, StructField, StructType

    from hazardscope.functions.pyliteral import decode_legacy_table
    from hazardscope.operators.catalog import flatten_properties

    detail = StructType([StructField("type", StringType()), StructField("unit", StringType())])
    # Made-up legacy cells, including malformed and non-list text.
    df = spark.createDataFrame([
        ("['MOZ', 'AGO']", "{'type': \"None d'eux\", 'unit': None}"),
        ("MOZ", "{'type': 'x'"),
        (None, None),
        ("[]", "{'type': 'death', 'unit': 'count'}"),
    ], "codes string, detail string")
    out = decode_legacy_table(df, {"codes": ArrayType(StringType()), "detail": detail}).collect()
    assert [r["codes"] for r in out] == [["MOZ", "AGO"], [], [], []]
    assert [tuple(r["detail"]) for r in out] == [("None d'eux", None), (None, None), (None, None), ("death", "count")]
    items = spark.createDataFrame([("i1", "c1", ("p", "inner-id"))],
                                  "id string, collection string, properties struct<title:string, id:string>")
    flat = flatten_properties(items, ["id", "collection"]).collect()[0]
    assert (flat["title"], flat["id"], flat["collection"]) == ("p", "i1", "c1")


def test_estimator_fuzz_many_series(spark):
    rng = random.Random(99)
    data, expected = [], {}
    for s in range(60):
        n = rng.choice([1, 1, 2, 3, 5, 8, 20, 60])
        rows = [(rng.randint(1990, 2025), rng.choice([None, rng.randint(-40, 400) / 4])) for _ in range(n)]
        if rng.random() < 0.1:
            rows = [(2000 + k, None) for k in range(n)]
        expected[f"t{s}"] = brute_estimates(rows)
        data += [("s", "c", "h", f"t{s}", f"i{s}-{k}", dt.date(y, 6, 1), q) for k, (y, q) in enumerate(rows)]
    df = spark.createDataFrame(data, "source string, country string, hazard string, impact_type string, "
                                     "id string, date date, quantity double").repartition(7)
    for rp in (E.return_periods(df, KEY, salts=3), E.periods_from_summary(E.summarize_series(df, KEY, salts=3))):
        got = {r["impact_type"]: [r[f"rp_{p}"] for p in E.PERIODS] for r in rp.collect()}
        assert got == expected


def test_ordered_scan_with_extra_columns_over_many_partitions(spark):
    """Enough rows for range boundaries to be sampled, and a column that the scan doesn't use."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n, hours = 400_000, 37
        rows = spark.range(n).select(
            F.lit("hot").alias("k"), F.timestamp_seconds(F.col("id") * 3600 * hours).alias("t"),
            F.format_string("%07d", "id").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
        out = ordered_scan(rows, ["k"], [F.col("t"), F.col("id")], time_col="t", break_micros=hours * 3_600_000_000)
        place = F.col("id").cast("long")
        wrong = out.where((F.col("_pos") != place + 1) | (F.col("_breaks") != place)
                          | (F.unix_seconds("t") - F.coalesce(F.unix_seconds("_prev_time"), F.lit(-3600 * hours))
                             != 3600 * hours) | (F.length("extra") != 64))
        assert (out.count(), wrong.count()) == (n, 0)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_report_keeps_white_space_around_values(spark, tmp_path):
    from hazardscope.sources.sinks import write_report_csv

    rows = [(" a ", "b "), ("c", " ")]
    path = write_report_csv(spark.createDataFrame(rows, "x string, y string"), str(tmp_path / "report"))
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
