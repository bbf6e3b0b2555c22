"""Held-out accuracy of the text models and error bounds of the approximate queries."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hazardscope.operators import text_models as M
from hazardscope.plans import approx_jobs as XJ
from hazardscope.plans import impact_jobs as IJ
from hazardscope.plans import model_jobs as MJ


def held_out_accuracy(model, test, label_col, out_col):
    scored = M.predict(model, test, out_col)
    r = scored.agg(F.avg((F.col(out_col) == F.col(label_col)).cast("double")).alias("a"), F.count("*").alias("n")).first()
    return r["a"], r["n"]


def test_hazard_from_text_held_out(spark, sf001):
    rows = MJ.event_training_rows(spark, sf001).where(F.col("hazard") != "unknown")
    f_ids = F.substring(F.substring_index("id", "-", -1), 1, 1) == "f"
    model = M.train(rows.where(~f_ids), "hazard")
    acc, n = held_out_accuracy(model, rows.where(f_ids), "hazard", "predicted_label")
    assert n > 0 and acc >= 0.6, (acc, n)


def test_hazard_from_text_output(spark, odd):
    out = MJ.hazard_from_text(spark, odd)
    labels = {r["label"] for r in spark.read.parquet(f"{odd}/hazard_labels.parquet").collect()}
    got = out.collect()
    todo = MJ.event_training_rows(spark, odd).where((F.col("hazard") == "unknown") & ~F.col("decode_error"))
    assert len(got) == todo.count() > 0
    assert all(r["predicted_label"] in labels for r in got)
    assert len({r["id"] for r in got}) == len(got)


def test_appeal_type_held_out(spark, sf001):
    rows = MJ.appeal_training_rows(spark, sf001).where(F.col("dtype_name").isNotNull())
    model = M.train(rows.where(F.col("id") % 5 != 0), "dtype_name")
    acc, n = held_out_accuracy(model, rows.where(F.col("id") % 5 == 0), "dtype_name", "predicted_type")
    assert n > 0 and acc >= 0.8, (acc, n)


def test_appeal_type_output(spark, odd):
    got = MJ.appeal_hazard_from_name(spark, odd).collect()
    rows = MJ.appeal_training_rows(spark, odd)
    seen = {r["dtype_name"] for r in rows.where(F.col("dtype_name").isNotNull()).collect()}
    assert len(got) == rows.where(F.col("dtype_name").isNull()).count() > 0
    assert len({r["id"] for r in got}) == len(got)
    assert all(r["predicted_type"] in seen for r in got)


def test_percentiles_within_rank_error(spark, sf001):
    series = IJ.impact_series(spark, sf001).where(F.col("quantity").isNotNull())
    groups = defaultdict(list)
    for r in series.collect():
        groups[(r["source"], r["country"], r["hazard"], r["impact_type"])].append(r["quantity"])
    checked = 0
    for r in XJ.approx_series_percentiles(spark, sf001).collect():
        qs = sorted(groups[(r["source"], r["country"], r["hazard"], r["impact_type"])])
        n = len(qs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(qs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9, (q, v, n)
        checked += 1
    assert checked == len(groups)


def test_distinct_events_within_three_percent(spark, sf001):
    items = spark.read.parquet(f"{sf001}/impact_items.parquet").collect()
    exact = defaultdict(set)
    rows = Counter()
    for r in items:
        name = r["file_name"]
        source = "desinventar" if name.startswith("_") else name.split("_")[0]
        codes = r["properties"]["monty:country_codes"]
        country = codes[-1] if codes else "unknown"
        rows[(source, country)] += 1
        if r["properties"]["monty:corr_id"] is not None:
            exact[(source, country)].add(r["properties"]["monty:corr_id"])
    got = XJ.approx_distinct_events(spark, sf001).collect()
    assert len(got) == len(rows)
    for r in got:
        k = (r["source"], r["country"])
        assert r["rows"] == rows[k]
        assert abs(r["events"] - len(exact[k])) <= 0.03 * len(exact[k])


def test_frequent_countries(spark, odd):
    items = spark.read.parquet(f"{odd}/impact_items.parquet").collect()
    counts = Counter()
    for r in items:
        codes = r["properties"]["monty:country_codes"]
        counts[codes[-1] if codes else "unknown"] += 1
    total = sum(counts.values())
    got = {r["country"]: r["rows"] for r in XJ.approx_frequent_countries(spark, odd).collect()}
    for c, n in counts.items():
        if n >= 0.05 * total:
            assert c in got
        if n < 0.04 * total:
            assert c not in got
    for c, n in got.items():
        assert abs(n - counts[c]) <= 0.01 * total
