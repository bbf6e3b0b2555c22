"""Resumable landing and idempotent current-state merges."""

from pyspark.sql import functions as F

from hazardscope.operators import upserts as U
from hazardscope.plans import landing_jobs as LJ
from hazardscope.sources.tables import Tables
from tests.compare import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_landing_resumes_without_loss_or_duplicates(spark, odd, tmp_path):
    out = str(tmp_path / "impacts")
    first = LJ.run_land_impact_items(spark, odd, out, stop_after=2)
    assert len(first) == 2
    rest = LJ.run_land_impact_items(spark, odd, out)
    assert not set(first) & set(rest)
    again = LJ.run_land_impact_items(spark, odd, out)
    assert again == []
    expected = LJ.land_impact_items(spark, odd)
    stored = LJ.landed_rows(spark, out).select(*expected.columns)
    assert rows(stored) == rows(expected)
    files = spark.read.parquet(f"{out}/table").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert files <= 1000


def test_event_landing_keeps_window(spark, odd, tmp_path):
    out = str(tmp_path / "events")
    LJ.run_land_event_items(spark, odd, out, stop_after=1)
    LJ.run_land_event_items(spark, odd, out)
    expected = LJ.land_event_items(spark, odd)
    stored = LJ.landed_rows(spark, out).select(*expected.columns)
    assert rows(stored) == rows(expected)
    lo, hi = expected.agg(F.min(F.coalesce("end_datetime", "datetime")),
                          F.max(F.coalesce("start_datetime", "datetime"))).first()
    assert str(lo) >= "2021-01-01" and str(hi) <= "2026-01-01 00:00:00"


def test_batch_upserts_are_order_free_and_idempotent(spark, odd, tmp_path):
    items = U.impact_versions(Tables(spark, odd).impact_items)
    parts = items.randomSplit([1.0, 1.0, 1.0], seed=7)
    batches = [parts[2], parts[0], parts[1], parts[0]]
    merged = LJ.run_upsert_batches(spark, batches, str(tmp_path / "state"), "id", "fetched_at", U.IMPACT_COLUMNS)
    assert rows(merged) == rows(LJ.current_impact_items(spark, odd))


def test_appeal_upserts(spark, odd, tmp_path):
    appeals = U.appeal_versions(Tables(spark, odd).appeal_records)
    parts = appeals.randomSplit([1.0, 1.0], seed=3)
    merged = LJ.run_upsert_batches(spark, [parts[1], parts[0], parts[1]], str(tmp_path / "state"), "id",
                                   "modified_at", U.APPEAL_COLUMNS)
    assert rows(merged) == rows(LJ.current_appeal_records(spark, odd))


def test_half_written_batch_is_replaced(spark, odd, tmp_path):
    out = str(tmp_path / "impacts")
    done = LJ.run_land_impact_items(spark, odd, out, stop_after=1)
    expected = LJ.land_impact_items(spark, odd)
    from hazardscope.functions.timeparse import utc_date
    months = sorted(r[0] for r in expected.select(F.date_format(utc_date("fetched_at"), "yyyy-MM")).distinct().collect())
    pending = [m for m in months if m not in done][0]
    # A stop in the middle of a batch leaves some of its files and no commit marker.
    partial = expected.limit(5).drop("collection_dir").withColumn("collection_dir", F.lit("half_written"))
    partial.write.mode("overwrite").partitionBy("collection_dir").parquet(f"{out}/table/batch={pending}")
    LJ.run_land_impact_items(spark, odd, out)
    stored = LJ.landed_rows(spark, out).select(*expected.columns)
    assert rows(stored) == rows(expected)


def test_restart_under_another_time_zone_finds_the_same_batches(spark, odd, tmp_path):
    out = str(tmp_path / "impacts")
    LJ.run_land_impact_items(spark, odd, out, stop_after=2)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        LJ.run_land_impact_items(spark, odd, out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = LJ.land_impact_items(spark, odd)
    assert rows(LJ.landed_rows(spark, out).select(*expected.columns)) == rows(expected)


def test_a_batch_reads_only_its_month(spark, odd):
    from hazardscope.sources.landing import in_month

    items = LJ.land_impact_items(spark, odd)
    plan = items.where(in_month("fetched_at", "2025-12"))._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(fetched_at,2025-12-01" in pushed and "LessThan(fetched_at" in pushed
