"""Properties that must hold whatever the data: order and partition independence,
row-preserving lookups, episode separation and monotone estimates."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from hazardscope.operators import impacts as I
from hazardscope.plans import event_jobs as EJ
from hazardscope.plans import impact_jobs as IJ
from hazardscope.sources.tables import Tables
from tests.compare import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_estimates_do_not_depend_on_partitioning(spark, odd):
    base = rows(IJ.impact_return_periods(spark, odd))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        fewer = rows(IJ.impact_return_periods(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    t = Tables(spark, odd)
    shuffled = t.impact_items.orderBy(F.xxhash64("id", "fetched_at")).repartition(13)
    from hazardscope.operators import estimates as E
    reordered = rows(E.impact_return_periods_from_series(I.impact_series(shuffled, t.hazard_taxonomy)))
    assert base == fewer == reordered


def test_hazard_lookup_keeps_row_count(spark, odd):
    t = Tables(spark, odd)
    measured = I.impact_measures(t.impact_items)
    assert I.map_hazard(measured, t.hazard_taxonomy).count() == measured.count() == t.impact_items.count()


def test_episodes_of_one_key_are_a_week_apart(spark, odd):
    eps = EJ.sessionized_regional_events(spark, odd)
    spans = eps.groupBy("region", "hazard", "event_group").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    w = Window.partitionBy("region", "hazard").orderBy("event_group")
    gaps = spans.withColumn("prev_last", F.lag("last").over(w)).where(F.col("prev_last").isNotNull())
    too_close = gaps.where(F.unix_micros("first") - F.unix_micros("prev_last") < 7 * 86_400_000_000)
    assert gaps.count() > 0 and too_close.count() == 0
    # Equal times share an episode; between consecutive distinct times the
    # episode number steps up exactly when the gap is seven days or more.
    times = eps.select("region", "hazard", "event_time", "event_group").distinct()
    assert times.groupBy("region", "hazard", "event_time").count().where("count > 1").count() == 0
    order = Window.partitionBy("region", "hazard").orderBy("event_time")
    steps = (times.withColumn("prev_time", F.lag("event_time").over(order))
             .withColumn("prev_group", F.lag("event_group").over(order)).where(F.col("prev_time").isNotNull()))
    week = F.unix_micros("event_time") - F.unix_micros("prev_time") >= 7 * 86_400_000_000
    assert steps.where(week != (F.col("event_group") == F.col("prev_group") + 1)).count() == 0
    assert steps.where(~week & (F.col("event_group") != F.col("prev_group"))).count() == 0


def test_estimates_never_fall_with_the_period(spark, sf001):
    assert IJ.return_period_monotonicity_check(spark, sf001).count() == 0
