"""What was known when, and what has changed since."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.functions.timeparse import utc_instant
from hazardscope.operators import estimates as E
from hazardscope.operators import impacts as I
from hazardscope.operators.asof import totals_as_of, version_spans
from hazardscope.plans.event_jobs import decoded_events
from hazardscope.session import job_folder
from hazardscope.sources.tables import Tables

# Rows fetched from this instant on (UTC) are new to the later run.
COMPARED_AT = "2025-10-01 00:00:00"


def event_figures_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Impact figures that were known of each event when its report was fetched.

    An impact item counts at the version that was the latest one then, if that
    version names the event's correlation id.
    """
    reports = decoded_events(spark, folder).where(~F.col("decode_error") & F.col("corr_id").isNotNull()).select(
        F.col("id").alias("event_id"), "fetched_at", "corr_id").distinct()
    items = I.impact_measures(Tables(spark, folder).impact_items, "fetched_at").select(
        "id", "corr_id", "impact_type", "quantity", F.col("fetched_at").alias("since"), F.lit(1).alias("one"))
    known = totals_as_of(
        reports, version_spans(items, "id", "since"), "corr_id", "fetched_at", "since", ["impact_type"],
        {"impact_rows": ("sum", "one"), "quantity_total": ("sum", "quantity"), "last_update": ("max", "since")})
    return reports.join(known, ["corr_id", "fetched_at"]).select(
        "event_id", "fetched_at", "impact_type", "impact_rows", "quantity_total", "last_update")


def return_period_changes(spark: SparkSession, folder: str, since: str = COMPARED_AT) -> DataFrame:
    """Estimates that differ between a run at ``since`` (UTC) and one over all rows fetched by now.

    Both runs know each item at its latest version.  Only series that lost, got or
    changed an item in between are estimated at all.
    """
    t = Tables(spark, folder)
    measures = ["source", "country", "tag", "impact_type", "date", "quantity"]
    rows = I.impact_measures(t.impact_items, "fetched_at").select("id", "fetched_at", F.struct(*measures).alias("row"))
    then = F.when(F.col("fetched_at") < utc_instant(since), F.col("fetched_at"))
    runs = job_folder(spark, "compared-runs")
    rows.groupBy("id").agg(F.max_by("row", then).alias("old"), F.max_by("row", "fetched_at").alias("new")).write.parquet(runs)
    items = spark.read.parquet(runs)

    def series(run: str, of: DataFrame) -> DataFrame:
        known = of.where(F.col(f"{run}.date").isNotNull()).select("id", f"{run}.*")
        return I.map_hazard(known, t.hazard_taxonomy).withColumn("impact_type", F.translate("impact_type", "_", " "))

    moved = items.where(~F.col("old").eqNullSafe(F.col("new")))
    touched = series("old", moved).unionByName(series("new", moved)).select(
        *(F.col(k).alias(f"_{k}") for k in E.SERIES_KEY)).distinct()

    def same(left: str, right: str) -> F.Column:
        return reduce(F.Column.__and__, (F.col(f"{left}{k}").eqNullSafe(F.col(f"{right}{k}")) for k in E.SERIES_KEY))

    figures = ["impact_count", "timeframe", *(f"rp_{p}" for p in E.PERIODS)]

    def estimated(run: str) -> DataFrame:
        known = series(run, items).join(touched, same("", "_"), "left_semi")
        return E.impact_return_periods_from_series(known).withColumnsRenamed({c: f"{run}_{c}" for c in [*E.SERIES_KEY, *figures]})

    both = estimated("old").join(estimated("new"), same("old_", "new_"), "full")
    unlike = reduce(F.Column.__or__, (~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in figures))
    change = F.when(F.col("old_impact_count").isNull(), "added").when(F.col("new_impact_count").isNull(), "gone").otherwise("changed")
    return both.where(unlike).select(
        *(F.coalesce(f"new_{k}", f"old_{k}").alias(k) for k in E.SERIES_KEY), change.alias("change"),
        *(f"{run}_{c}" for c in figures for run in ("old", "new")))
