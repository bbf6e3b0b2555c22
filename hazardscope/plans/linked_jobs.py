"""Disasters, their impact details and return periods as three stored tables linked by keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.functions.codes import impact_label
from hazardscope.operators import estimates as E
from hazardscope.operators import events as V
from hazardscope.operators import impacts as I
from hazardscope.plans.impact_jobs import impact_return_periods
from hazardscope.session import job_folder
from hazardscope.sources.sinks import write_table
from hazardscope.sources.tables import Tables


class BrokenLinkError(RuntimeError):
    """Raised when a key leads to no row, or to several."""


def series_id() -> Column:
    """Id of a series from its key columns alone, so that it stays the same in every later run."""
    return F.sha2(F.to_json(F.struct(*E.SERIES_KEY)), 256)


def check_links(rows: DataFrame, link: str, targets: DataFrame, key: str) -> None:
    """Fail unless every non-null ``link`` of ``rows`` leads to exactly one row of ``targets``."""
    found = targets.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    links = rows.select(F.col(link).alias("_link")).where("_link is not null")
    broken = links.join(found, F.col("_link") == F.col("_key"), "left").where("_rows is null or _rows > 1")
    sample = [r["_link"] for r in broken.select("_link").limit(5).collect()]
    if sample:
        raise BrokenLinkError(f"{link} doesn't lead to exactly one row for e.g. {sample}")


def run_linked_tables(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write ``disaster_impacts``, ``impact_details`` and ``return_periods`` under ``out`` and check their links.

    Items count at their latest version.  An item without a date belongs to no
    series, so its ``return_period_id`` is null.
    """
    t = Tables(spark, folder)
    paths = {name: f"{out}/{name}" for name in ("disaster_impacts", "impact_details", "return_periods")}
    described = t.impact_items.select("id", "fetched_at", "file_name", "properties")
    latest = V.latest_version(described)
    measured = I.map_hazard(I.impact_measures(latest, "properties"), t.hazard_taxonomy)
    dated = measured.withColumn("impact_type", impact_label("impact_type"))
    write_table(dated.select(
        "id", "properties.title", "corr_id", "source", "date", "properties.datetime",
        F.col("properties.`monty:country_codes`").alias("country_codes"),
        F.col("properties.`monty:hazard_codes`").alias("hazard_codes"),
        F.when(F.col("date").isNotNull(), series_id()).alias("return_period_id")), paths["disaster_impacts"])
    write_table(latest.select(F.col("id").alias("disaster_impact_id"), *(
        F.col(f"{I.DETAIL}.{c}").alias(c) for c in ("type", "category", "value", "unit", "estimated_type"))),
        paths["impact_details"])
    write_table(impact_return_periods(spark, folder).select(series_id().alias("return_period_id"), "*"),
                paths["return_periods"])
    disasters, details, periods = (spark.read.parquet(p) for p in paths.values())
    check_links(disasters, "return_period_id", periods, "return_period_id")
    check_links(details, "disaster_impact_id", disasters, "id")
    check_links(disasters, "id", details, "disaster_impact_id")
    return paths


def linked_risk_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each disaster item with its impact detail and the estimates of its series, from the three stored tables."""
    paths = run_linked_tables(spark, folder, job_folder(spark, "linked-tables"))
    disasters, details, periods = (spark.read.parquet(p) for p in paths.values())
    estimates = periods.drop("source", "timeframe")
    return (disasters.join(details, F.col("id") == F.col("disaster_impact_id")).join(estimates, "return_period_id", "left")
            .select("id", "title", "corr_id", "value", "unit", "return_period_id", "source", "country", "hazard",
                    "impact_type", "impact_count", *(f"rp_{p}" for p in E.PERIODS)))
