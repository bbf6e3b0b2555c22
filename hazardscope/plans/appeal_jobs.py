"""Appeal jobs: appeal records to regional, episode-shaped rows and their
overlap with regional episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardscope.functions.timeparse import utc_date
from hazardscope.operators import appeals as A
from hazardscope.operators import events as V
from hazardscope.operators.ordered import MICROS_PER_DAY, ordered_scan
from hazardscope.plans.event_jobs import REGION_KEYS, regional_episodes, regional_sessions
from hazardscope.sources.sinks import write_report_csv, write_table
from hazardscope.sources.tables import Tables


def filtered_appeals(spark: SparkSession, folder: str) -> DataFrame:
    """Appeals started after 2021 in the region countries, with their region."""
    return A.filtered_appeals(spark, Tables(spark, folder).appeal_records)


def appeal_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.appeals_as_episodes(filtered_appeals(spark, folder))


def regional_appeals(spark: SparkSession, folder: str) -> DataFrame:
    """Appeal records as episode-shaped rows per region, without population movements."""
    return appeal_rows(spark, folder).select(*A.EPISODE_COLUMNS)


def regional_response_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes and appeals of each region in one table."""
    return A.response_timeline(regional_episodes(spark, folder), appeal_rows(spark, folder))


def episode_appeal_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Appeals overlapping in time with an episode of the same region and hazard."""
    return A.episode_appeal_overlap(regional_episodes(spark, folder), appeal_rows(spark, folder))


def episode_response_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days from each regional episode's first report to its appeals.

    ``lag_days`` counts to the earliest start of an overlapping appeal, which
    can lie before the episode; ``response_days`` to the earliest one that does
    not.  Episodes without an overlapping appeal stay, with nulls.
    """
    episodes = V.episode_summary(regional_sessions(spark, folder), REGION_KEYS, with_ids=False)
    pairs = A.overlapping_appeals(episodes, appeal_rows(spark, folder))
    start, appeal = F.col("episode_start"), F.col("appeal_start")
    firsts = pairs.groupBy(*REGION_KEYS, "event_group").agg(
        F.min(appeal).alias("first_appeal_start"), F.min(F.when(appeal >= start, appeal)).alias("_response"))

    def days(to: str) -> F.Column:
        return F.floor((F.unix_micros(to) - F.unix_micros("start_datetime")) / MICROS_PER_DAY).cast("long")

    return episodes.join(firsts, [*REGION_KEYS, "event_group"], "left").select(
        *REGION_KEYS, "event_group", "start_datetime", "first_appeal_start",
        days("first_appeal_start").alias("lag_days"), days("_response").alias("response_days"))


def land_appeal_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered appeal records as one typed table, nothing filtered."""
    return Tables(spark, folder).appeal_records.select(
        "id", "code", "start_date", "end_date", F.col("country.iso3").alias("iso3"),
        F.col("dtype.name").alias("hazard"), "modified_at")


def run_regional_appeals(spark: SparkSession, folder: str, out: str) -> dict:
    """Write the filtered appeals file and one appeal file per region."""
    write_report_csv(filtered_appeals(spark, folder), f"{out}/filtered_appeals")
    write_report_csv(regional_appeals(spark, folder), f"{out}/appeals", by=["region"])
    return {"filtered": f"{out}/filtered_appeals", "appeals": f"{out}/appeals"}


def run_land_appeal_pages(spark: SparkSession, folder: str, out: str) -> str:
    """Write the typed appeals table."""
    return write_table(land_appeal_pages(spark, folder), out)


def episode_timeline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days between consecutive episodes of each region and hazard.

    One row per episode after the first of its (region, hazard): the gap from
    the last report of the previous episode to the first report of this one.
    By construction every gap is at least seven days; long gaps mark separate
    crises, gaps just over a week mark one crisis split by a quiet spell.
    """
    sessions = regional_sessions(spark, folder)
    spans = sessions.groupBy("region", "hazard", "event_group").agg(
        F.min("event_time").alias("start_datetime"), F.max("event_time").alias("last_time"))
    ordered = ordered_scan(spans.withColumn("_t", F.col("last_time")), ["region", "hazard"],
                           [F.col("start_datetime").asc()], time_col="_t")
    gap = F.unix_micros("start_datetime") - F.unix_micros("_prev_time")
    return ordered.where(F.col("_prev_time").isNotNull()).select(
        "region", "hazard", "event_group", "start_datetime",
        F.col("_prev_time").alias("previous_end"),
        F.floor(gap / MICROS_PER_DAY).cast("long").alias("gap_days"))


def appeal_funding_by_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Requested and funded amounts of the appeals overlapping each regional
    episode (each appeal counted once per episode, at its latest version)."""
    pairs = episode_appeal_overlap(spark, folder)
    appeals = V.latest_version(Tables(spark, folder).appeal_records.select(
        "id", "modified_at", "amount_requested", "amount_funded"), "id", "modified_at")
    joined = pairs.join(appeals.withColumnRenamed("id", "appeal_id"), "appeal_id")
    return joined.groupBy("region", "hazard", "event_group").agg(
        F.count(F.lit(1)).alias("appeals"),
        F.sum("amount_requested").alias("amount_requested"),
        F.sum("amount_funded").alias("amount_funded"))


def running_appeals(spark: SparkSession, folder: str) -> DataFrame:
    """How many appeals run at the same time in each region, by stretches of days with equal numbers.

    Starts and ends are counted per day first, so the running total of a region
    passes over days, not appeals.
    """
    latest = V.latest_version(Tables(spark, folder).appeal_records, "id", "modified_at")
    rows = A.appeals_as_episodes(A.filtered_appeals(spark, latest))
    first = utc_date("start_datetime")
    last = F.when(F.col("end_datetime") >= F.col("start_datetime"), utc_date("end_datetime")).otherwise(first)
    changes = F.array(F.struct(first.alias("day"), F.lit(1).alias("change")),
                      F.struct(F.date_add(last, 1).alias("day"), F.lit(-1).alias("change")))
    days = rows.select("region", F.inline(changes)).groupBy("region", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("region").orderBy("day")
    stretches = days.where("change != 0").select(
        "region", F.col("day").alias("first_day"), F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
        F.sum("change").over(by_day).alias("appeals")).where("appeals > 0")
    most = F.max("appeals").over(Window.partitionBy("region"))
    return stretches.withColumn("is_peak", F.col("appeals") == most)
