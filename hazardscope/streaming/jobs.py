"""Streaming and batch-resumable versions of the impact, episode, landing and
upsert jobs.

Streams read landed files with Structured Streaming and hand every
micro-batch to a ``SummaryTable`` or ``EpisodeTable`` through
``foreachBatch``; Spark's checkpoint records source progress, the table folder
records applied batches.
Batch names derive from the micro-batch id, so a micro-batch replayed after a
failure maps to the same name and is skipped once committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardscope.functions.codes import impact_label
from hazardscope.functions.timeparse import parse_iso_utc, utc_date
from hazardscope.operators import estimates as E
from hazardscope.operators import events as V
from hazardscope.operators import impacts as I
from hazardscope.operators import upserts as U
from hazardscope.session import job_folder
from hazardscope.sources import page_table as P
from hazardscope.streaming.episodes import EpisodeTable
from hazardscope.streaming.summary import SummaryTable


def return_period_table(spark: SparkSession, root: str, taxonomy: DataFrame) -> SummaryTable:
    """Return periods per series from a bounded, mergeable summary per series."""
    lookup = I.taxonomy_lookup(taxonomy)

    def summarize(rows: DataFrame, keys: list[str]) -> DataFrame:
        extra = [k for k in keys if k not in E.SERIES_KEY]
        series = I.impact_series(rows, taxonomy, lookup=lookup, extra=extra)
        labelled = series.withColumn("impact_type", impact_label("impact_type"))
        return E.summarize_series(labelled, keys)

    def merge(summaries: DataFrame, keys: list[str]) -> DataFrame:
        return E.merge_series_summaries(summaries, keys)

    def finalize(state: DataFrame) -> DataFrame:
        return E.periods_from_summary(state).select(*E.RP_COLUMNS)

    return SummaryTable(spark, root, E.SERIES_KEY, summarize, merge, finalize)


def episode_table(spark: SparkSession, root: str, labels: DataFrame) -> EpisodeTable:
    """Regional episodes from the reports of each region, hazard and week.

    Each batch's decoded reports are stored before they are filtered: the filters
    on regions and times would otherwise move to the landed text and decode it
    again for every column that they use.
    """
    def prepare(items: DataFrame) -> DataFrame:
        stored = job_folder(spark, "decoded-reports")
        decoded = V.decode_events(items).select("id", "fetched_at", "datetime", "start_datetime", "end_datetime",
                                                "country_codes", "hazard_codes")
        decoded.write.parquet(stored)
        labelled = V.label_events(spark.read.schema(decoded.schema).parquet(stored), labels)
        rows = V.with_event_times(V.region_split(labelled)).where(F.col("event_time").isNotNull())
        return rows.select("region", "hazard", "id", "fetched_at", "event_time", "end_time", "country_codes")

    return EpisodeTable(spark, root, prepare)


def landing_count_table(spark: SparkSession, root: str, table_name: str) -> SummaryTable:
    """Rows and distinct ids per (table, collection, fetch day).

    The state holds one row per (table, collection, fetch day, id) with its
    row count, so merging a batch is a sum and distinct ids stay exact.
    """
    group = ["table_name", "collection", "fetch_day", "id"]

    def summarize(items: DataFrame, keys: list[str]) -> DataFrame:
        extra = [k for k in keys if k not in group]
        rows = items.select(F.lit(table_name).alias("table_name"), "collection",
                            utc_date("fetched_at").alias("fetch_day"), "id", *extra)
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))

    def merge(state: DataFrame, keys: list[str]) -> DataFrame:
        return state.groupBy(*keys).agg(F.sum("rows").alias("rows"))

    def finalize(state: DataFrame) -> DataFrame:
        return state.groupBy("table_name", "collection", "fetch_day").agg(
            F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"))

    return SummaryTable(spark, root, group, summarize, merge, finalize)


def current_state_table(spark: SparkSession, root: str, key: str, order: str, columns: list[str],
                        project) -> SummaryTable:
    """Current-state upsert: latest version per key and its version count.

    The state holds, per key, the winning row and the set of version instants
    seen, so a merge is order-free and a replayed batch changes nothing.
    """
    def summarize(rows: DataFrame, keys: list[str]) -> DataFrame:
        extra = [k for k in keys if k != key]
        return project(rows, *extra).groupBy(*keys).agg(
            F.max_by(F.struct(*columns), F.col(order)).alias("row"),
            F.collect_set(order).alias("seen"))

    def merge(state: DataFrame, keys: list[str]) -> DataFrame:
        return state.groupBy(*keys).agg(
            F.max_by(F.col("row"), F.col(f"row.{order}")).alias("row"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"))

    def finalize(state: DataFrame) -> DataFrame:
        return U.state_table(state, columns)

    return SummaryTable(spark, root, [key], summarize, merge, finalize)


def latest_row_table(spark: SparkSession, root: str, order: str, project) -> SummaryTable:
    """The row with the latest ``order`` value per id.

    ``project`` turns landed rows into the columns to keep, so that each row is
    parsed once, in the batch that brings it.
    """
    def summarize(rows: DataFrame, keys: list[str]) -> DataFrame:
        extra = [k for k in keys if k != "id"]
        typed = project(rows, *extra)
        kept = F.struct(*(c for c in typed.columns if c not in keys))
        return typed.groupBy(*keys).agg(F.max_by(kept, order).alias("row"))

    def merge(state: DataFrame, keys: list[str]) -> DataFrame:
        return state.groupBy(*keys).agg(F.max_by("row", f"row.{order}").alias("row"))

    def finalize(state: DataFrame) -> DataFrame:
        return state.select("id", "row.*")

    return SummaryTable(spark, root, ["id"], summarize, merge, finalize)


def latest_event_table(spark: SparkSession, root: str, labels: DataFrame) -> SummaryTable:
    """Countries, hazard and time of each event by its latest report."""
    def project(items: DataFrame, *extra: str) -> DataFrame:
        typed = V.with_event_times(V.label_events(V.decode_events(items, *extra), labels))
        return typed.select("id", *extra, "fetched_at", "decode_error", "hazard", "event_time", "country_codes")

    return latest_row_table(spark, root, "fetched_at", project)


def latest_appeal_table(spark: SparkSession, root: str) -> SummaryTable:
    """Country, hazard and start of each appeal by its latest version."""
    def project(appeals: DataFrame, *extra: str) -> DataFrame:
        return appeals.select("id", *extra, "modified_at", F.col("country.iso3").alias("iso3"),
                              F.col("dtype.name").alias("hazard"), parse_iso_utc("start_date").alias("start_datetime"))

    return latest_row_table(spark, root, "modified_at", project)


def page_item_table(spark: SparkSession, root: str) -> SummaryTable:
    """Typed impact items of the latest landing of every page file.

    The state holds that landing alone, so a newer one replaces all items of the
    page, and one that arrives after a newer one changes nothing.
    """
    def summarize(pages: DataFrame, keys: list[str]) -> DataFrame:
        return pages.where("kind = 'impacts'").groupBy(*keys).agg(
            F.max_by(F.struct("kind", "fetched_at", "body"), "fetched_at").alias("page"))

    def merge(state: DataFrame, keys: list[str]) -> DataFrame:
        return state.groupBy(*keys).agg(F.max_by("page", "page.fetched_at").alias("page"))

    def finalize(state: DataFrame) -> DataFrame:
        return P.page_items_of(state.select("file_name", "page.*"))

    return SummaryTable(spark, root, ["file_name"], summarize, merge, finalize)


def stage_files(df: DataFrame, path: str, order_col: str = "fetched_at", files: int = 16) -> str:
    """Write ``df`` as up to ``files`` files of about equal size, each a stretch of
    ``order_col``, to serve as the landed files a stream picks up."""
    # Many rows can share one instant; the first column, the record's id, parts them.
    df.repartitionByRange(files, order_col, df.columns[0]).write.mode("append").parquet(path)
    return path


def run_stream(spark: SparkSession, source: str, schema: StructType, table: SummaryTable | EpisodeTable,
               checkpoint: str, files_per_trigger: int = 4) -> None:
    """Consume every file now in ``source`` (available-now trigger) into ``table``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.refresh()
        table.apply(batch, f"b{batch_id:09d}")

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
             .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table.refresh()
