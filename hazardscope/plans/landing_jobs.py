"""Landing jobs: typed landed tables, current-state upserts and landing quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.functions import codes as C
from hazardscope.operators import upserts as U
from hazardscope.plans.event_jobs import land_event_items
from hazardscope.sources.landing import land_in_batches, read_landed
from hazardscope.sources.sinks import write_table
from hazardscope.sources.tables import Tables

DETAIL = "properties.`monty:impact_detail`"


def land_impact_items(spark: SparkSession, folder: str) -> DataFrame:
    """Impact items as a typed table with their storage folder name."""
    return Tables(spark, folder).impact_items.select(
        "id", "collection", F.translate("collection", "-", "_").alias("collection_dir"), "file_name", "fetched_at",
        F.col("properties.`monty:corr_id`").alias("corr_id"),
        F.col("properties.`monty:country_codes`").alias("country_codes"),
        F.col("properties.`monty:hazard_codes`").alias("hazard_codes"),
        F.col(f"{DETAIL}.type").alias("detail_type"),
        F.col(f"{DETAIL}.category").alias("detail_category"),
        F.col(f"{DETAIL}.value").alias("detail_value"),
    )


def run_land_impact_items(spark: SparkSession, folder: str, out: str, stop_after: int | None = None) -> list[str]:
    """Land impact items by collection in files of at most 1,000 rows, one
    fetch month per batch; a stopped run resumes from its first uncommitted batch."""
    return land_in_batches(spark, land_impact_items(spark, folder), "fetched_at", out, ["collection_dir"],
                           stop_after=stop_after, split_on=["id"])


def run_land_event_items(spark: SparkSession, folder: str, out: str, stop_after: int | None = None) -> list[str]:
    """Land windowed event items the same way."""
    return land_in_batches(spark, land_event_items(spark, folder), "fetched_at", out, ["collection_dir"],
                           stop_after=stop_after, split_on=["id"])


def landed_rows(spark: SparkSession, out: str) -> DataFrame:
    """Committed rows of a landing folder."""
    return read_landed(spark, out)


def current_impact_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per impact item id: latest fetch, with its number of versions."""
    rows = U.impact_versions(Tables(spark, folder).impact_items)
    return U.current_rows(rows, "id", "fetched_at", U.IMPACT_COLUMNS)


def current_appeal_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per appeal id: latest modification, with its number of versions."""
    rows = U.appeal_versions(Tables(spark, folder).appeal_records)
    return U.current_rows(rows, "id", "modified_at", U.APPEAL_COLUMNS)


def run_upsert_batches(spark: SparkSession, batches: list[DataFrame], state_path: str, key: str, order: str,
                       columns: list[str]) -> DataFrame:
    """Merge batches one by one into the stored current-state table.

    Each merge writes a new version of the state next to the previous one and
    reads it back, so lineage stays one batch long.
    """
    state = None
    for i, batch in enumerate(batches):
        merged = U.merge_state(state, U.to_state(batch, key, order, columns), key, order)
        path = f"{state_path}/v={i:06d}"
        write_table(merged, path)
        state = spark.read.parquet(path)
    return U.state_table(state, columns)


def landing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per impact collection: repeated rows and ids, and rows the estimator cannot use."""
    items = Tables(spark, folder).impact_items
    no_country = F.coalesce(F.size("properties.`monty:country_codes`"), F.lit(0)) <= 0
    flags = {
        "undated_rows": C.corr_id_date("properties.`monty:corr_id`").isNull(),
        "no_quantity_rows": C.quantity(F.col(f"{DETAIL}.value")).isNull(),
        "no_country_rows": no_country,
    }
    # Rows that share id and fetch time are copies of one another.
    fetches = items.groupBy("collection", "id", "fetched_at").agg(
        F.count(F.lit(1)).alias("rows"), *(F.sum(flag.cast("long")).alias(name) for name, flag in flags.items()))
    ids = fetches.groupBy("collection", "id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions"), *(F.sum(name).alias(name) for name in flags))
    return ids.groupBy("collection").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("versions")).alias("repeat_rows"),
        F.sum((F.col("versions") > 1).cast("long")).alias("multi_version_ids"),
        *(F.sum(name).alias(name) for name in flags))
