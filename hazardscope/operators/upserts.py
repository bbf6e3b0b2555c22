"""Current-state tables: one row per key, latest version wins.

The stored state keeps, per key, the winning row and the set of version
instants seen so far.  Merging a batch is a union followed by one aggregation
per key, so a merge is order-independent and idempotent: re-applying a batch
or applying batches in another order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMPACT_COLUMNS = ["id", "collection", "file_name", "fetched_at", "corr_id", "detail_value"]
APPEAL_COLUMNS = ["id", "code", "start_date", "end_date", "iso3", "hazard", "status", "amount_requested",
                  "amount_funded", "modified_at"]


def impact_versions(items: DataFrame, *extra: str) -> DataFrame:
    """Impact items projected to the current-state columns (plus ``extra``)."""
    return items.select(*extra, "id", "collection", "file_name", "fetched_at",
                        F.col("properties.`monty:corr_id`").alias("corr_id"),
                        F.col("properties.`monty:impact_detail`.value").alias("detail_value"))


def appeal_versions(appeals: DataFrame, *extra: str) -> DataFrame:
    """Appeal records projected to the current-state columns (plus ``extra``)."""
    return appeals.select(*extra, "id", "code", "start_date", "end_date", F.col("country.iso3").alias("iso3"),
                          F.col("dtype.name").alias("hazard"), "status", "amount_requested", "amount_funded",
                          "modified_at")


def to_state(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Batch rows in state form: one row per key with its seen version instants."""
    return rows.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.col(order)).alias("row"),
        F.collect_set(order).alias("seen"),
    )


def merge_state(state: DataFrame | None, batch_state: DataFrame, key: str, order: str) -> DataFrame:
    """Merge a batch (in state form) into the stored state."""
    both = batch_state if state is None else state.unionByName(batch_state)
    return both.groupBy(key).agg(
        F.max_by(F.col("row"), F.col(f"row.{order}")).alias("row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"),
    )


def state_table(state: DataFrame, columns: list[str]) -> DataFrame:
    """The current-state table: winning row columns plus ``versions``."""
    return state.select(*[F.col(f"row.{c}").alias(c) for c in columns],
                        F.size("seen").cast("long").alias("versions"))


def current_rows(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One-shot current state of all rows: latest version per key plus the
    number of distinct version instants.  Copies collapse before the shuffle."""
    versions = rows.groupBy(key, order).agg(F.any_value(F.struct(*columns)).alias("row"))
    return versions.groupBy(key).agg(
        F.max_by(F.col("row"), F.col(order)).alias("row"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*[F.col(f"row.{c}").alias(c) for c in columns], F.col("versions").cast("long"))
