"""Alerts about collections that have stopped landing.

A silence is at least seven days long, so no two landings within
one week (counted from 1970 on) enclose one.  The first and last landing per
collection and week are therefore enough to know all silences.  This state
merges in any order, stays small however many rows land, and a row that
arrives late changes the silences as if it had come in time.

After each batch, the silences before and after it are compared, and the
differences are written under the batch's name.  A batch that runs again after
a stop writes the same file again, so no alert is repeated or lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardscope.operators.ordered import MICROS_PER_DAY
from hazardscope.streaming.summary import SummaryTable

SILENT_DAYS = 7
SPAN = SILENT_DAYS * MICROS_PER_DAY
ALERTS = "collection string, silent_since timestamp, resumed_at timestamp, silent_days long, change string"


def silences(landings: DataFrame) -> DataFrame:
    """One row per silence from (collection, week, first, last) rows; ``resumed_at`` is null while it lasts."""
    following = F.lead("first").over(Window.partitionBy("collection").orderBy("week"))
    now = landings.agg(F.max("last")).scalar()
    spans = landings.select("collection", F.col("last").alias("silent_since"), following.alias("resumed_at"))
    micros = F.unix_micros(F.coalesce("resumed_at", now)) - F.unix_micros("silent_since")
    return spans.withColumn("micros", micros).where(F.col("micros") >= SPAN).select(
        "collection", "silent_since", "resumed_at", F.floor(F.col("micros") / MICROS_PER_DAY).cast("long").alias("silent_days"))


def landing_weeks(spark: SparkSession, root: str) -> SummaryTable:
    """First and last landing per collection and week; its result are the silences."""
    def summarize(rows: DataFrame, keys: list[str]) -> DataFrame:
        landed = rows.where("fetched_at is not null").withColumn("week", F.floor(F.unix_micros("fetched_at") / SPAN))
        return landed.groupBy(*keys).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))

    def merge(state: DataFrame, keys: list[str]) -> DataFrame:
        return state.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))

    return SummaryTable(spark, root, ["collection", "week"], summarize, merge, silences)


def changed_silences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts that turn the silences ``before`` into those ``after``.

    ``change`` is 'raised' for a new silence, 'resumed' when a lasting one ends,
    'shortened' when a late row moves its end and 'withdrawn' when it never was.
    """
    old, new = before.alias("old"), after.alias("new")
    same = F.col("old.collection").eqNullSafe(F.col("new.collection")) & (F.col("old.silent_since") == F.col("new.silent_since"))
    change = (F.when(F.col("old.silent_since").isNull(), "raised")
              .when(F.col("new.silent_since").isNull(), "withdrawn")
              .when(F.col("old.resumed_at").eqNullSafe(F.col("new.resumed_at")), None)
              .when(F.col("old.resumed_at").isNull(), "resumed").otherwise("shortened"))
    told = F.when(F.col("new.silent_since").isNotNull(), F.struct("new.*")).otherwise(F.struct("old.*"))
    return old.join(new, same, "full").select(told.alias("told"), change.alias("change")).where(
        "change is not null").select("told.*", "change")


class SilenceWatch:
    """Keeps the silences of all collections current and reports what changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.weeks = landing_weeks(spark, f"{self.root}/weeks")

    def apply(self, batch: DataFrame, name: str) -> None:
        """Add landings under the batch's name and write the alerts that they cause."""
        self.weeks.refresh()
        self.weeks.apply(batch, name)
        before, after = self.weeks.state(before=name), self.weeks.state()
        if after is None:
            return
        before = after.limit(0) if before is None else before
        self.write_alerts(changed_silences(silences(before), silences(after)), name)

    def write_alerts(self, alerts: DataFrame, name: str) -> None:
        alerts.write.mode("overwrite").parquet(f"{self.root}/alerts/batch={name}")

    def alerts(self) -> DataFrame:
        """Every alert so far with the batch that caused it."""
        return self.spark.read.schema(f"{ALERTS}, batch string").parquet(f"{self.root}/alerts")

    def run(self, sources: dict[str, StructType], checkpoint: str, files_per_trigger: int = 4) -> None:
        """Consume all files now in the folders ``sources`` as one stream."""
        streams = [self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
                   .select("collection", "fetched_at") for path, schema in sources.items()]
        query = (reduce(DataFrame.unionByName, streams).writeStream
                 .foreachBatch(lambda batch, batch_id: self.apply(batch, f"b{batch_id:09d}"))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        self.weeks.refresh()
