"""Regional episodes kept current batch by batch.

An episode ends where nothing is reported for seven days or more, so reports of
one region, hazard and week (counted from 1970 on) always belong together.  The
state holds one row per such week: its first and last report, latest end,
countries and members.  These rows merge in any order, and a report that arrives
late counts as if it had come in time, also where it bridges two episodes.

Episodes are chains of weeks.  They are found when the table is read, from the
weeks' first and last reports, of which a region and hazard have few however many
reports there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardscope.operators import events as V
from hazardscope.operators.ordered import MICROS_PER_DAY
from hazardscope.streaming.summary import SummaryTable

KEYS = ["region", "hazard"]
GAP = V.EPISODE_GAP_DAYS * MICROS_PER_DAY


def _joined(lists: str) -> Column:
    return F.flatten(F.collect_list(lists))


def _week_reports(rows: DataFrame, keys: list[str]) -> DataFrame:
    codes = F.array_distinct(F.flatten(F.collect_set(F.coalesce("country_codes", F.array().cast("array<string>")))))
    return rows.withColumn("week", F.floor(F.unix_micros("event_time") / GAP)).groupBy(*keys).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("end_time").alias("end"),
        codes.alias("codes"), F.collect_list(F.struct("event_time", "id")).alias("members"))


def _merged_weeks(weeks: DataFrame, keys: list[str]) -> DataFrame:
    return weeks.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("end").alias("end"),
        F.array_distinct(_joined("codes")).alias("codes"), _joined("members").alias("members"))


def _episodes(weeks: DataFrame) -> DataFrame:
    """One row per episode, numbered from 0 by time within its region and hazard."""
    by_time = Window.partitionBy(*KEYS).orderBy("week")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    numbers = (weeks.select(*KEYS, "week", "first", "last").withColumn("starts", F.coalesce((pause >= GAP).cast("long"), F.lit(0)))
               .select(*KEYS, "week", F.sum("starts").over(by_time).alias("event_group")))
    return weeks.join(numbers, [*KEYS, "week"]).groupBy(*KEYS, "event_group").agg(
        F.min("first").alias("start_datetime"), F.max("end").alias("end_datetime"),
        F.array_sort(F.array_compact(F.array_distinct(_joined("codes")))).alias("country_codes"),
        F.transform(F.array_sort(_joined("members")), lambda m: m["id"]).alias("id_list"),
        F.sum(F.size("members")).alias("sub_event_count"))


class EpisodeTable(SummaryTable):
    """Episodes of all reports so far; ``prepare`` turns a batch into rows of region, hazard, id, times and countries."""

    def __init__(self, spark: SparkSession, root: str, prepare: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, root, [*KEYS, "week"], _week_reports, _merged_weeks, _episodes)
        self.prepare = prepare

    def apply(self, batch: DataFrame, name: str) -> bool:
        return super().apply(self.prepare(batch), name)
