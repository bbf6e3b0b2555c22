"""Keyed summary tables merged batch by batch, restartable after a stop.

A ``SummaryTable`` stores one summary row per key.  Batches are reduced to
summary rows with ``summarize`` and combined with the stored state by
``merge``, which must be associative and commutative (sums, minima, maxima,
bounded top lists).  After every batch the whole state is written under the
batch's name, then a commit marker; the state of the last committed batch is
the current one.  A stop at any point leaves the last committed state intact,
and a replayed batch is skipped once committed, so nothing is lost or counted
twice.  Work per batch is bounded by the batch plus the number of keys, never
by the rows seen so far.

Several consecutive batches can be applied by one Spark job
(``apply_group``): the summaries and the previous state are dealt by key once,
each key is merged anew for the batches that change it, and the states after
each batch are written side by side with dynamic partition overwrite.  The
result is the same as applying the batches one by one, with one job chain per
group instead of per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardscope.session import job_folder

BATCH = "batch"

#: State rows, counted once for each batch of a group, that one task writes.
ROWS_PER_TASK = 200_000


class SummaryTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 summarize: Callable[[DataFrame, list[str]], DataFrame],
                 merge: Callable[[DataFrame, list[str]], DataFrame],
                 finalize: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.summarize = summarize
        self.merge = merge
        self.finalize = finalize
        self._committed = None

    def refresh(self) -> None:
        self._committed = None

    def committed(self) -> list[str]:
        if self._committed is None:
            try:
                rows = self.spark.read.parquet(f"{self.root}/commits").select(BATCH).collect()
                self._committed = sorted({r[BATCH] for r in rows})
            except AnalysisException:
                self._committed = []
        return self._committed

    def state(self, before: str | None = None) -> DataFrame | None:
        """State after the last committed batch, or after the last one named lower than ``before``.

        A batch that added no rows to an empty state leaves no state folder
        (partitioned writes skip empty partitions), so the latest committed
        batch that has one is used; none means the state is still empty.
        """
        for name in reversed(self.committed()):
            if before is not None and name >= before:
                continue
            try:
                return self.spark.read.parquet(f"{self.root}/state/{BATCH}={name}")
            except AnalysisException:
                continue
        return None

    def result(self) -> DataFrame | None:
        state = self.state()
        return None if state is None else self.finalize(state)

    def empty_result(self, source: DataFrame) -> DataFrame:
        """The result for no rows, where batches have the columns of ``source``."""
        return self.finalize(self.merge(self.summarize(source.limit(0), self.keys), self.keys))

    def apply(self, batch: DataFrame, name: str) -> bool:
        """Apply one batch under ``name``; False when it was already committed."""
        return bool(self.apply_group(batch.withColumn("_batch_name", F.lit(name)), "_batch_name", [name]))

    def apply_group(self, rows: DataFrame, name_col: str, names: list[str], at_once: int | None = None) -> list[str]:
        """Apply the batches ``names`` (in this order) whose rows carry their
        batch name in ``name_col``; returns the names applied now.

        With ``at_once``, so many batches are committed at a time.  The rows are
        still read once: their summaries are stored and each commit takes its own.
        """
        done = set(self.committed())
        todo = [n for n in names if n not in done]
        if not todo:
            return []
        index = (F.array_position(F.array(*[F.lit(n) for n in todo]), F.col(name_col)) - 1).cast("int")
        rows = rows.withColumn("_i", index).where(F.col("_i") >= 0).drop(name_col)
        if len(todo) == 1:
            batch = self.summarize(rows.drop("_i"), self.keys)
            previous = self.state()
            if previous is not None:
                # The batch's summaries are dealt by key already, so the state alone moves to join them.
                batch = previous.repartition(*self.keys).unionByName(batch)
            self._commit(self.merge(batch, self.keys).withColumn(BATCH, F.lit(todo[0])), todo)
            return todo
        parts = self.summarize(rows, self.keys + ["_i"])
        stored = job_folder(self.spark, "batch-summaries")
        parts.repartitionByRange("_i", *self.keys).write.parquet(stored)
        parts = self.spark.read.schema(parts.schema).parquet(stored)
        sizes = dict(parts.groupBy("_i").count().collect())
        at_once = at_once or len(todo)
        for start in range(0, len(todo), at_once):
            group = todo[start:start + at_once]
            own = parts.where(F.col("_i").between(start, start + len(group) - 1)).withColumn("_i", F.col("_i") - start)
            self._commit(self._after_each(own, group, sum(sizes.get(start + i, 0) for i in range(len(group)))), group)
        return todo

    def _after_each(self, parts: DataFrame, names: list[str], rows: int) -> DataFrame:
        """The state after each of the batches ``names`` from their summaries, which are ``rows`` and numbered by ``_i``.

        A key is merged for the batches that change it only.  The copies for the
        batches in between are made after that, so that none is shuffled, and
        there are as many tasks as the copies need.
        """
        previous = self.state()
        if previous is not None:
            rows += previous.count()
            parts = previous.withColumn("_i", F.lit(0)).unionByName(parts)
        changes = F.sort_array(F.collect_set("_i").over(Window.partitionBy(*self.keys)))
        spans = F.transform("_changes", lambda first, n: F.struct(
            first.alias("first"), F.coalesce(F.get("_changes", n + 1), F.lit(len(names))).alias("next")))
        spread = parts.repartition(rows * len(names) // ROWS_PER_TASK + 1, *self.keys).withColumn("_changes", changes).withColumn(
            "_span", F.explode(F.filter(spans, lambda span: span["first"] >= F.col("_i")))).drop("_i", "_changes")
        merged = self.merge(spread, [*self.keys, "_span"])
        name = F.explode(F.slice(F.array(*[F.lit(n) for n in names]), F.col("_span.first") + 1, F.col("_span.next") - F.col("_span.first")))
        return merged.withColumn(BATCH, name).drop("_span")

    def _commit(self, states: DataFrame, todo: list[str]) -> None:
        """Write the states after the batches ``todo``, then their markers."""
        self._write_batches(states, f"{self.root}/state")
        marks = self.spark.createDataFrame([(n, True) for n in todo], f"{BATCH} string, ok boolean")
        self._write_batches(marks, f"{self.root}/commits")
        self._committed = sorted({*self.committed(), *todo})

    @staticmethod
    def _write_batches(df: DataFrame, path: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))
