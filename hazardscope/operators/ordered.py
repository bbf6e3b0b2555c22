"""Ordered scans within a key that do not put a whole key into one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  When one key holds a large share of the data that task becomes the
job.  ``ordered_scan`` gives the same answers for positions, previous-row
values and running break counts, but splits hot keys:

1. rows are range-partitioned on (key, order), so a hot key is cut into
   consecutive slices held by different partitions;
2. a window over (partition id, key) computes slice-local positions and
   previous-row values (each slice is at most one partition);
3. a small summary of every slice (row count, first and last order value,
   inner break count) is scanned per key in partition order to get the
   offsets a slice inherits from the slices before it;
4. the summary is joined back to the rows.

Range boundaries are sampled anew whenever a plan runs, so the sliced rows are
stored in the shared job folder once, and the rows and their summary both come
from there.

The summary has one row per (partition, key) slice, so it stays small; Spark
broadcasts it at run time when it is small enough and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardscope.session import job_folder

MICROS_PER_DAY = 86_400_000_000


def ordered_scan(df: DataFrame, keys: list[str], order: list[Column], time_col: str | None = None,
                 break_micros: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position of the row within its key, by ``order``).

    With ``time_col`` also ``_prev_time``: the ``time_col`` of the previous row
    of the key (null for the first).  With ``break_micros`` also ``_breaks``:
    the number of rows so far (this one included) whose gap to the previous
    row is at least ``break_micros`` microseconds.
    """
    slices = job_folder(df.sparkSession, "ordered-scan")
    (df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_pid", F.spark_partition_id())
     .write.parquet(slices))
    ranged = df.sparkSession.read.parquet(slices)
    local_w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = ranged.withColumn("_lrn", F.row_number().over(local_w))
    if time_col is not None:
        local = local.withColumn("_lprev", F.lag(time_col).over(local_w))
        if break_micros is not None:
            gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("_lprev"))
            flag = F.coalesce((gap >= break_micros).cast("long"), F.lit(0))
            local = local.withColumn(
                "_lbreaks", F.sum(flag).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if time_col is not None:
        aggs.append(F.min_by(F.col(time_col), F.col("_lrn")).alias("_first_t"))
        aggs.append(F.max_by(F.col(time_col), F.col("_lrn")).alias("_last_t"))
        if break_micros is not None:
            aggs.append(F.max("_lbreaks").alias("_inner"))
    seg = local.groupBy("_pid", *keys).agg(*aggs)

    key_w = Window.partitionBy(*keys).orderBy("_pid")
    before = key_w.rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    cols = ["_pid", *keys, "_offset"]
    if time_col is not None:
        seg = seg.withColumn("_prev_last", F.lag("_last_t").over(key_w))
        cols.append("_prev_last")
        if break_micros is not None:
            first_gap = F.unix_micros(F.col("_first_t")) - F.unix_micros(F.col("_prev_last"))
            seg = seg.withColumn("_first_flag", F.coalesce((first_gap >= break_micros).cast("long"), F.lit(0)))
            seg = seg.withColumn("_seg_breaks", F.col("_first_flag") + F.col("_inner"))
            seg = seg.withColumn("_break_offset", F.coalesce(F.sum("_seg_breaks").over(before), F.lit(0)))
            cols += ["_first_flag", "_break_offset"]
    seg = seg.select(*[F.col(c).alias(f"_s{c}") if c in keys else F.col(c) for c in cols])

    cond = local["_pid"] == seg["_pid"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(seg[f"_s{k}"])
    joined = local.join(seg, cond).drop(seg["_pid"])
    out = joined.withColumn("_pos", F.col("_offset") + F.col("_lrn"))
    if time_col is not None:
        out = out.withColumn("_prev_time", F.when(F.col("_lrn") == 1, F.col("_prev_last")).otherwise(F.col("_lprev")))
        if break_micros is not None:
            out = out.withColumn("_breaks", F.col("_break_offset") + F.col("_first_flag") + F.col("_lbreaks"))
    drop = ["_pid", "_lrn", "_offset", "_lprev", "_prev_last", "_lbreaks", "_first_flag", "_break_offset",
            *[f"_s{k}" for k in keys]]
    return out.drop(*[c for c in drop if c in out.columns])


def running_counts(df: DataFrame, keys: list[str], order: list[Column], counted: Column) -> DataFrame:
    """Add ``_before``, how many earlier rows of the key are ``counted``, and ``_all``, how many of all its rows are.

    Hot keys are cut into slices as in ``ordered_scan``; a slice inherits the
    count of those before it.  Keys must not be null.
    """
    slices = job_folder(df.sparkSession, "running-counts")
    (df.withColumn("_one", F.coalesce(counted.cast("long"), F.lit(0))).repartitionByRange(*keys, *order)
     .withColumn("_pid", F.spark_partition_id()).write.parquet(slices))
    ranged = df.sparkSession.read.parquet(slices)
    by_slice = Window.partitionBy(*keys).orderBy("_pid")
    offsets = ranged.groupBy("_pid", *keys).agg(F.sum("_one").alias("_n")).select(
        "_pid", *keys, F.coalesce(F.sum("_n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"))
    within = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_so_far", F.sum("_one").over(within)).join(offsets, ["_pid", *keys])
            .withColumn("_before", F.col("_offset") + F.col("_so_far") - F.col("_one"))
            .drop("_pid", "_one", "_so_far", "_offset"))
