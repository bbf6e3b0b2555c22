"""Resumable landing of tables in bounded files.

A landing run is split into batches of one fetch month (UTC) each.  Each
batch is written into its own folder with overwrite semantics and, only after
its files are complete, a commit marker is written.  A run that stops midway
leaves at most one uncommitted batch; the next run skips committed batches
and rewrites the uncommitted one from scratch, so no row is lost or stored
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardscope.functions.timeparse import utc_date, utc_instant

ROWS_PER_FILE = 1000


def committed_batches(spark: SparkSession, out: str) -> set[str]:
    """Batch names whose commit marker exists under ``out/commits``."""
    try:
        rows = spark.read.parquet(f"{out}/commits").select("batch").distinct().collect()
    except AnalysisException:
        return set()
    return {r["batch"] for r in rows}


def in_month(time_col: str, month: str) -> Column:
    """Whether a time lies in the UTC month 'yyyy-MM', as plain bounds that file scans can skip by."""
    year, number = map(int, month.split("-"))
    after = f"{year + number // 12:04d}-{number % 12 + 1:02d}"
    return (F.col(time_col) >= utc_instant(f"{month}-01 00:00:00")) & (F.col(time_col) < utc_instant(f"{after}-01 00:00:00"))


def land_in_batches(spark: SparkSession, df: DataFrame, time_col: str, out: str, by: list[str],
                    rows_per_file: int = ROWS_PER_FILE, stop_after: int | None = None,
                    split_on: list[str] | None = None) -> list[str]:
    """Write ``df`` under ``out/table`` partitioned by the month of ``time_col`` then ``by``.

    Files hold at most ``rows_per_file`` rows.  Rows are range-partitioned on
    ``by`` plus ``split_on`` so a hot partition value is written by several
    tasks.  Batches run oldest first;
    ``stop_after`` ends the run after that many new batches (to model a stop).
    Returns the batches written by this run.
    """
    month = F.date_format(utc_date(time_col), "yyyy-MM").alias("batch")
    names = sorted(r["batch"] for r in df.select(month).distinct().collect())
    done = committed_batches(spark, out)
    written = []
    for name in names:
        if name in done:
            continue
        if stop_after is not None and len(written) >= stop_after:
            break
        part = df.where(in_month(time_col, name))
        order = [*by, *(split_on or [])]
        (part.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
         .option("maxRecordsPerFile", rows_per_file).partitionBy(*by)
         .parquet(f"{out}/table/batch={name}"))
        spark.createDataFrame([(name,)], "batch string").write.mode("overwrite").parquet(
            f"{out}/commits/batch={name}")
        written.append(name)
    return written


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The committed rows of a landing folder (uncommitted batches left out)."""
    done = sorted(committed_batches(spark, out))
    if not done:
        raise FileNotFoundError(f"no committed batch under {out}")
    table = spark.read.option("basePath", f"{out}/table").parquet(*[f"{out}/table/batch={b}" for b in done])
    return table.drop("batch")
