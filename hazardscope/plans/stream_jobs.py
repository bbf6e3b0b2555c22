"""Streaming and resumable jobs over the landed tables.

Each function lands the table's rows as files in a fresh job folder under the
session's checkpoint root, in two waves.  The stream consumes the first wave
and stops; the second wave lands and the stream restarts from its checkpoint,
as after an outage.  The returned table is the result after both waves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.functions.timeparse import utc_date
from hazardscope.operators import upserts as U
from hazardscope.operators.appeals import appeals_after_events
from hazardscope.session import job_folder
from hazardscope.sources.tables import SCHEMAS, Tables
from hazardscope.streaming import jobs as S
from hazardscope.streaming.silences import SilenceWatch


#: Files that a wave lands as and files per micro-batch, for every so many rows of the table.
ROWS, FILES, BATCH_FILES = 2_000_000, 16, 4


def _two_waves(df: DataFrame, order_col: str) -> tuple[DataFrame, DataFrame, int]:
    """The earlier and the later rows, and how many times ``ROWS`` there are.

    Larger tables land as more files, not larger ones, and as many more go into
    a micro-batch: no task takes a growing share, and the state is rewritten as often.
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    size = n // ROWS + 1
    if lo is None:
        return df, df.limit(0), size
    middle = lo + (hi - lo) / 2
    return df.where(F.col(order_col) <= F.lit(middle)), df.where(F.col(order_col) > F.lit(middle)), size


def _stream_in_waves(spark: SparkSession, name: str, source: DataFrame, schema, table_factory,
                     order_col: str = "fetched_at") -> DataFrame:
    work = job_folder(spark, name)
    table = table_factory(f"{work}/table")
    first, second, size = _two_waves(source, order_col)
    for wave in (first, second):
        S.stage_files(wave, f"{work}/landing", order_col, FILES * size)
        S.run_stream(spark, f"{work}/landing", schema, table, f"{work}/checkpoint", BATCH_FILES * size)
    result = table.result()
    if result is None:
        raise RuntimeError(f"{name}: no batch was applied")
    return result


def streaming_return_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return-period table kept current while impact items stream in."""
    t = Tables(spark, folder)
    return _stream_in_waves(spark, "streaming_return_periods", t.impact_items, SCHEMAS["impact_items"],
                            lambda root: S.return_period_table(spark, root, t.hazard_taxonomy))


def streaming_regional_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Regional episodes kept current while event items stream in."""
    t = Tables(spark, folder)
    return _stream_in_waves(spark, "streaming_regional_episodes", t.event_items, SCHEMAS["event_items"],
                            lambda root: S.episode_table(spark, root, t.hazard_labels))


def streaming_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows and distinct ids per table, collection and fetch day."""
    t = Tables(spark, folder)
    parts = []
    for name in ("impact_items", "event_items"):
        parts.append(_stream_in_waves(spark, f"streaming_landing_counts_{name}", getattr(t, name), SCHEMAS[name],
                                      lambda root, n=name: S.landing_count_table(spark, root, n)))
    return parts[0].unionByName(parts[1])


def streaming_current_items(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming upsert of impact items keyed by item id."""
    t = Tables(spark, folder)
    return _stream_in_waves(
        spark, "streaming_current_items", t.impact_items, SCHEMAS["impact_items"],
        lambda root: S.current_state_table(spark, root, "id", "fetched_at", U.IMPACT_COLUMNS, U.impact_versions))


def streaming_appeal_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming upsert of appeal records, latest modification winning."""
    t = Tables(spark, folder)
    return _stream_in_waves(
        spark, "streaming_appeal_upserts", t.appeal_records, SCHEMAS["appeal_records"],
        lambda root: S.current_state_table(spark, root, "id", "modified_at", U.APPEAL_COLUMNS, U.appeal_versions),
        order_col="modified_at")


def streaming_page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed impact items kept current while crawled pages stream in."""
    return _stream_in_waves(spark, "streaming_page_items", Tables(spark, folder).landed_pages, SCHEMAS["landed_pages"],
                            lambda root: S.page_item_table(spark, root))


def streaming_event_appeals(spark: SparkSession, folder: str) -> DataFrame:
    """Events with the appeals of the next 60 days, while new versions of both stream in.

    A later version can change the country, hazard or time of an event or
    appeal, so both sides keep the latest version of every record and are
    matched when read; no match has to be taken back.
    """
    t = Tables(spark, folder)
    work = job_folder(spark, "event-appeals")
    events = S.latest_event_table(spark, f"{work}/events", t.hazard_labels)
    appeals = S.latest_appeal_table(spark, f"{work}/appeals")
    sides = [("event_items", events, "fetched_at"), ("appeal_records", appeals, "modified_at")]
    waves = {name: _two_waves(getattr(t, name), order) for name, _, order in sides}
    for wave in range(2):
        for name, table, order in sides:
            size = waves[name][2]
            S.stage_files(waves[name][wave], f"{work}/landing/{name}", order, FILES * size)
            S.run_stream(spark, f"{work}/landing/{name}", SCHEMAS[name], table, f"{work}/checkpoint/{name}", BATCH_FILES * size)
    known, answers = (table.result() or table.empty_result(getattr(t, name)) for name, table, _ in sides)
    return appeals_after_events(known.where(~F.col("decode_error")), answers)


def streaming_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of seven days or more in which a collection landed nothing, kept current while items stream in."""
    t = Tables(spark, folder)
    work = job_folder(spark, "silences")
    watch = SilenceWatch(spark, f"{work}/table")
    names = ("impact_items", "event_items")
    waves = {name: _two_waves(getattr(t, name), "fetched_at") for name in names}
    size = max(waves[name][2] for name in names)
    for wave in range(2):
        for name in names:
            S.stage_files(waves[name][wave], f"{work}/landing/{name}", files=FILES * size)
        watch.run({f"{work}/landing/{name}": SCHEMAS[name] for name in names}, f"{work}/checkpoint", BATCH_FILES * size)
    return watch.weeks.result() or watch.weeks.empty_result(t.impact_items)


def run_daily_return_periods(spark: SparkSession, folder: str, root: str, stop_after: int | None = None,
                             days_per_job: int = 16) -> list[str]:
    """Apply impact items one fetch day (UTC) at a time, oldest first, to the
    return-period table under ``root``; resumes after the last committed day.

    Every day gets its own committed state.  The items are read once, and up to
    ``days_per_job`` days are committed by one Spark job (see
    ``SummaryTable.apply_group``); ``stop_after`` ends the run after that many
    days, as a stop would.
    """
    t = Tables(spark, folder)
    items = t.impact_items.withColumn("_day", utc_date("fetched_at"))
    table = S.return_period_table(spark, root, t.hazard_taxonomy)
    days = sorted(r["_day"] for r in items.select("_day").distinct().collect())
    pending = [d for d in days if f"d{d.isoformat()}" not in set(table.committed())]
    if stop_after is not None:
        pending = pending[:stop_after]
    if not pending:
        return []
    rows = (items.where(F.col("_day").between(F.lit(pending[0]), F.lit(pending[-1])))
            .withColumn("_batch_name", F.concat(F.lit("d"), F.col("_day").cast("string"))).drop("_day"))
    return table.apply_group(rows, "_batch_name", [f"d{d.isoformat()}" for d in pending], at_once=days_per_job)


def resume_return_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods over daily landing batches, stopped midway and resumed."""
    t = Tables(spark, folder)
    root = f"{job_folder(spark, 'resume_return_periods')}/table"
    days = t.impact_items.select(utc_date("fetched_at")).distinct().count()
    run_daily_return_periods(spark, folder, root, stop_after=days // 2)
    run_daily_return_periods(spark, folder, root)
    result = S.return_period_table(spark, root, t.hazard_taxonomy).result()
    if result is None:
        raise RuntimeError("resume_return_periods: no batch was applied")
    return result
