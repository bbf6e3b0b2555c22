"""Event jobs: landed event items to labelled regional events, episodes,
country episodes, cross-country clusters and impact links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.functions.timeparse import null_tokens_to_null, parse_iso_utc, utc_instant
from hazardscope.operators import events as V
from hazardscope.operators.dimensions import hazard_lookup, label_lookup
from hazardscope.operators.graph import connected_components
from hazardscope.operators.impacts import impact_measures
from hazardscope.session import job_folder
from hazardscope.sources.sinks import write_report_csv, write_table
from hazardscope.sources.tables import Tables

REGION_KEYS = ["region", "hazard"]

# Decoded event items per session, folder and state of the table's files.
_DECODED: dict[tuple, DataFrame] = {}


def decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded event items, materialised once.

    Decoding the literal text is the expensive step, and most event plans
    branch (ordered scans, summaries joined back), so the decoded columns are
    written once as compressed columns and every branch reads those it needs.  The
    raw text is kept only for rows that fail to decode.  Newly landed or
    rewritten files are decoded anew.
    """
    items = Tables(spark, folder).event_items
    file = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    files = items.select(file.alias("file")).distinct().agg(F.bit_xor("file"), F.count(F.lit(1))).first()
    key = (id(spark), folder, *files)
    if key not in _DECODED:
        decoded = V.decode_events(items, "bbox")
        slim = decoded.withColumn("properties", F.when(F.col("decode_error"), F.col("properties")))
        stored = job_folder(spark, "decoded-events")
        slim.write.parquet(stored)
        _DECODED[key] = spark.read.schema(slim.schema).parquet(stored)
    return _DECODED[key]


def decode_legacy_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event properties with a decode-error flag, one row per event item."""
    return decoded_events(spark, folder).select(
        "id", "fetched_at", "decode_error", "datetime", "start_datetime", "end_datetime", "title",
        "description", "corr_id", "country_codes", "hazard_codes", "episode_number", "severity")


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows whose properties do not decode, with id and raw text."""
    return decoded_events(spark, folder).where("decode_error").select("id", "fetched_at", "properties")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return V.label_events(decoded_events(spark, folder), Tables(spark, folder).hazard_labels)


def event_hazard_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard label of every event item, from its picked code."""
    return _labelled(spark, folder).select("id", "fetched_at", "picked_code", "hazard")


def regional_event_split(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows of the logistics regions, once per region they touch."""
    return V.region_split(decoded_events(spark, folder)).select(
        "region", "id", "collection", "datetime", "start_datetime", "end_datetime", "title",
        "description", "country_codes", "hazard_codes")


def labelled_regional_events(spark: SparkSession, folder: str) -> DataFrame:
    """Regional event rows with their hazard label in the fixed layout."""
    return V.region_split(_labelled(spark, folder)).select(
        "region", "id", "hazard", "datetime", "title", "description", "start_datetime", "end_datetime",
        "country_codes", "collection")


def regional_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Regional event rows with event times, whole-day gaps and episode numbers (all columns)."""
    return sessions_of(_labelled(spark, folder))


def sessions_of(labelled: DataFrame) -> DataFrame:
    """``regional_sessions`` of labelled events from any table."""
    rows = V.with_event_times(V.region_split(labelled)).where(F.col("event_time").isNotNull())
    rows = rows.select("region", "hazard", "id", "fetched_at", "event_time", "end_time", "country_codes",
                       "collection")
    return V.sessionize(rows, REGION_KEYS)


def sessionized_regional_events(spark: SparkSession, folder: str) -> DataFrame:
    """Regional events with whole-day gaps and episode numbers."""
    return regional_sessions(spark, folder).select(
        "region", "hazard", "id", "event_time", "end_time", "country_codes", "collection", "delta_sd",
        "event_group")


def regional_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Regional disaster episodes: extent, countries and member reports."""
    return V.episode_summary(regional_sessions(spark, folder), REGION_KEYS)


def country_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes per country and hazard, worldwide."""
    rows = V.with_event_times(_labelled(spark, folder)).where(F.col("event_time").isNotNull())
    rows = rows.select("id", "fetched_at", "hazard", "event_time",
                       F.explode(F.array_distinct(F.filter("country_codes", lambda c: c.isNotNull()))).alias("country"))
    sessions = V.sessionize(rows, ["country", "hazard"])
    return sessions.groupBy("country", "hazard", "event_group").agg(
        F.min("event_time").alias("start_datetime"),
        F.max("event_time").alias("end_datetime"),
        F.count(F.lit(1)).alias("sub_event_count"),
    )


def regional_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per region and per collection within the region."""
    split = regional_event_split(spark, folder)
    per = split.groupBy("region", "collection").agg(F.count(F.lit(1)).alias("rows"))
    totals = per.groupBy("region").agg(F.sum("rows").alias("region_rows"))
    return per.where(F.col("collection").isNotNull()).join(totals, "region").select(
        "region", "collection", "rows", F.col("region_rows").cast("long").alias("region_rows"))


def linked_disaster_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-country clusters of reports linked by chains of nearby reports.

    Two reports are linked when they share a hazard (not 'unknown') and a
    country and are less than seven days apart.  Within one (hazard, country)
    the linked reports form runs of consecutive reports, so a run is found by
    sessionizing; clusters are then the connected components of the
    report-run graph.  No pairs of reports are ever formed.
    """
    needed = decoded_events(spark, folder).select("id", "fetched_at", "hazard_codes", "country_codes", "datetime",
                                            "start_datetime", "end_datetime")
    nodes = V.latest_version(needed)
    nodes = V.with_event_times(V.label_events(nodes, Tables(spark, folder).hazard_labels))
    linkable = nodes.where((F.col("hazard") != V.UNKNOWN) & F.col("event_time").isNotNull())
    rows = linkable.select("id", "fetched_at", "hazard", "event_time",
                           F.explode(F.array_distinct(F.filter("country_codes", lambda c: c.isNotNull()))).alias("country"))
    runs = V.sessionize(rows, ["hazard", "country"])
    edges = runs.select("id", F.concat_ws("\u0001", "hazard", "country", F.col("event_group").cast("string")).alias("run"))
    labels = connected_components(spark, nodes.select("id"), edges)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def _current_impacts(spark: SparkSession, folder: str) -> DataFrame:
    measures = impact_measures(Tables(spark, folder).impact_items, "fetched_at")
    return V.latest_version(measures.select("id", "fetched_at", "source", "corr_id", "impact_type", "quantity"))


def event_impact_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Impacts reported per event correlation id and impact type."""
    events = (decoded_events(spark, folder).where(~F.col("decode_error") & F.col("corr_id").isNotNull())
              .select("corr_id").distinct())
    linked = _current_impacts(spark, folder).join(events, "corr_id")
    return linked.groupBy("corr_id", "impact_type").agg(
        F.sum("quantity").alias("quantity_total"),
        F.count(F.lit(1)).alias("impact_rows"),
        F.count_distinct("source").alias("source_count"),
    )


def episode_impact_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Impacts reported for each regional episode through its members' correlation ids."""
    members = regional_sessions(spark, folder).select("region", "hazard", "event_group", "id").distinct()
    corr = (decoded_events(spark, folder).where(~F.col("decode_error") & F.col("corr_id").isNotNull())
            .select("id", "corr_id").distinct())
    episode_corr = members.join(corr, "id").select("region", "hazard", "event_group", "corr_id").distinct()
    linked = episode_corr.join(_current_impacts(spark, folder), "corr_id")
    per_impact = linked.select("region", "hazard", "event_group", "impact_type", "id", "quantity").distinct()
    return per_impact.groupBy("region", "hazard", "event_group", "impact_type").agg(
        F.sum("quantity").alias("quantity_total"),
        F.count(F.lit(1)).alias("impact_rows"),
    )


def hazard_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each raw hazard code per collection, and whether the
    taxonomy and the label table know it."""
    t = Tables(spark, folder)
    impact_codes = t.impact_items.select("collection", F.explode("properties.`monty:hazard_codes`").alias("code"))
    event_codes = (decoded_events(spark, folder).where(~F.col("decode_error"))
                   .select("collection", F.explode("hazard_codes").alias("code")))
    counts = (impact_codes.unionByName(event_codes).where(F.col("code").isNotNull())
              .groupBy("collection", "code").agg(F.count(F.lit(1)).alias("rows")))
    known = hazard_lookup(t.hazard_taxonomy).select(F.col("code").alias("_tcode"))
    labels = label_lookup(t.hazard_labels).select(F.col("code").alias("_lcode"), "label")
    out = counts.join(known, counts["code"] == known["_tcode"], "left").join(
        labels, counts["code"] == labels["_lcode"], "left")
    return out.select("collection", "code", "rows", F.col("_tcode").isNotNull().alias("in_taxonomy"), "label")


def land_event_items(spark: SparkSession, folder: str) -> DataFrame:
    """Event items of event collections whose time meets the landing window."""
    d = decoded_events(spark, folder).where(F.col("collection").endswith("events"))
    dt = parse_iso_utc(null_tokens_to_null("datetime"))
    start = parse_iso_utc(null_tokens_to_null("start_datetime"))
    end = parse_iso_utc(null_tokens_to_null("end_datetime"))
    timed = d.select("id", "collection", F.translate("collection", "-", "_").alias("collection_dir"), "fetched_at",
                     dt.alias("datetime"), start.alias("start_datetime"), end.alias("end_datetime"))
    lo = utc_instant(V.WINDOW_START)
    hi = utc_instant(V.WINDOW_END)
    keep = (F.coalesce("start_datetime", "datetime") <= hi) & (F.coalesce("end_datetime", "datetime") >= lo)
    return timed.where(keep)


def run_regional_episodes(spark: SparkSession, folder: str, out: str) -> dict:
    """Whole episode job: writes quarantined rows, labelled events and cleaned
    event rows per region, and one episode file per region."""
    write_table(event_quarantine(spark, folder), f"{out}/event_quarantine")
    write_report_csv(labelled_regional_events(spark, folder), f"{out}/labelled_events", by=["region"])
    sessions_path = f"{out}/sessionized_events"
    write_table(sessionized_regional_events(spark, folder), sessions_path, by=["region"])
    write_report_csv(regional_event_split(spark, folder), f"{out}/events", by=["region"])
    stored = spark.read.parquet(sessions_path)
    episodes = V.episode_summary(stored.withColumn("fetched_at", F.lit(None).cast("timestamp")), REGION_KEYS)
    write_report_csv(episodes, f"{out}/episodes", by=["region"])
    return {"episodes": f"{out}/episodes", "sessions": sessions_path}



def unmapped_event_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, distinct picked hazard codes of decodable event items
    that the label table does not know."""
    labelled = _labelled(spark, folder).where(~F.col("decode_error") & F.col("picked_code").isNotNull())
    return (labelled.where(F.col("hazard") == V.UNKNOWN).select("collection", F.col("picked_code").alias("code"))
            .distinct())
