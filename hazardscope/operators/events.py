"""Hazard event items: decoding, hazard labels, regions, episodes and clusters.

Event properties arrive as Python-literal text; ``decode_events`` turns them
into typed columns once, in the JVM.  Regions are matched with an array
expression (no join), hazard labels with a lookup.
Episodes come from an ordered scan per (region, hazard), which splits hot keys
over many tasks (see ``hazardscope.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardscope.functions.pyliteral import (
    CODE_LISTS,
    CORRUPT,
    EVENT_PROPERTIES,
    JSON_OPTIONS,
    code_points_to_text,
    hex_escapes_to_unicode,
    parse_schema,
    text_tokens,
    tokens_to_json,
    well_formed_tokens,
)
from hazardscope.functions.timeparse import null_tokens_to_null, parse_iso_utc
from hazardscope.operators.dimensions import REGIONS, label_lookup
from hazardscope.operators.ordered import MICROS_PER_DAY, ordered_scan

UNKNOWN = "unknown"

# A gap of this many whole days or more between reports starts a new episode.
EPISODE_GAP_DAYS = 7

# Start and end of the landing window for event items (UTC, both included).
WINDOW_START = "2021-01-01 00:00:00"
WINDOW_END = "2026-01-01 00:00:00"


def decode_events(items: DataFrame, *extra: str) -> DataFrame:
    """Event items with their properties decoded into typed columns.

    ``decode_error`` flags text that is not a complete Python dict literal;
    such rows keep null values and empty code lists.  ``extra`` names item
    columns to carry along.
    """
    # Each stage is its own projection, so each is computed once per row rather
    # than once for everything that uses it.
    kept = ["id", "collection", "file_name", "fetched_at", *extra, "properties"]
    staged = items.select(*kept, hex_escapes_to_unicode("properties").alias("_text"))
    staged = staged.select(*kept, text_tokens(code_points_to_text("_text")).alias("_tok"))
    staged = staged.select(*kept, tokens_to_json("_tok").alias("_json"), well_formed_tokens("_tok").alias("_ok"))
    staged = staged.select("*", F.from_json("_json", parse_schema(EVENT_PROPERTIES), JSON_OPTIONS).alias("_raw"))
    # A plain code where a list belongs is a list of one; the parser reports such a text and gives its other fields.
    plain = [F.get_json_object("_json", f"$['{name}']") for name in CODE_LISTS]
    repaired = F.col("_raw")
    for name, code in zip(CODE_LISTS, plain):
        one = F.when(F.length(F.trim(code)) > 0, F.array(code))
        repaired = repaired.withField(f"`{name}`", F.coalesce(F.col(f"_raw.`{name}`"), one))
    read = (F.when(F.col(f"_raw.{CORRUPT}").isNull(), F.col("_raw"))
            .when(F.coalesce(*plain).isNotNull(), repaired))
    return typed_events(staged.select(*kept, F.when(F.col("_ok"), read).alias("_p")))


def typed_events(rows: DataFrame) -> DataFrame:
    """Typed columns from the properties in the struct ``_p`` (null: not decodable), beside the other columns."""
    severity = F.col("_p.severity").try_cast("double")
    episode = F.col("_p.`monty:episode_number`").try_cast("double")
    none = F.array().cast("array<string>")
    return rows.select(
        *(c for c in rows.columns if c != "_p"),
        F.col("_p").isNull().alias("decode_error"),
        F.col("_p.datetime").alias("datetime"),
        F.col("_p.start_datetime").alias("start_datetime"),
        F.col("_p.end_datetime").alias("end_datetime"),
        F.col("_p.title").alias("title"),
        F.col("_p.description").alias("description"),
        F.col("_p.`monty:corr_id`").alias("corr_id"),
        F.coalesce("_p.`monty:country_codes`", none).alias("country_codes"),
        F.coalesce("_p.`monty:hazard_codes`", none).alias("hazard_codes"),
        F.when(episode == F.floor(episode), episode.cast("long")).alias("episode_number"),
        F.when(~F.isnan(severity), severity).alias("severity"),
    )


def picked_hazard_code(codes) -> Column:
    """First code of exactly six characters, else the first longest code."""
    arr = F.col(codes) if isinstance(codes, str) else codes
    six = F.get(F.filter(arr, lambda x: F.length(x) == 6), 0)
    longest = F.aggregate(
        arr, F.lit(None).cast("string"),
        lambda acc, x: F.when(F.length(x) > F.coalesce(F.length(acc), F.lit(0)), x).otherwise(acc))
    return F.coalesce(six, longest)


def label_events(decoded: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``picked_code`` and ``hazard`` (its label, or 'unknown')."""
    lookup = label_lookup(labels).select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    picked = decoded.withColumn("picked_code", picked_hazard_code("hazard_codes"))
    joined = picked.join(lookup, picked["picked_code"] == lookup["_code"], "left")
    return joined.withColumn("hazard", F.coalesce("_label", F.lit(UNKNOWN))).drop("_code", "_label")


def region_split(decoded: DataFrame, regions: dict | None = None) -> DataFrame:
    """One row per (region, event row) for every region sharing a country code."""
    regions = regions or REGIONS
    table = F.array(*[F.struct(F.lit(r).alias("region"), F.array(*[F.lit(c) for c in codes]).alias("codes"))
                      for r, codes in regions.items()])
    hits = F.filter(table, lambda r: F.coalesce(F.arrays_overlap(r["codes"], F.col("country_codes")), F.lit(False)))
    return (decoded.withColumn("_region", F.explode(F.transform(hits, lambda r: r["region"])))
            .withColumnRenamed("_region", "region"))


def with_event_times(df: DataFrame) -> DataFrame:
    """Add ``event_time`` (first parsed of datetime, start, end) and ``end_time``."""
    dt = parse_iso_utc(null_tokens_to_null("datetime"))
    start = parse_iso_utc(null_tokens_to_null("start_datetime"))
    end = parse_iso_utc("end_datetime")
    return df.withColumn("event_time", F.coalesce(dt, start, end)).withColumn("end_time", end)


def sessionize(rows: DataFrame, keys: list[str], gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Add ``delta_sd`` (whole days since the previous row of the key, 0 first)
    and ``event_group`` (breaks so far, a break being a gap of ``gap_days``
    whole days or more), ordering by event_time, id and fetched_at."""
    order = [F.col("event_time").asc(), F.col("id").asc(), F.col("fetched_at").asc()]
    scanned = ordered_scan(rows, keys, order, time_col="event_time", break_micros=gap_days * MICROS_PER_DAY)
    gap = F.unix_micros(F.col("event_time")) - F.unix_micros(F.col("_prev_time"))
    return (scanned
            .withColumn("delta_sd", F.coalesce(F.floor(gap / MICROS_PER_DAY), F.lit(0)).cast("long"))
            .withColumn("event_group", F.col("_breaks").cast("long"))
            .drop("_pos", "_prev_time", "_breaks"))


def episode_summary(sessions: DataFrame, keys: list[str], with_ids: bool = True) -> DataFrame:
    """One row per (keys, event_group): extent, countries, members and count.

    Country codes are the sorted distinct union of the members' lists; member
    ids are ordered by (event_time, id), repeats kept.
    """
    group = [*keys, "event_group"]
    aggs = [
        F.min("event_time").alias("start_datetime"),
        F.max("end_time").alias("end_datetime"),
        F.count(F.lit(1)).alias("sub_event_count"),
    ]
    if with_ids:
        aggs.append(F.collect_list(F.struct("event_time", "id")).alias("_members"))
    # Members share few distinct code lists, so the set of lists stays small.
    codes = F.array_distinct(F.flatten(F.collect_set(F.coalesce("country_codes", F.array().cast("array<string>")))))
    aggs.append(F.array_sort(F.filter(codes, lambda c: c.isNotNull())).alias("country_codes"))
    out = sessions.groupBy(*group).agg(*aggs)
    cols = [*group, "start_datetime", "end_datetime", "country_codes"]
    if with_ids:
        out = out.withColumn("id_list", F.transform(F.array_sort("_members"), lambda m: m["id"]))
        cols.append("id_list")
    return out.select(*cols, "sub_event_count")


def latest_version(df: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the latest ``order`` value (copies alike)."""
    best = F.max_by(F.struct(*[c for c in df.columns if c != key]), F.col(order))
    return df.groupBy(key).agg(best.alias("_row")).select(*(c if c == key else F.col("_row")[c].alias(c) for c in df.columns))
