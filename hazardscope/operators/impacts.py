"""Impact items to dated, typed impact rows.

One landed impact item carries a correlation id, country and hazard code lists
and one measurement.  ``normalize_impacts`` turns it into one analysis row:
source, date, primary country, hazard (mapped through the taxonomy), impact
type and quantity.  All steps are narrow projections plus one broadcast lookup
of the (bounded) taxonomy, so the plan scans, projects and joins in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardscope.functions import codes as C
from hazardscope.operators.dimensions import hazard_lookup, impact_class

SERIES_KEY = ["source", "country", "hazard", "impact_type"]

PROPS = "properties"
DETAIL = "properties.`monty:impact_detail`"


def flatten_impact_properties(items: DataFrame) -> DataFrame:
    """One column per property plus the outer id and the file-name source."""
    return items.select(
        "id",
        C.source_from_file_name("file_name").alias("source"),
        F.col("properties.`monty:corr_id`").alias("corr_id"),
        F.col("properties.`monty:country_codes`").alias("country_codes"),
        F.col("properties.`monty:hazard_codes`").alias("hazard_codes"),
        F.col("properties.datetime").alias("datetime"),
        F.col("properties.title").alias("title"),
        F.col(f"{DETAIL}.type").alias("detail_type"),
        F.col(f"{DETAIL}.category").alias("detail_category"),
        F.col(f"{DETAIL}.value").alias("detail_value"),
        F.col(f"{DETAIL}.unit").alias("detail_unit"),
        F.col(f"{DETAIL}.estimated_type").alias("detail_estimated_type"),
    )


def impact_measures(items: DataFrame, *extra: str) -> DataFrame:
    """Per item: source, date, country, tag, raw impact type and quantity.

    The hazard code is left unmapped (``tag``); see ``normalize_impacts``.
    """
    return items.select(
        "id",
        *extra,
        C.source_from_file_name("file_name").alias("source"),
        C.corr_id_date("properties.`monty:corr_id`").alias("date"),
        C.last_code("properties.`monty:country_codes`").alias("country"),
        C.last_code("properties.`monty:hazard_codes`").alias("tag"),
        C.impact_type(F.col(f"{DETAIL}.type"), F.col(f"{DETAIL}.category")).alias("impact_type"),
        C.quantity(F.col(f"{DETAIL}.value")).alias("quantity"),
        F.col("properties.`monty:corr_id`").alias("corr_id"),
    )


def taxonomy_lookup(taxonomy: DataFrame) -> DataFrame:
    """The code lookup used by ``map_hazard``."""
    return hazard_lookup(taxonomy).select(
        F.col("code").alias("_code"), F.col("description").alias("_desc"))


def map_hazard(rows: DataFrame, taxonomy: DataFrame, code_col: str = "tag", lookup: DataFrame | None = None) -> DataFrame:
    """Add ``hazard``: the taxonomy description of the code, else the code itself.

    ``lookup`` (from ``taxonomy_lookup``) can be passed to build it once.
    """
    lookup = lookup if lookup is not None else taxonomy_lookup(taxonomy)
    return (rows.join(lookup, rows[code_col] == lookup["_code"], "left")
            .withColumn("hazard", F.coalesce("_desc", code_col))
            .drop("_code", "_desc"))


def normalize_impacts(items: DataFrame, taxonomy: DataFrame, *extra: str, lookup: DataFrame | None = None) -> DataFrame:
    """All impact rows, dated or not, with their mapped hazard."""
    return map_hazard(impact_measures(items, *extra), taxonomy, lookup=lookup)


def impact_series(items: DataFrame, taxonomy: DataFrame, lookup: DataFrame | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """Dated impact rows of every series (repeats kept), raw impact types.

    ``extra`` names item columns to carry along (such as a batch tag).
    """
    extra = extra or []
    rows = normalize_impacts(items, taxonomy, *extra, lookup=lookup).where(F.col("date").isNotNull())
    return rows.select("id", *extra, "source", "country", "date", "hazard", "tag",
                       "impact_type", "quantity", "corr_id")


def unmapped_hazard_codes(items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Sorted distinct last hazard codes that the taxonomy cannot map.

    Runs over every row, undated ones included, and can list 'unknown'.
    """
    tags = items.select(C.last_code("properties.`monty:hazard_codes`").alias("code"))
    lookup = hazard_lookup(taxonomy).select("code")
    return tags.join(lookup, "code", "left_anti").distinct().orderBy("code")


def people_rollup_types(items: DataFrame) -> DataFrame:
    """Alternative impact type per item where every person group is 'people'."""
    cat = F.coalesce(F.col(f"{DETAIL}.category"), F.lit(""))
    return items.select(
        "id",
        cat.alias("category"),
        F.concat(F.coalesce(F.col(f"{DETAIL}.type"), F.lit(C.UNKNOWN)), F.lit("_"),
                 C.people_category(cat)).alias("impact_type"),
    )


def impact_type_profile(items: DataFrame) -> DataFrame:
    """Row counts per raw (type, category) with the impact type and class they get."""
    counted = items.groupBy(
        F.col(f"{DETAIL}.type").alias("type"),
        F.col(f"{DETAIL}.category").alias("category"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    label = C.impact_label(C.impact_type(F.col("type"), F.col("category")))
    return counted.select("type", "category", "rows", label.alias("impact_type"),
                          impact_class(label).alias("impact_class"))


def quarantine_reasons(items: DataFrame) -> DataFrame:
    """One row per (impact row, reason) that keeps it out of every series.

    Reasons: 'no_date' (no valid yyyyMMdd in the correlation id), 'bad_value'
    (non-null value that is not a decimal number, or NaN) and 'no_detail'.
    """
    value = F.col(f"{DETAIL}.value")
    reasons = F.array(
        F.when(C.corr_id_date("properties.`monty:corr_id`").isNull(), F.lit("no_date")),
        F.when(value.isNotNull() & C.quantity(value).isNull(), F.lit("bad_value")),
        F.when(F.col(f"{DETAIL}").isNull(), F.lit("no_detail")),
    )
    return (items.select(
        "id", "fetched_at",
        F.explode(F.array_compact(reasons)).alias("reason"),
        F.col("properties.`monty:corr_id`").alias("corr_id"),
        value.alias("value"),
    ))


def usable_impacts(items: DataFrame) -> DataFrame:
    """Impact rows that can enter a series (the complement of the quarantine)."""
    value = F.col(f"{DETAIL}.value")
    ok = (C.corr_id_date("properties.`monty:corr_id`").isNotNull()
          & F.col(DETAIL).isNotNull()
          & (value.isNull() | C.quantity(value).isNotNull()))
    return items.where(ok)
