"""Small dimension tables: hazard taxonomy, labels, countries, rates, regions.

Each dimension is made unique on its key before it is joined, so lookups
never multiply fact rows.  How they are joined is left to Spark, which knows the
size of their files and of what earlier stages wrote, and broadcasts small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Regions of the logistics jobs and the ISO3 codes they cover.
REGIONS = {
    "drc": ("COD", "COG", "RWA", "BDI"),
    "moz": ("MOZ", "AGO"),
}

# Impact labels (impact type with '_' as space) and the class each belongs to.
IMPACT_CLASSES = {
    "affected direct people": "Affected",
    "affected total people": "Affected",
    "affected indirect people": "Affected Indirect",
    "cost local currency": "Cost Local Currency",
    "cost usd uncertain": "Cost USD",
    "death people": "Deaths",
    "relocated people": "Displaced",
    "displaced internal people": "Displaced",
    "evacuated people": "Evacuated",
}

# Class given to an impact label outside the table above.
OTHER_CLASS = "Other"

# Sources whose estimates are compared and ranked, in their ranking order.
RANKED_SOURCES = ("desinventar", "emdat", "gdacs", "idmc", "gfd", "pdc")

# Classes that get a risk ranking.
RANKED_CLASSES = ("Affected", "Deaths", "Displaced", "Cost USD")

# Taxonomy schemes in priority order: a GLIDE code beats EM-DAT beats UNDRR.
TAXONOMY_SCHEMES = ("glide", "em_dat", "undrr")


def hazard_lookup(taxonomy: DataFrame) -> DataFrame:
    """One row per hazard code: (code, description, scheme).

    Every non-null code cell of a row with a description offers that
    description ('/' written as '-').  The winning offer comes from the
    highest-priority scheme holding the code; within it the highest row_no.
    """
    offers = None
    for rank, scheme in enumerate(TAXONOMY_SCHEMES):
        part = taxonomy.select(
            F.col(scheme).alias("code"),
            F.translate("description", "/", "-").alias("description"),
            F.lit(scheme).alias("scheme"),
            F.lit(rank).alias("scheme_rank"),
            "row_no",
        ).where(F.col("code").isNotNull() & F.col("description").isNotNull())
        offers = part if offers is None else offers.unionByName(part)
    best = F.min(F.struct("scheme_rank", (-F.col("row_no")).alias("neg_row"), "description", "scheme"))
    return offers.groupBy("code").agg(best.alias("w")).select("code", "w.description", "w.scheme")


def last_row_wins(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) of the highest-row_no row per key, null values included."""
    return df.groupBy(key).agg(F.max_by(F.col(value), F.col("row_no")).alias(value))


def country_lookup(countries: DataFrame) -> DataFrame:
    """iso3 -> country name; the last listed row wins even if its name is null."""
    return last_row_wins(countries, "iso3", "country")


def rate_lookup(rates: DataFrame) -> DataFrame:
    """iso3 -> usd_to_local; the last listed row wins."""
    return last_row_wins(rates, "iso3", "usd_to_local")


def label_lookup(labels: DataFrame) -> DataFrame:
    """code -> hazard label (codes are unique in the label table)."""
    return labels.select("code", "label").dropDuplicates(["code"])


def regions_frame(spark: SparkSession, regions: dict | None = None) -> DataFrame:
    """Fixed (region, iso3) table of the logistics regions."""
    regions = regions or REGIONS
    rows = [(r, c) for r, codes in regions.items() for c in codes]
    return spark.createDataFrame(rows, "region string, iso3 string")


def impact_class(label_col) -> F.Column:
    """Impact class of an impact label; 'Other' outside the class table."""
    c = F.col(label_col) if isinstance(label_col, str) else label_col
    expr = None
    for label, klass in IMPACT_CLASSES.items():
        expr = F.when(c == label, klass) if expr is None else expr.when(c == label, klass)
    return expr.otherwise(F.lit(OTHER_CLASS))


def source_position(source_col) -> F.Column:
    """Position of a source in the ranking order (1-based), null if absent."""
    c = F.col(source_col) if isinstance(source_col, str) else source_col
    expr = None
    for i, s in enumerate(RANKED_SOURCES, start=1):
        expr = F.when(c == s, i) if expr is None else expr.when(c == s, i)
    return expr
