"""Declared schemas of the landed tables and a reader for them.

Landed tables are Parquet files named ``<table>.parquet`` in one folder.
Reading with a declared schema keeps types stable when a page of the crawl
lacks a field, and lets Spark prune nested columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IMPACT_DETAIL = StructType([
    StructField("type", StringType()),
    StructField("category", StringType()),
    StructField("value", StringType()),
    StructField("unit", StringType()),
    StructField("estimated_type", StringType()),
])

IMPACT_PROPERTIES = StructType([
    StructField("monty:corr_id", StringType()),
    StructField("monty:country_codes", ArrayType(StringType())),
    StructField("monty:hazard_codes", ArrayType(StringType())),
    StructField("monty:impact_detail", IMPACT_DETAIL),
    StructField("datetime", StringType()),
    StructField("title", StringType()),
])

IMPACT_ITEMS = StructType([
    StructField("id", StringType()),
    StructField("collection", StringType()),
    StructField("file_name", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("bbox", ArrayType(DoubleType())),
    StructField("properties", IMPACT_PROPERTIES),
])

# Event items keep their properties as Python-literal text; see
# hazardscope.functions.pyliteral for the decoder.
EVENT_ITEMS = StructType([
    StructField("id", StringType()),
    StructField("collection", StringType()),
    StructField("file_name", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("bbox", ArrayType(DoubleType())),
    StructField("properties", StringType()),
])

APPEAL_RECORDS = StructType([
    StructField("id", LongType()),
    StructField("code", StringType()),
    StructField("name", StringType()),
    StructField("start_date", StringType()),
    StructField("end_date", StringType()),
    StructField("country", StructType([
        StructField("iso3", StringType()),
        StructField("name", StringType()),
        StructField("society_name", StringType()),
    ])),
    StructField("dtype", StructType([
        StructField("id", LongType()),
        StructField("name", StringType()),
    ])),
    StructField("atype", LongType()),
    StructField("status", StringType()),
    StructField("amount_requested", DoubleType()),
    StructField("amount_funded", DoubleType()),
    StructField("num_beneficiaries", LongType()),
    StructField("modified_at", TimestampType()),
])

# Crawled page documents as text: CSV pages of impacts, JSON pages of events and appeals.
LANDED_PAGES = StructType([
    StructField("file_name", StringType()),
    StructField("kind", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

STAC_COLLECTIONS = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("license", StringType()),
    StructField("items_href", StringType()),
    StructField("updated_at", TimestampType()),
])

HAZARD_TAXONOMY = StructType([
    StructField("row_no", LongType()),
    StructField("glide", StringType()),
    StructField("em_dat", StringType()),
    StructField("undrr", StringType()),
    StructField("description", StringType()),
])

HAZARD_LABELS = StructType([
    StructField("code", StringType()),
    StructField("label", StringType()),
])

COUNTRIES = StructType([
    StructField("row_no", LongType()),
    StructField("iso3", StringType()),
    StructField("country", StringType()),
])

EXCHANGE_RATES = StructType([
    StructField("row_no", LongType()),
    StructField("iso3", StringType()),
    StructField("usd_to_local", DoubleType()),
])

SCHEMAS = {
    "impact_items": IMPACT_ITEMS,
    "event_items": EVENT_ITEMS,
    "appeal_records": APPEAL_RECORDS,
    "landed_pages": LANDED_PAGES,
    "stac_collections": STAC_COLLECTIONS,
    "hazard_taxonomy": HAZARD_TAXONOMY,
    "hazard_labels": HAZARD_LABELS,
    "countries": COUNTRIES,
    "exchange_rates": EXCHANGE_RATES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
