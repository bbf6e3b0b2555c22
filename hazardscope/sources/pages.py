"""Readers for landed JSON page documents of the catalogue and appeal services.

A crawl lands one JSON document per page: catalogue pages hold a ``features``
array of items, appeal pages a ``results`` array of records, and the taxonomy
document an ``ISO_info`` array under ``taxonomies``.  Each reader scans all
pages with a declared schema and turns the array into rows with ``inline``,
so pages are read in parallel and never combined on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hazardscope.sources.tables import APPEAL_RECORDS, IMPACT_PROPERTIES


def item_page_schema(properties: StructType = IMPACT_PROPERTIES) -> StructType:
    """Schema of a catalogue page: items with id, collection and properties."""
    item = StructType([
        StructField("id", StringType()),
        StructField("collection", StringType()),
        StructField("properties", properties),
    ])
    return StructType([StructField("features", ArrayType(item))])


def scan_item_pages(spark: SparkSession, path: str, properties: StructType = IMPACT_PROPERTIES) -> DataFrame:
    """One row per item over all landed catalogue pages under ``path``,
    with the landed page's file name."""
    pages = spark.read.schema(item_page_schema(properties)).option("multiLine", True).json(path)
    return pages.select(F.col("_metadata.file_name").alias("file_name"),
                        F.inline(F.coalesce("features", F.array().cast(item_page_schema(properties)["features"].dataType))))


def scan_appeal_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per appeal record over all landed appeal pages (``results`` arrays)."""
    schema = StructType([StructField("next", StringType()), StructField("results", ArrayType(APPEAL_RECORDS))])
    pages = spark.read.schema(schema).option("multiLine", True).json(path)
    return pages.select(F.inline(F.coalesce("results", F.array().cast(ArrayType(APPEAL_RECORDS)))))


def scan_iso_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Country table (iso3, country, row_no) from the ``taxonomies.ISO_info`` array, numbered in its order."""
    entry = StructType([StructField("ISO3", StringType()), StructField("country", StringType())])
    schema = StructType([StructField("taxonomies", StructType([StructField("ISO_info", ArrayType(entry))]))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    entries = doc.select(F.posexplode("taxonomies.ISO_info").alias("row_no", "entry"))
    return entries.select(F.col("entry.ISO3").alias("iso3"), "entry.country", F.col("row_no").cast("long"))
