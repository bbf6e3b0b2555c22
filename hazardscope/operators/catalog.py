"""Catalogue collections: which to download and how to reach their items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Impact sources already held locally; their collections are not downloaded again.
HELD_IMPACT_SOURCES = ("desinventar", "emdat", "gdacs", "idmc")

# Path segment every item link must contain.
STAC_SEGMENT = "stac"


def select_impact_collections(collections: DataFrame, held=HELD_IMPACT_SOURCES) -> DataFrame:
    """Impact collections still to download: ids ending '-impacts', minus held sources."""
    held_prefix = None
    for s in held:
        c = F.col("id").startswith(s)
        held_prefix = c if held_prefix is None else (held_prefix | c)
    return collections.where(F.col("id").endswith("-impacts") & ~held_prefix).select("id", "items_href")


def select_event_collections(collections: DataFrame) -> DataFrame:
    """Every event collection: ids ending in 'events', hyphen or not."""
    return collections.where(F.col("id").endswith("events")).select("id", "items_href")


def repaired_link(href, segment: str = STAC_SEGMENT) -> Column:
    """Link with ``segment`` as its fourth '/'-separated piece when no piece equals it.

    Pieces are split on '/', empty ones included; with fewer than three pieces
    the segment goes last.  A null link stays null.
    """
    h = F.col(href) if isinstance(href, str) else href
    pieces = F.split(h, "/", -1)
    inserted = F.when(F.size(pieces) >= 3, F.array_insert(pieces, 4, F.lit(segment))).otherwise(
        F.concat(pieces, F.array(F.lit(segment))))
    return F.when(h.isNull(), F.lit(None).cast("string")).when(
        F.array_contains(pieces, segment), h).otherwise(F.array_join(inserted, "/"))


def repair_collection_links(collections: DataFrame) -> DataFrame:
    return collections.select("id", "items_href", repaired_link("items_href").alias("repaired_href"))


def flatten_properties(items: DataFrame, keep: list[str], properties: str = "properties") -> DataFrame:
    """Lift every field of the ``properties`` struct to a column and add the
    outer ``keep`` columns; on a name clash the outer value wins."""
    fields = [f.name for f in items.schema[properties].dataType.fields]
    inner = [F.col(f"{properties}.`{n}`").alias(n) for n in fields if n not in keep]
    return items.select(*inner, *keep)
