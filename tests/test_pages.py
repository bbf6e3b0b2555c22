"""JSON page readers round-trip rows written from the landed tables."""

import json

from pyspark.sql import functions as F

from hazardscope.sources.pages import scan_appeal_pages, scan_iso_taxonomy, scan_item_pages
from tests.compare import normalise


def rows(df, cols):
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def test_item_pages_round_trip(spark, odd, tmp_path):
    items = spark.read.parquet(f"{odd}/impact_items.parquet").select("id", "collection", "properties")
    pages = items.groupBy(F.pmod(F.xxhash64("id"), F.lit(7)).alias("page")).agg(
        F.collect_list(F.struct("id", "collection", "properties")).alias("features"))
    (tmp_path / "pages").mkdir()
    for i, r in enumerate(pages.select(F.to_json(F.struct("features")).alias("doc")).collect()):
        (tmp_path / "pages" / f"impacts_p{i}.json").write_text(r["doc"])
    got = scan_item_pages(spark, str(tmp_path / "pages"))
    cols = ["id", "collection", "properties"]
    assert rows(got, cols) == rows(items, cols)
    assert got.where(F.col("file_name").isNull()).count() == 0


def test_appeal_pages_round_trip(spark, odd, tmp_path):
    appeals = spark.read.parquet(f"{odd}/appeal_records.parquet")
    pages = appeals.groupBy(F.pmod(F.col("id"), F.lit(5)).alias("p")).agg(
        F.collect_list(F.struct(*appeals.columns)).alias("results")).select(F.lit(None).cast("string").alias("next"),
                                                                           "results")
    (tmp_path / "appeals").mkdir()
    for i, r in enumerate(pages.select(F.to_json(F.struct("next", "results")).alias("doc")).collect()):
        (tmp_path / "appeals" / f"page_{i}.json").write_text(r["doc"])
    got = scan_appeal_pages(spark, str(tmp_path / "appeals"))
    assert rows(got, ["id", "code", "modified_at"]) == rows(appeals, ["id", "code", "modified_at"])
    assert got.count() == appeals.count()


def test_iso_taxonomy(spark, tmp_path):
    # Made-up taxonomy document for the test.
    doc = {"taxonomies": {"ISO_info": [{"ISO3": "MOZ", "country": "Mozambique"}, {"ISO3": "AGO", "country": None}]}}
    (tmp_path / "iso.json").write_text(json.dumps(doc))
    got = sorted(tuple(r) for r in scan_iso_taxonomy(spark, str(tmp_path / "iso.json")).collect())
    assert got == [("AGO", None, 1), ("MOZ", "Mozambique", 0)]
