"""Impact jobs: landed impact items to series, return periods and profiles.

Every function named after a table takes ``(spark, folder)``, where ``folder``
holds the landed Parquet tables, and returns a lazy DataFrame.  ``run_*``
functions execute a whole job and write its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.operators import estimates as E
from hazardscope.operators import impacts as I
from hazardscope.operators import dimensions as D
from hazardscope.sources.sinks import write_report_csv, write_table
from hazardscope.sources.tables import Tables


def impact_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dated impact rows of every series, repeats kept, raw impact types."""
    t = Tables(spark, folder)
    return I.impact_series(t.impact_items, t.hazard_taxonomy)


def impact_return_periods(spark: SparkSession, folder: str) -> DataFrame:
    """1-in-1/2/5/10/20-year estimates per source, country, hazard and impact type."""
    return E.impact_return_periods_from_series(impact_series(spark, folder))


def unmapped_hazard_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct hazard codes the taxonomy cannot map, over all rows."""
    t = Tables(spark, folder)
    return I.unmapped_hazard_codes(t.impact_items, t.hazard_taxonomy)


def prepare_hazard_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """One hazard code lookup with scheme priority and last-row-wins."""
    return D.hazard_lookup(Tables(spark, folder).hazard_taxonomy)


def merge_same_day_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each series collapsed to one row per date with summed quantities."""
    return E.merge_same_day(impact_series(spark, folder))


def summed_same_day_return_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods after summing same-day reports of a series."""
    return E.summed_same_day_return_periods(impact_series(spark, folder))


def observed_years(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct calendar years with a dated row, per series."""
    return E.observed_years(impact_series(spark, folder))


def yearly_impact_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, sums and maxima per series and year."""
    return E.yearly_impact_totals(impact_series(spark, folder))


def return_period_monotonicity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose estimates fall as the period grows (expected empty)."""
    return E.monotonicity_violations(impact_return_periods(spark, folder))


def people_rollup_types(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative impact type per item with person groups as 'people'."""
    return I.people_rollup_types(Tables(spark, folder).impact_items)


def impact_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw (type, category) pairs with row counts, impact type and class."""
    return I.impact_type_profile(Tables(spark, folder).impact_items)


def flatten_impact_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Impact items with one column per property, plus id and source."""
    return I.flatten_impact_properties(Tables(spark, folder).impact_items)


def impact_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Impact rows that cannot enter a series, one row per reason."""
    return I.quarantine_reasons(Tables(spark, folder).impact_items)


def result_value_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hazards and impact types in the return-period table."""
    rp = impact_return_periods(spark, folder)
    values = rp.select(F.lit("hazard").alias("column_name"), F.col("hazard").alias("value")).unionByName(
        rp.select(F.lit("impact_type").alias("column_name"), F.col("impact_type").alias("value")))
    return values.distinct()


def source_coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the hazards and impact types of series long enough to rank."""
    rp = impact_return_periods(spark, folder).where(F.col("timeframe") > 4)
    hazards = F.array_sort(F.collect_set("hazard"))
    types = F.array_sort(F.collect_set("impact_type"))
    return rp.groupBy("source").agg(hazards.alias("hazards"), types.alias("impact_types")).select(
        "source", F.size("hazards").cast("long").alias("hazard_count"), "hazards",
        F.size("impact_types").cast("long").alias("impact_type_count"), "impact_types")


def run_impact_return_periods(spark: SparkSession, folder: str, out: str) -> dict:
    """Whole return-period job.

    Writes the dated series rows partitioned by source and country (sorted by
    hazard and impact type within), one return-period report per source and
    the list of unmapped hazard codes.  The job fails before writing reports
    if any estimate falls as the return period grows.  The series table is written once and
    read back, so the estimator starts from stored rows instead of re-parsing.
    """
    series_path = f"{out}/impact_series"
    write_table(impact_series(spark, folder), series_path, by=["source", "country"],
                sort_within=["hazard", "impact_type"], split_on=["id"])
    stored = spark.read.parquet(series_path)
    rp_path = f"{out}/return_period_table"
    write_table(E.impact_return_periods_from_series(stored), rp_path)
    rp = spark.read.parquet(rp_path)
    E.check_monotonic(rp)
    write_report_csv(rp, f"{out}/return_periods", by=["source"])
    write_report_csv(unmapped_hazard_codes(spark, folder).coalesce(1), f"{out}/unmapped_hazard_codes")
    return {"series": series_path, "return_periods": f"{out}/return_periods",
            "unmapped_hazard_codes": f"{out}/unmapped_hazard_codes"}


def series_severity_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every dated row within its series by descending quantity."""
    return E.severity_ranks(impact_series(spark, folder))


def run_flatten_impact_properties(spark: SparkSession, folder: str, out: str) -> str:
    """Write the flattened impact items as one table per source."""
    return write_table(flatten_impact_properties(spark, folder), out, by=["source"], split_on=["id"])


def run_impact_quarantine(spark: SparkSession, folder: str, out: str) -> dict:
    """Write impact rows that cannot enter a series (with reasons) to their own
    table.  Estimation keeps reading every row: undated rows never form a
    series and unreadable values count as null quantities, so the quarantine
    removes nothing the estimator would use."""
    t = Tables(spark, folder)
    write_table(I.quarantine_reasons(t.impact_items), f"{out}/quarantine")
    write_table(I.usable_impacts(t.impact_items).select("id", "fetched_at"), f"{out}/usable_ids")
    return {"quarantine": f"{out}/quarantine", "usable_ids": f"{out}/usable_ids"}
