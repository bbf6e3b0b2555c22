"""How far to trust the figures: single years that decide an estimate, and sources that report high or low."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.functions.codes import impact_label
from hazardscope.operators import estimates as E
from hazardscope.operators import events as V
from hazardscope.operators import impacts as I
from hazardscope.operators.ordered import ordered_scan
from hazardscope.plans.impact_jobs import impact_series
from hazardscope.sources.tables import Tables

# Series spanning fewer years are too short to judge.
LEAST_YEARS = 5


def leave_one_year_out(series: DataFrame) -> DataFrame:
    """Summaries of each series without each of its years in turn; ``left_out`` is null for the whole series.

    No estimate averages more than half as many quantities as the series has
    years.  So that many of each year are enough, and twice that many of the
    whole series, because leaving out a year removes at most half of these.
    """
    key = E.SERIES_KEY
    yearly = E.summarize_series(series.select(*series.columns, F.year("date").alias("year")), [*key, "year"])
    whole = yearly.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("year", "n", "s", "c", "top"))).alias("years"))
    span = F.element_at("years", -1)["year"] - F.element_at("years", 1)["year"] + 1
    whole = whole.withColumn("most", F.floor(span / 2).cast("int")).where(span >= LEAST_YEARS)
    largest = F.flatten(F.transform("years", lambda y: F.transform(
        F.slice(y["top"], 1, F.col("most")), lambda q: F.struct(q.alias("q"), y["year"].alias("year")))))
    stats = F.transform("years", lambda y: F.struct(y["year"].alias("year"), y["n"].alias("n"), y["s"].alias("s"), y["c"].alias("c")))
    pooled = whole.select(*key, stats.alias("years"),
                          F.slice(F.sort_array(largest, asc=False), 1, 2 * F.col("most")).alias("largest"))
    none = F.array(F.lit(None).cast("int"))
    cases = pooled.select("*", F.explode(F.concat(none, F.col("years.year"))).alias("left_out"))
    others = cases.select(
        *key, "left_out",
        F.filter("years", lambda y: ~y["year"].eqNullSafe(F.col("left_out"))).alias("years"),
        F.filter("largest", lambda v: ~v["year"].eqNullSafe(F.col("left_out")))["q"].alias("top"))

    def total(field: str, zero: F.Column) -> F.Column:
        return F.aggregate(F.col(f"years.{field}"), zero, lambda acc, x: acc + F.coalesce(x, zero))

    return others.select(
        *key, "left_out", "top", total("n", F.lit(0).cast("long")).alias("n"), total("s", F.lit(0.0)).alias("s"),
        total("c", F.lit(0).cast("long")).alias("c"), F.element_at("years", 1)["year"].alias("y0"),
        F.element_at("years", -1)["year"].alias("y1"))


def return_period_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """The range of each estimate when any one year is left out, and the year that moves it most."""
    cases = E.periods_from_summary(leave_one_year_out(impact_series(spark, folder)), [*E.SERIES_KEY, "left_out"])
    by_period = F.array(*(F.struct(F.lit(p).cast("long").alias("return_period"), F.col(f"rp_{p}").alias("value"))
                          for p in E.PERIODS))
    rows = cases.select(*E.SERIES_KEY, "left_out", F.inline(by_period))
    anew = F.when(F.col("left_out").isNotNull(), F.col("value"))
    group = [*E.SERIES_KEY, "return_period"]
    ranges = rows.groupBy(*group).agg(
        F.max(F.when(F.col("left_out").isNull(), F.col("value"))).alias("estimate"),
        F.min(anew).alias("lowest"), F.max(anew).alias("highest"),
        # One entry per year of the series.
        F.collect_list(F.when(anew.isNotNull(), F.struct("left_out", "value"))).alias("anew"))
    moves = F.transform("anew", lambda a: F.struct(
        (-F.abs(a["value"] - F.col("estimate"))).alias("less"), a["left_out"].alias("year")))
    return ranges.select(*group, "estimate", "lowest", "highest",
                         F.when(F.col("estimate").isNotNull(), F.array_min(moves)["year"]).alias("decisive_year"))


def source_figures(items: DataFrame) -> DataFrame:
    """(source, corr_id, impact_type, figure): what each source reports of each disaster, if above 0.

    Items count at their latest version.
    """
    latest = V.latest_version(I.impact_measures(items, "fetched_at")).where("corr_id is not null")
    return latest.groupBy("source", "corr_id", impact_label("impact_type").alias("impact_type")).agg(
        F.sum("quantity").alias("figure")).where("figure > 0")


def source_figure_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Median ratio of two sources' figures for the disasters that both report, per impact type.

    The middle is found by position in an ordered scan, so that two large
    sources don't have all their disasters sorted in one task.
    """
    told = source_figures(Tables(spark, folder).impact_items)
    # A disaster has one entry per source.
    tellers = told.groupBy("corr_id", "impact_type").agg(
        F.array_sort(F.collect_list(F.struct("source", "figure"))).alias("tellers")).where(F.size("tellers") > 1)
    first = tellers.select("corr_id", "impact_type", "tellers", F.inline("tellers")).withColumnsRenamed(
        {"source": "source_a", "figure": "a"})
    later = F.filter("tellers", lambda t: t["source"] > F.col("source_a"))
    pairs = first.select("corr_id", "impact_type", "source_a", "a", F.inline(later))
    group = ["source_a", "source_b", "impact_type"]
    ratios = pairs.select("source_a", F.col("source").alias("source_b"), "impact_type", "corr_id",
                          (F.col("a") / F.col("figure")).alias("ratio"))
    placed = ordered_scan(ratios, group, [F.col("ratio"), F.col("corr_id")])
    counts = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("disasters"))
    middle = F.col("_pos").isin(F.floor((F.col("disasters") + 1) / 2), F.floor(F.col("disasters") / 2) + 1)
    return placed.join(counts, group).where(middle).groupBy(*group, "disasters").agg(
        F.avg("ratio").alias("median_ratio"))
