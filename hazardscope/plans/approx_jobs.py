"""Approximate summaries in one pass with bounded memory per group.

``percentile_approx`` keeps a quantile sketch per group and
``approx_count_distinct`` a HyperLogLog++ sketch; both merge partial sketches
before the shuffle, so a hot group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardscope.functions import codes as C
from hazardscope.operators.estimates import SERIES_KEY
from hazardscope.plans.impact_jobs import impact_series
from hazardscope.session import job_folder
from hazardscope.sources.tables import Tables

# Quantile sketch accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Up to this many distinct values are counted exactly: a sketch that is off by one is far off for a small group.
EXACT_UP_TO = 5000

# Size of the set sketches (a power of two) and of the quantile sketches: errors of about 0.4 %.
SET_SKETCH, QUANTILE_SKETCH = 16, 1000

# Share of all impact rows that makes a country frequent.
FREQUENT_SHARE = 0.05


def approx_series_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per series."""
    rows = impact_series(spark, folder).where(F.col("quantity").isNotNull())
    p = F.percentile_approx("quantity", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n"), p.alias("_p")).select(
        *SERIES_KEY, "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def approx_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct correlation ids and exact rows per source and country.

    Large groups are estimated by a sketch; the others, whose ids are few, are
    counted exactly in a second pass.
    """
    group = ["source", "country"]
    items = Tables(spark, folder).impact_items
    rows = items.select(C.source_from_file_name("file_name").alias("source"),
                        C.last_code("properties.`monty:country_codes`").alias("country"),
                        F.col("properties.`monty:corr_id`").alias("corr_id"))
    sketched = rows.groupBy(*group).agg(
        F.approx_count_distinct("corr_id", DISTINCT_RSD).alias("about"), F.count(F.lit(1)).alias("rows"))
    large = sketched.where(F.col("about") > EXACT_UP_TO).select(*[F.col(c).alias(f"_{c}") for c in group])
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("country").eqNullSafe(F.col("_country"))
    exact = (rows.join(large, same, "left_anti").groupBy(*group).agg(F.count_distinct("corr_id").alias("exactly"))
             .select(*[F.col(c).alias(f"_{c}") for c in group], "exactly"))
    return sketched.join(exact, same, "left").select(*group, F.coalesce("exactly", "about").alias("events"), "rows")


def approx_frequent_countries(spark: SparkSession, folder: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Countries holding at least ``share`` of all impact rows.

    Counts per country are partially aggregated before the shuffle, so the
    pass is a single scan; the result is exact, which meets the error bounds.
    """
    items = Tables(spark, folder).impact_items
    counts = (items.select(C.last_code("properties.`monty:country_codes`").alias("country"))
              .groupBy("country").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("_total", total).where(F.col("rows") >= F.col("_total") * share).select(
        "country", "rows")


def add_source_sketches(spark: SparkSession, items: DataFrame, store: str) -> DataFrame:
    """Add the disasters of ``items`` to the sketches under ``store``; returns one sketch per source.

    A sketch holds up to 64 thousand hashed ids, however many disasters there
    are.  Adding an item again changes nothing.
    """
    told = items.select(C.source_from_file_name("file_name").alias("source"),
                        F.col("properties.`monty:corr_id`").alias("corr_id")).where("corr_id is not null")
    told.groupBy("source").agg(F.theta_sketch_agg("corr_id", SET_SKETCH).alias("disasters")).write.mode("append").parquet(store)
    stored = spark.read.schema("source string, disasters binary").parquet(store)
    return stored.groupBy("source").agg(F.theta_union_agg("disasters", SET_SKETCH).alias("disasters"))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Approximately how many disasters each two sources report, and how many they share."""
    sketches = add_source_sketches(spark, Tables(spark, folder).impact_items, job_folder(spark, "source-sketches"))
    a = sketches.select(F.col("source").alias("source_a"), F.col("disasters").alias("a"))
    b = sketches.select(F.col("source").alias("source_b"), F.col("disasters").alias("b"))
    # One row per source on either side.
    return a.join(b, F.col("source_a") < F.col("source_b")).select(
        "source_a", "source_b", F.theta_sketch_estimate(F.theta_union("a", "b", SET_SKETCH)).alias("either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"))


def daily_quantity_sketches(series: DataFrame) -> DataFrame:
    """(source, impact_type, date, quantities): a mergeable quantile sketch of each day's quantities."""
    return series.where(F.col("quantity").isNotNull()).groupBy("source", "impact_type", "date").agg(
        F.kll_sketch_agg_double("quantity", QUANTILE_SKETCH).alias("quantities"))


def trailing_year_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of quantities over the twelve months up to each month, from stored daily sketches."""
    store = job_folder(spark, "quantity-sketches")
    daily_quantity_sketches(impact_series(spark, folder)).write.parquet(store)
    group = ["source", "impact_type"]
    months = spark.read.parquet(store).groupBy(*group, F.trunc("date", "month").alias("month")).agg(
        F.kll_merge_agg_double("quantities", QUANTILE_SKETCH).alias("quantities"))
    # A month counts for itself and the eleven months after it, where these have rows of their own.
    served = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.add_months("month", n)))
    spans = months.withColumn("month", served).join(months.select(*group, "month"), [*group, "month"], "left_semi")
    merged = spans.groupBy(*group, "month").agg(F.kll_merge_agg_double("quantities", QUANTILE_SKETCH).alias("q"))
    return merged.select(*group, "month", F.kll_sketch_get_n_double("q").alias("n"), *(
        F.kll_sketch_get_quantile_double("q", F.lit(p)).alias(name) for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))))
