"""Return-period estimates and other per-series aggregates.

The estimator
-------------
For a series of ``n`` dated rows whose years span ``T`` (last - first + 1):

* ``n = 1``: every estimate equals the single quantity, not truncated;
* otherwise ``rp_1`` is the mean of all quantities and, for ``p`` in 2, 5, 10
  and 20, ``rp_p`` is the mean of the ``N = min(max(1, floor(T / p)), n)``
  largest quantities (nulls last, means skip nulls), truncated toward zero.

Plan
----
A series can hold a large share of all rows, so nothing here sorts a whole
series in one task.  Counts, year span and the overall mean come from a plain
aggregation (partial aggregation before the shuffle).  The top-N means use a
two-level top-k: rows are spread over ``salts`` sub-groups per series, each
sub-group keeps only its ``cap`` largest quantities (``cap`` = the largest N
any period needs, at most T / 2), and the small candidate set is ranked per
series.  The union of the sub-group top-k lists always holds the series'
top-k, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardscope.functions.codes import impact_label, trunc_toward_zero

PERIODS = (1, 2, 5, 10, 20)
DEFAULT_SALTS = 32


def _n_for(period: int) -> F.Column:
    return F.least(F.greatest(F.lit(1), F.floor(F.col("timeframe") / F.lit(period))), F.col("impact_count"))


def series_extent(series: DataFrame, keys: list[str], date_col: str = "date", q_col: str = "quantity") -> DataFrame:
    """Per series: impact_count, timeframe, mean of all and the single value."""
    year = F.year(date_col)
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impact_count"),
        (F.max(year) - F.min(year) + 1).cast("long").alias("timeframe"),
        F.avg(q_col).alias("_mean_all"),
        F.max(q_col).alias("_single"),
    )


def top_n_means(series: DataFrame, extent: DataFrame, keys: list[str], periods=PERIODS,
                q_col: str = "quantity", salts: int = DEFAULT_SALTS) -> DataFrame:
    """Per series, the mean of the N largest quantities for every period > 1."""
    longer = [p for p in periods if p > 1]
    if not longer:
        return extent.select(*keys)
    shortest = min(longer)
    caps = extent.select(*keys, "timeframe", "impact_count",
                         F.least(F.greatest(F.lit(1), F.floor(F.col("timeframe") / shortest)),
                                 F.col("impact_count")).alias("_cap"))
    salted = (series.where(F.col(q_col).isNotNull())
              .select(*keys, F.col(q_col).alias("_q"),
                      F.pmod(F.monotonically_increasing_id(), F.lit(salts)).alias("_salt")))
    with_cap = salted.join(caps, keys)
    local = Window.partitionBy(*keys, "_salt").orderBy(F.col("_q").desc())
    candidates = (with_cap.withColumn("_lrn", F.row_number().over(local))
                  .where(F.col("_lrn") <= F.col("_cap")).drop("_lrn", "_salt"))
    ranked = candidates.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_q").desc())))
    aggs = [F.avg(F.when(F.col("_rn") <= _n_for(p), F.col("_q"))).alias(f"_top_{p}") for p in longer]
    return ranked.groupBy(*keys).agg(*aggs)


def return_periods(series: DataFrame, keys: list[str], periods=PERIODS, date_col: str = "date",
                   q_col: str = "quantity", salts: int = DEFAULT_SALTS) -> DataFrame:
    """Per series: impact_count, timeframe and rp_<p> for every period."""
    extent = series_extent(series, keys, date_col, q_col)
    tops = top_n_means(series, extent, keys, periods, q_col, salts)
    joined = extent.join(tops, keys, "left")
    single = F.col("impact_count") == 1
    outs = []
    for p in periods:
        many = F.col("_mean_all") if p == 1 else F.col(f"_top_{p}")
        outs.append(F.when(single, F.col("_single")).otherwise(trunc_toward_zero(many)).alias(f"rp_{p}"))
    return joined.select(*keys, "impact_count", "timeframe", *outs)


SERIES_KEY = ["source", "country", "hazard", "impact_type"]
RP_COLUMNS = SERIES_KEY + ["impact_count", "timeframe"] + [f"rp_{p}" for p in PERIODS]


def impact_return_periods_from_series(series: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Return-period table from impact series rows; impact types shown with spaces.

    Uses the one-scan summary plan (``summarize_series``): one shuffle on
    (series, salt) for the bounded top lists and one on the series for the
    merged summary.
    """
    labelled = series.withColumn("impact_type", impact_label("impact_type"))
    return periods_from_summary(summarize_series(labelled, SERIES_KEY, salts=salts)).select(*RP_COLUMNS)


def merge_same_day(series: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """One row per series and date: summed quantity (0 if all null), row count
    and the correlation id of the smallest item id that has one."""
    first = F.min(F.when(F.col("corr_id").isNotNull(), F.struct("id", "corr_id")))
    return series.groupBy(*keys, "date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.count(F.lit(1)).alias("rows"),
        first.getField("corr_id").alias("first_corr_id"),
    )


def summed_same_day_return_periods(series: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Return periods after collapsing each series to one summed row per date."""
    merged = merge_same_day(series).select(*SERIES_KEY, "date", "quantity")
    return impact_return_periods_from_series(merged, salts)


def observed_years(series: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Distinct calendar years with at least one dated row, per series."""
    per_year = series.groupBy(*keys, F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("_n"))
    return per_year.groupBy(*keys).agg(F.count(F.lit(1)).alias("years"))


def yearly_impact_totals(series: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Rows, sum and maximum of quantities per series and calendar year."""
    return series.groupBy(*keys, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("quantity_sum"),
        F.max("quantity").alias("quantity_max"),
    )


def monotonicity_violations(rp: DataFrame, keys=SERIES_KEY, periods=PERIODS) -> DataFrame:
    """Series where an estimate for a longer period is below its nearest
    shorter non-null predecessor; ``first_drop`` names the first such period."""
    names = [f"rp_{p}" for p in periods]
    prev = None
    first_drop = None
    for name in names:
        cur = F.col(name)
        if prev is not None:
            cond = cur.isNotNull() & prev.isNotNull() & (cur < prev)
            first_drop = F.when(cond, F.lit(name)) if first_drop is None else first_drop.when(cond, F.lit(name))
            prev = F.coalesce(cur, prev)
        else:
            prev = cur
    return rp.select(*keys, first_drop.alias("first_drop")).where(F.col("first_drop").isNotNull())


class MonotonicityError(RuntimeError):
    """Raised when return-period estimates fall as the period grows."""


def check_monotonic(rp: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Fail when any series breaks monotonicity; returns the (empty) result."""
    bad = monotonicity_violations(rp, keys)
    sample = bad.limit(5).collect()
    if sample:
        raise MonotonicityError(f"return periods fall with the period for e.g. {sample}")
    return bad


def severity_ranks(series: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Position of every row in its series by descending quantity (nulls last),
    then id and correlation id.  Equal quantities get different positions.

    Computed with an ordered scan, so a hot series is split over many tasks.
    """
    from hazardscope.operators.ordered import ordered_scan

    order = [F.col("quantity").desc_nulls_last(), F.col("id").asc(), F.col("corr_id").asc_nulls_first()]
    ranked = ordered_scan(series.select(*keys, "id", "quantity", "corr_id"), list(keys), order)
    return ranked.select(*keys, "id", "quantity", F.col("_pos").cast("long").alias("severity_rank"))


# Largest N any period can need: floor(T / 2) with T at most 9999 years.
TOP_CAP = 4999


def summarize_series(rows: DataFrame, keys=SERIES_KEY, salts: int = DEFAULT_SALTS, cap: int = TOP_CAP,
                     date_col: str = "date", q_col: str = "quantity") -> DataFrame:
    """Mergeable summary per series: rows, first and last year, sum and count
    of quantities and the ``cap`` largest quantities (descending).

    The top list is built from salted sub-groups, each cut to ``cap`` rows
    before anything is collected, so its size per series stays bounded.
    """
    year = F.year(date_col)
    # The salt depends on a row's values alone, so a repeated task deals its rows out alike.
    salted = rows.select(*keys, year.alias("_y"), F.col(q_col).alias("_q"),
                         F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).alias("_salt"))
    local = Window.partitionBy(*keys, "_salt").orderBy(F.col("_q").desc_nulls_last())
    ranked = salted.withColumn("_lrn", F.row_number().over(local))
    keep = F.when((F.col("_lrn") <= cap) & F.col("_q").isNotNull(), F.col("_q"))
    return ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("_y").alias("y0"), F.max("_y").alias("y1"),
        F.sum("_q").alias("s"), F.count("_q").alias("c"),
        F.slice(F.sort_array(F.collect_list(keep), asc=False), 1, cap).alias("top"))


def merge_series_summaries(summaries: DataFrame, keys=SERIES_KEY, cap: int = TOP_CAP) -> DataFrame:
    """Combine summary rows of the same series (associative and commutative)."""
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("y0").alias("y0"), F.max("y1").alias("y1"),
        F.sum("s").alias("s"), F.sum("c").alias("c"),
        F.slice(F.sort_array(F.flatten(F.collect_list("top")), asc=False), 1, cap).alias("top"))


def periods_from_summary(summary: DataFrame, keys=SERIES_KEY, periods=PERIODS) -> DataFrame:
    """Return-period columns from series summaries (same rule as ``return_periods``)."""
    timeframe = (F.col("y1") - F.col("y0") + 1).cast("long")
    single = F.col("n") == 1
    outs = []
    for p in periods:
        if p == 1:
            many = F.try_divide(F.col("s"), F.col("c").cast("double"))
        else:
            n_p = F.least(F.greatest(F.lit(1), F.floor(timeframe / p)), F.col("n")).cast("int")
            head = F.slice("top", 1, n_p)
            total = F.aggregate(head, F.lit(0.0), lambda acc, x: acc + x)
            many = F.try_divide(total, F.size(head).cast("double"))
        outs.append(F.when(single, F.try_element_at("top", F.lit(1))).otherwise(trunc_toward_zero(many))
                    .alias(f"rp_{p}"))
    return summary.select(*keys, F.col("n").cast("long").alias("impact_count"), timeframe.alias("timeframe"), *outs)
