"""Mix documents so that every source brings a wanted number of words.

Entropy balancing: among all ways to repeat or leave out documents that give
each source its target, the one closest to taking every document once.  Its
rates have the form ``min(most, exp(lambda * size ** length_weight))`` with one
``lambda`` per source, the solution of a convex dual problem that Newton steps
find.  ``length_weight`` 0 treats all lengths alike, 1 is the plain entropy
over documents, which turns against long documents when a source shrinks.

Documents of one source and size are alike to the solver, so it works on their
counts.  Rates are rounded to whole copies per size, the few words still
missing or over are made up by single copies of a fitting size, and the copies
of a size go to its documents in the order of a hash.  Everything is DataFrame
functions; a source or size that holds most of the rows is split by that hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardscope.session import job_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUCKETS = 1024
NEWTON_STEPS, CLOSE_ENOUGH = 60, 1e-6
REPAIRS = 5


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: int, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to rows of (key, source_size): ``share`` of all words, dealt by weight.

    The weights repeat over the sources in the order of ``key``.  A target stops
    at ``most`` times its source's size and the others take over the excess by
    weight.  The windows see one row per source.
    """
    by_key, all_rows = Window.orderBy("key"), Window.partitionBy()
    place = (F.row_number().over(by_key) - 1) % len(weights)
    rows = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place).cast("double"))
    rows = rows.withColumn("limit", (most * F.col("source_size")).cast("double"))
    rows = rows.withColumn("total", share * F.sum("source_size").over(all_rows))
    # By the level at which a source is full, the full ones come first.
    full_at = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("full", F.col("limit") <= F.col("weight") * level)
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(all_rows)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_rows)
    return rows.select("key", "source_size", F.when(F.col("full"), F.col("limit"))
                       .otherwise(F.col("weight") * left / open_weight).alias("target"))


def _written(df: DataFrame, path: str) -> DataFrame:
    """Store a small table, so that later steps don't repeat the work before it."""
    df.coalesce(8).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def balanced_rates(cells: DataFrame, sources: DataFrame, most: int, length_weight: float, folder: str) -> DataFrame:
    """(key, tilt) of every source with words, by Newton steps kept within a shrinking bracket."""
    tilt = F.col("tilt")
    ratio = F.log(F.col("target") / F.col("source_size"))
    tilts = sources.where("source_size > 0").select(
        "key", "target", F.least(ratio, F.lit(0.0)).alias("low"), F.log(F.lit(float(most))).alias("high"),
        F.lit(0.0).alias("tilt"), F.lit(False).alias("done"))
    tilts = _written(tilts, f"{folder}/tilt-0")
    length = F.pow("size", F.lit(length_weight))
    rate = F.exp(tilt * length)
    words = F.col("n") * F.col("size")
    for step in range(1, NEWTON_STEPS + 1):
        sums = cells.join(tilts.select("key", "tilt"), "key").groupBy("key").agg(
            F.sum(words * F.least(rate, F.lit(float(most)))).alias("got"),
            F.sum(F.when(rate < most, words * length * rate).otherwise(0.0)).alias("slope"))
        over = F.col("got") >= F.col("target")
        moved = (tilts.join(sums, "key")
                 .withColumn("high", F.when(over, tilt).otherwise(F.col("high")))
                 .withColumn("low", F.when(over, F.col("low")).otherwise(tilt))
                 .withColumn("done", F.abs(F.col("got") - F.col("target")) <= CLOSE_ENOUGH * F.col("target")))
        newton = F.try_divide(F.col("target") - F.col("got"), F.col("slope")) + tilt
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        following = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        moved = moved.withColumn("tilt", F.when(F.col("done"), tilt).otherwise(following))
        tilts = _written(moved.select(*tilts.columns), f"{folder}/tilt-{step}")
        if not tilts.where("not done").limit(1).count():
            break
    return tilts.select("key", "tilt")


def _repaired(cells: DataFrame, sources: DataFrame, most: int, folder: str) -> DataFrame:
    """Change single copies so that each source's words come closer to its target."""
    for step in range(REPAIRS):
        taken = cells.groupBy("key").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
        missing = sources.join(taken, "key").select("key", (F.col("target") - F.col("taken")).alias("missing"))
        gap = F.abs(F.col("missing"))
        can = F.when(F.col("missing") > 0, F.col("copies") < most * F.col("n")).otherwise(F.col("copies") > 0)
        helps = F.abs(gap - F.col("size")) < gap
        best = (cells.join(missing, "key").where(can & helps).groupBy("key")
                .agg(F.min(F.struct(F.abs(gap - F.col("size")), "size", F.signum("missing").cast("long").alias("by")))
                     .alias("best")).select("key", F.col("best.size").alias("size"), F.col("best.by").alias("by")))
        cells = _written(cells.join(best, ["key", "size"], "left")
                         .withColumn("copies", F.col("copies") + F.coalesce("by", F.lit(0))).drop("by"),
                         f"{folder}/repair-{step}")
    return cells


def mix_sources(docs: DataFrame, share: float = 1.5, most: int = 2, length_weight: float = 0.5,
                into: str = "mix") -> DataFrame:
    """All rows and columns of ``docs`` and a struct ``into``: size, source_size, target, copies, taken.

    ``size`` counts the words of ``text``; a null text has none and is never
    taken.  Rows without a source are a source of their own, the last one.  A
    document gets 0 to ``most`` copies and ``taken`` is size times copies.
    Equal rows may get different numbers of copies.  No table, no rows.
    """
    folder = job_folder(docs.sparkSession, "source-mix")
    # Keys order as sources do, with null last, and are never null.
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))
    mark = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), n_words(F.col("text")).alias("size"),
                       mark.alias("mark"), F.pmod(mark, F.lit(BUCKETS)).alias("bucket"))
    groups = _written(rows.groupBy("key", "size", "bucket").agg(F.count(F.lit(1)).alias("n")), f"{folder}/groups")
    cells = _written(groups.groupBy("key", "size").agg(F.sum("n").alias("n")), f"{folder}/cells")
    sizes = cells.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    sources = _written(source_targets(sizes, share, most), f"{folder}/sources")

    # Copies of a size: the running total of rates, rounded, from short to long.
    tilts = balanced_rates(cells, sources, most, length_weight, folder)
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.pow("size", F.lit(length_weight))))
    by_size = Window.partitionBy("key").orderBy("size")
    total = F.floor(F.sum(F.col("n") * F.coalesce(rate, F.lit(0.0))).over(by_size) + 0.5)
    rounded = (cells.join(tilts, "key", "left").withColumn("total", total)
               .withColumn("copies", F.col("total") - F.coalesce(F.lag("total").over(by_size), F.lit(0)))
               .select("key", "size", "n", F.least("copies", most * F.col("n")).alias("copies")))
    cells = _repaired(_written(rounded, f"{folder}/rounded"), sources, most, folder)

    # A size's copies: the same number for all its documents, one more for the first by hash.
    dealt = (groups.join(cells.withColumnRenamed("n", "all"), ["key", "size"]).join(sources, "key")
             .withColumn("each", F.floor(F.col("copies") / F.col("all")))
             .withColumn("rest", F.col("copies") - F.col("each") * F.col("all")))
    so_far = F.sum("n").over(Window.partitionBy("key", "size").orderBy("bucket"))
    share_of = lambda count: F.floor(count * F.col("rest") / F.col("all"))
    dealt = dealt.withColumn("more", share_of(so_far) - share_of(so_far - F.col("n"))).drop("n", "all", "rest", "copies")
    place = F.row_number().over(Window.partitionBy("key", "size", "bucket").orderBy("mark"))
    found = rows.withColumn("place", place).join(dealt, ["key", "size", "bucket"])
    copies = (F.col("each") + (F.col("place") <= F.col("more")).cast("long")).alias("copies")
    return found.select("row.*", F.struct(
        "size", "source_size", "target", copies, (F.col("size") * copies).alias("taken")).alias(into))


def copied(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """The rows of a mix, each as often as it has copies, without the struct column."""
    times = F.expr(f"sequence(1, int({into}.copies))")
    return (mixed.where(F.col(into).copies > 0).withColumn(into, F.explode(times)).drop(into))
