"""As-of join: what was valid at each of many instants, summed up.

A plain as-of join would compare every instant of a key with every version of
that key.  Here a key's instants are numbered in time, so a version is valid for
one span of numbers.  The span is cut into few blocks whose lengths are powers
of two, and versions are summed per block.  Each instant then adds up the blocks
that hold its number, one per power of two.  So the work grows with the rows and
the logarithm of a key's instants, never with their pairs, and a key with most
of the rows is spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardscope.operators.ordered import running_counts


def version_spans(versions: DataFrame, item: str, since: str) -> DataFrame:
    """Add ``until``, when the next version of the item starts; null for the latest.

    Repeated rows count once.
    """
    starts = F.array_sort(F.collect_set(since))
    told = versions.dropDuplicates([item, since])
    following = told.groupBy(item).agg(starts.alias("_starts"))
    return told.join(following, item).withColumn(
        "until", F.get("_starts", F.array_position("_starts", F.col(since)).cast("int"))).drop("_starts")


def _blocks(first: str, end: str) -> Column:
    """Blocks (power, number) of a power of two numbers each that make up ``first`` up to before ``end``."""
    def at(power: Column) -> Column:
        size = F.pow(F.lit(2.0), power)
        low, high = F.ceil(F.col(first) / size).cast("long"), F.floor(F.col(end) / size).cast("long")
        inside = low < high
        return F.array_compact(F.array(
            F.when(inside & (low % 2 == 1), F.struct(power.alias("power"), low.alias("number"))),
            F.when(inside & (high % 2 == 1), F.struct(power.alias("power"), (high - 1).alias("number")))))

    return F.flatten(F.transform(F.sequence(F.lit(0), _powers(F.col(end))), at))


def _powers(n: Column) -> Column:
    """The exponent of the largest power of two that fits into ``n``."""
    return F.length(F.bin(F.greatest(n, F.lit(1)))) - 1


def totals_as_of(instants: DataFrame, versions: DataFrame, key: str, at: str, since: str, by: list[str],
                 totals: dict[str, tuple[str, str]]) -> DataFrame:
    """(key, at, by, totals) for every instant of a key at which versions of it were valid.

    ``instants`` has key and at, ``versions`` has key, since, until and more
    columns; a version is valid from ``since`` on until before ``until``, or for
    good if that is null.  ``totals`` names each result with its function (sum,
    min or max) and column.  Null keys never match; repeated instants count once.
    """
    marks = instants.where(F.col(key).isNotNull()).select(key, F.col(at).alias("_t"), F.lit(1).alias("_kind")).distinct()
    # A version's ends come before an instant at the same time: it is valid then, or no longer.
    ends = versions.where(F.col(key).isNotNull()).select(key, F.explode(F.array(since, "until")).alias("_t")).where(
        "_t is not null").distinct().withColumn("_kind", F.lit(0))
    numbered = running_counts(marks.unionByName(ends), [key], [F.col("_t"), F.col("_kind")], F.col("_kind") == 1)
    numbers = numbered.where("_kind = 0").select(key, "_t", "_before", "_all")
    first = numbers.select(key, F.col("_t").alias(since), F.col("_before").alias("_first"), "_all")
    last = numbers.select(key, F.col("_t").alias("until"), F.col("_before").alias("_last"))
    spans = versions.join(first, [key, since]).join(last, [key, "until"], "left").withColumn(
        "_end", F.coalesce("_last", "_all")).where("_first < _end")

    def merged(columns: dict[str, str]) -> list[Column]:
        return [getattr(F, totals[name][0])(column).alias(name) for name, column in columns.items()]

    summed = spans.withColumn("_block", F.explode(_blocks("_first", "_end"))).groupBy(key, *by, "_block").agg(
        *merged({name: column for name, (_, column) in totals.items()}))
    found = numbered.where("_kind = 1").select(key, F.col("_t").alias(at), F.explode(F.transform(
        F.sequence(F.lit(0), _powers(F.col("_all"))), lambda power: F.struct(
            power.alias("power"), F.floor(F.col("_before") / F.pow(F.lit(2.0), power)).cast("long").alias("number"))
    )).alias("_block"))
    return found.join(summed, [key, "_block"]).groupBy(key, at, *by).agg(*merged({name: name for name in totals}))
