"""Groups of near-duplicate documents, found with an LSH forest.

A document is its set of word shingles.  Equal sets form one class, and one set
per class goes on:

1. MinHash values make up several sequences per set, one for each tree of the
   forest.  Sorted, a tree's sequences put sets with a long common prefix, so
   with a high similarity, next to each other.
2. Sets that share a tree's first values form a region.  Sets far from what most
   of a region agree on go down to the next value and form regions of their own,
   as deep as needed.  Candidates are each set's neighbours in the order and its
   region's centre, the set closest to what most agree on: near copies
   resemble their original more than each other.  So the number of candidates
   grows with the sets, not with the pairs in a region.
3. Candidates are confirmed on the full sets, and linked sets form components.
4. A crowd of sets that all share a long passage can hide pairs that have more in
   common.  So sets whose region falls into several components are compared once
   more by their rarest shingles: of two similar sets, each has one of those that
   they share among its few rarest.
5. Where even such a shingle is in many sets, these are mostly copies of one text,
   and pairs of them would grow with the square of their number.  They are told
   apart by what each lacks and adds compared with one set of the crowd: a set that
   is far from it can only resemble those that differ from it in the same way.

A region that holds many sets is spread over tasks by the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardscope.llm.membership import key_filter, may_hold
from hazardscope.llm.words import binary_values, mixed, window_hashes, word_hashes
from hazardscope.operators.graph import connected_components
from hazardscope.session import job_folder

WIDTH, PERCENT = 5, 85
TREES, DEPTH = 16, 6
NEIGHBOURS = 2
#: How rarely a similar enough pair may share no region, or agree in too few MinHash values to be compared in full.
MISSED = 1 / 30_000
HASHES_AT_ONCE = 4096
#: Sets with one shingle in common that are compared with each other at once; larger groups, by their differences from one set.
RARE = 32
#: Members of a crowd for every copy of the set that they are compared with.
MEMBERS = 1000

MULTIPLIERS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def first_depth(percent: int) -> int:
    """How many first values make a region: the most with which similar sets still share one in some tree."""
    return max((d for d in range(1, DEPTH) if (1 - (percent / 100) ** d) ** TREES <= MISSED), default=1)


def least_agreement(percent: int) -> float:
    """Share of equal MinHash values from which sets are compared in full."""
    n, p, less = TREES * DEPTH, percent / 100, 0.0
    for equal in range(n):
        less += comb(n, equal) * p ** equal * (1 - p) ** (n - equal)
        if less > MISSED:
            return equal / n
    return 1.0


def shingles(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; of all words together if they are fewer."""
    hashes = word_hashes(text.lower().split())
    return np.unique(window_hashes(hashes, min(width, len(hashes)) or 1))


def minhashes(found: np.ndarray) -> np.ndarray:
    """TREES * DEPTH MinHash values (32 bits) of a set that isn't empty."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), HASHES_AT_ONCE):
        np.minimum(least, (MULTIPLIERS[:, None] * found[None, i:i + HASHES_AT_ONCE]).min(axis=1), out=least)
    return (mixed(least) >> np.uint64(32)).astype("<u4")


def set_key(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, values = [], [], []
            for text in binary_values(batch.column(2)):
                found = shingles(text)
                keys.append(set_key(found) if len(found) else None)
                sizes.append(len(found))
                values.append(minhashes(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(values, pa.binary())], names=["doc_id", "mark", "key", "n_shingles", "values"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id long, mark long, key long, n_shingles long, values binary")


def _forest(classes: DataFrame, depth: int) -> DataFrame:
    """(region, tree, key) of every set in every tree; ``region`` hashes the tree and its first values."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4").reshape(-1, TREES, DEPTH)
            first = values[:, :, :depth].astype(np.uint64)
            region = np.broadcast_to(np.arange(TREES, dtype=np.uint64), first.shape[:2])
            for d in range(depth):
                region = mixed(region * np.uint64(0x9E3779B97F4A7C15) + first[:, :, d])
            yield pa.RecordBatch.from_arrays(
                [pa.array(region.ravel().view(np.int64)), pa.array(np.tile(np.arange(TREES, dtype=np.int32), len(values))),
                 pa.array(np.repeat(batch.column(0).to_numpy(), TREES))], names=["region", "tree", "key"])

    return classes.select("key", "values").mapInArrow(plant, "region long, tree int, key long")


def grouped(values: np.ndarray, order: np.ndarray, region: int, depth: int,
            least: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(region, rows, agreement) of a region's sets, sorted by ``order``, going deeper for those that agree with few."""
    todo = [(region, np.arange(len(values)), depth)]
    while todo:
        region, rows, depth = todo.pop()
        part = np.sort(values[rows], axis=0)
        # The value that most sets have in a column is the middle one, if it is the majority's.
        usual = part[len(part) // 2]
        agreement = (values[rows] == usual).mean(axis=1)
        near = agreement >= least
        if near.any():
            yield region, rows[near], agreement[near]
        far = rows[~near]
        if depth < DEPTH and len(far) > 1:
            cuts = np.flatnonzero(np.diff(order[far, depth])) + 1
            todo += [(hash((region, int(order[p[0], depth]))), p, depth + 1) for p in np.split(far, cuts) if len(p) > 1]


def _candidates(members: DataFrame, depth: int, least: float) -> DataFrame:
    """(region, a, b, agreement): neighbours in the sorted orders; rows without ``b`` are members of a region."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def region_rows(rows: list[tuple]) -> list[tuple]:
            region, tree = rows[0][0], rows[0][1]
            keys = [r[2] for r in rows]
            values = np.frombuffer(b"".join(r[3] for r in rows), "<u4").reshape(len(rows), -1)
            out = []
            for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
                agreement = (values[step:] == values[:-step]).mean(axis=1)
                out += [(region, keys[i], keys[i + step], 0.0) for i in np.flatnonzero(agreement >= least)]
            order = values[:, tree * DEPTH:(tree + 1) * DEPTH]
            for inner, at, agreement in grouped(values, order, region, depth, least):
                out += [(inner, keys[i], None, float(a)) for i, a in zip(at.tolist(), agreement)]
            return out

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                names=["region", "a", "b", "agreement"])

        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][0] != row[0]:
                    out += region_rows(held)
                    held = []
                held.append(row)
            yield batch_of(out)
        if held:
            yield batch_of(region_rows(held))

    return members.mapInArrow(search, "region long, a long, b long, agreement double")


def _full_sets(docs: DataFrame, classes: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, found): the whole sets of the classes in ``keys``, made again from the texts."""
    wanted = key_filter(classes.join(keys, "key", "left_semi").select("mark"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            made = [shingles(text.as_py() or b"") for mark, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    if may_hold(bits, mark)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_key, made), pa.int64()), pa.array([found.tobytes() for found in made], pa.binary())],
                names=["key", "found"])

    texts = docs.select(F.xxhash64("text"), F.col("text").cast("binary"))
    found = texts.mapInArrow(sets, "key long, found binary").join(keys, "key", "left_semi").dropDuplicates(["key"])
    folder = job_folder(docs.sparkSession, "shingle-sets")
    found.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) whose full sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = _full_sets(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    both = (pairs.join(found.select(F.col("key").alias("a"), F.col("found").alias("of_a")), "a")
            .join(found.select(F.col("key").alias("b"), F.col("found").alias("of_b")), "b"))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")


def _crowded(forest: DataFrame, groups: DataFrame) -> DataFrame:
    """(key) of the sets in regions that neighbours don't cover and that hold several components."""
    group = F.coalesce("cluster_id", "key")
    regions = (forest.join(groups.withColumnRenamed("id", "key"), "key", "left").groupBy("region")
               .agg(F.count(F.lit(1)).alias("n"), F.min(group).alias("least"), F.max(group).alias("most"))
               .where((F.col("n") > NEIGHBOURS + 1) & (F.col("least") != F.col("most"))))
    return forest.join(regions, "region", "left_semi").select("key").distinct()


def _rare_pairs(sets: DataFrame, groups: DataFrame, percent: int, folder: str) -> DataFrame:
    """(a, b): sets of different components that share one of their rarest shingles with few others.

    Two sets that have ``percent`` % of their union in common share at least that
    part of each, so they can't differ in all of the rarest shingles beyond it.
    ``rare`` in ``folder`` gets the rarest shingles of every set.
    """
    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, found in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.frombuffer(found, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), key)), pa.array(np.full(len(found), len(found))), pa.array(found)],
                    names=["key", "size", "shingle"])

    rows = sets.select("key", "found").mapInArrow(told, "key long, size long, shingle long")
    spread = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Shingles of a single set match nothing; ``room`` counts those from here on, by rarity, that others have too.
    room = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("n"), F.desc("shingle")))
    (rows.join(spread, "shingle").withColumn("room", room).where(F.col("room") * 100 >= F.col("size") * percent)
     .join(groups.withColumnRenamed("id", "key"), "key", "left")
     .select("key", "size", "shingle", "n", "room", F.coalesce("cluster_id", "key").alias("cluster")).write.parquet(f"{folder}/rare"))
    few = sets.sparkSession.read.parquet(f"{folder}/rare").where(F.col("n") <= RARE)
    other = few.select("shingle", *(F.col(c).alias(f"b_{c}") for c in ("key", "size", "room", "cluster")))
    like = F.least("room", "b_room") * (100 + percent) >= (F.col("size") + F.col("b_size")) * percent
    return few.join(other, "shingle").where((F.col("key") < F.col("b_key")) & like & (F.col("cluster") != F.col("b_cluster"))).select(
        F.col("key").alias("a"), F.col("b_key").alias("b")).distinct()


def _differences(members: DataFrame) -> DataFrame:
    """One row for every value that a member lacks or adds compared with the centre of its crowd."""
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for crowd, key, cluster, centre, own, usual in zip(*(c.to_pylist() for c in batch.columns)):
                own, usual = np.frombuffer(own, np.uint64), np.frombuffer(usual, np.uint64)
                apart = np.concatenate([np.setdiff1d(own, usual), ~np.setdiff1d(usual, own)]).view(np.int64)
                same = (crowd, key, cluster, centre, len(own), len(usual), len(apart))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(len(apart), x, np.int64)) for x in same), pa.array(apart)],
                    names=["crowd", "key", "cluster", "centre", "size", "usual", "apart", "value"])

    return members.select("crowd", "key", "cluster", "centre", "values", "usual").mapInArrow(
        differ, "crowd long, key long, cluster long, centre long, size long, usual long, apart long, value long")


def _parted_pairs(rare: DataFrame, classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets that share a rare shingle with many others, are in different components and may be similar enough.

    ``classes`` has the ``values`` of each set, 64 bits each.  The sets around a
    shingle form a crowd with all others whose largest component is the same, and
    the smallest set of that component is its centre.  Of two similar sets in
    different components one is far from the centre, that is not similar to it.
    Then both have more than about half of the other's differences from the
    centre, so they share one of the rarest of these.
    """
    spark = rare.sparkSession
    folder = job_folder(spark, "crowds")
    many = rare.where(F.col("n") > RARE).select("shingle", "key", "size").join(
        groups.withColumnRenamed("id", "key"), "key", "left").withColumn("cluster", F.coalesce("cluster_id", "key"))
    parts = many.groupBy("shingle", "cluster").agg(F.count(F.lit(1)).alias("n"), (-F.min("size")).alias("least"))
    crowds = (parts.groupBy("shingle").agg(F.max(F.struct("n", "least", "cluster")).alias("largest"), F.count(F.lit(1)).alias("clusters"))
              .where("clusters > 1").select("shingle", F.col("largest.cluster").alias("crowd")))
    many.join(crowds, "shingle").select("crowd", "key", "size", "cluster").distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    centres = members.groupBy("crowd").agg(
        F.min(F.when(F.col("cluster") == F.col("crowd"), F.struct("size", "key"))).alias("first"),
        (F.count(F.lit(1)) / MEMBERS).cast("int").alias("last")).select("crowd", F.col("first.key").alias("centre"), "last")
    usual = (centres.join(classes.select(F.col("key").alias("centre"), F.col("values").alias("usual")), "centre")
             .select("centre", "crowd", "usual", F.explode(F.sequence(F.lit(0), "last")).alias("part")))
    whole = (members.join(centres.select("crowd", "last"), "crowd").withColumn("part", F.pmod("key", F.col("last") + 1).cast("int"))
             .join(classes.select("key", "values"), "key").join(usual, ["crowd", "part"]))
    _differences(whole).write.parquet(f"{folder}/differences")
    rows = spark.read.parquet(f"{folder}/differences")

    size, usual, apart, room = (F.col(c) for c in ("size", "usual", "apart", "room"))
    every, other = 100 + percent, 100 - percent
    outside, far = F.col("cluster") != F.col("crowd"), apart * every > (size + usual) * other
    spread = rows.groupBy("crowd", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    by_rarity = Window.partitionBy("crowd", "key").orderBy(F.desc("n"), F.desc("value"))
    # A similar set that is far from the centre shares more than this part of the differences, and at least that one of its own.
    (rows.join(spread, ["crowd", "value"]).withColumn("room", F.row_number().over(by_rarity))
     .withColumn("rare", room * 2 * every > apart * every + (usual - size) * other)
     .withColumn("far", outside & far & (room * percent >= apart * percent - size * other))
     .where("rare or far").write.parquet(f"{folder}/rare"))
    rows_of = spark.read.parquet(f"{folder}/rare")
    a = rows_of.where("far").select("crowd", "value", *(F.col(c).alias(f"a_{c}") for c in ("key", "size", "cluster", "apart", "room")))
    like = F.least("room", "a_room") * 2 * every >= (apart + F.col("a_apart")) * every - (size + F.col("a_size")) * other
    pairs = a.join(rows_of.where("rare"), ["crowd", "value"]).where(like & (F.col("cluster") != F.col("a_cluster"))).select("a_key", "key")
    near = rows.where(outside & ~far).select("centre", "key")
    return pairs.union(near).select(F.least("a_key", "key").alias("a"), F.greatest("a_key", "key").alias("b")).distinct()


def _components(links: DataFrame, path: str) -> DataFrame:
    """(id, cluster_id) of all linked sets, kept in ``path``."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("b").alias("run"))
    connected_components(links.sparkSession, ends.select("id"), ends).write.parquet(path)
    return links.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their sets of five-word shingles, in lower case,
    have ``percent`` % of their union in common; ``component_id`` is the smallest id that
    links lead to, and the document of that id is kept.  Texts without words are
    linked with nothing.  A row without an id can link others but gets its own
    null if no row of its component has one; such rows are kept.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "near-duplicates")
    _signatures(docs).write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")
    (signatures.where("key is not null").groupBy("key")
     .agg(F.min("doc_id").alias("first_id"), F.first("values").alias("values"), F.first("mark").alias("mark")).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    _forest(classes, first_depth(percent)).write.parquet(f"{folder}/forest")
    forest = spark.read.parquet(f"{folder}/forest")
    shared = forest.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = (forest.join(shared, "region", "left_semi").join(classes.select("key", "values"), "key")
               .withColumn("own", F.expr(f"substring(values, tree * {4 * DEPTH} + 1, {4 * DEPTH})")))
    order = ["region", "own", "key"]
    members = members.repartitionByRange(*order).sortWithinPartitions(*order).select("region", "tree", "key", "values")
    _candidates(members, first_depth(percent), least_agreement(percent)).write.parquet(f"{folder}/candidates")
    found = spark.read.parquet(f"{folder}/candidates")
    centres = found.where("b is null").groupBy("region").agg(F.max_by("a", F.struct("agreement", "a")).alias("b"))
    pairs = (found.where("b is null").select("region", "a").join(centres, "region").select("a", "b")
             .union(found.where("b is not null").select("a", "b")).where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pairs.write.parquet(f"{folder}/pairs")
    _confirmed(docs, classes, spark.read.parquet(f"{folder}/pairs"), percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = _components(links, f"{folder}/linked")
    _crowded(forest.join(shared, "region", "left_semi"), groups).write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    if not crowded.isEmpty():
        sets = _full_sets(docs, classes, crowded)
        few = _rare_pairs(sets, groups, percent, folder)
        many = _parted_pairs(spark.read.parquet(f"{folder}/rare"), sets.withColumnRenamed("found", "values"), groups, percent)
        few.union(many).distinct().write.parquet(f"{folder}/more-pairs")
        _confirmed(docs, classes, spark.read.parquet(f"{folder}/more-pairs"), percent).write.parquet(f"{folder}/more-links")
        more = spark.read.parquet(f"{folder}/more-links")
        if not more.isEmpty():
            groups = _components(links.union(more), f"{folder}/all-linked")

    ids = classes.select(F.col("key").alias("id"), "first_id").join(groups, "id")
    smallest = ids.groupBy("cluster_id").agg(F.min("first_id").alias("smallest"))
    ids.join(smallest, "cluster_id").select(F.col("id").alias("key"), "smallest").write.parquet(f"{folder}/groups")
    whole = classes.select("key", "first_id").join(spark.read.parquet(f"{folder}/groups"), "key", "left").select(
        "key", F.coalesce("smallest", "first_id").alias("smallest"))
    whole.write.parquet(f"{folder}/components")
    component = F.coalesce("smallest", "doc_id")
    return (signatures.select("doc_id", "n_shingles", "key").join(spark.read.parquet(f"{folder}/components"), "key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay: of each group the one of the smallest id.

    Texts without words and rows without an id stay.  Rows of one id stay or go
    together; they stay if one of them does.
    """
    gone = (near_duplicate_groups(docs, percent).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
            .where("not kept").select(F.col("doc_id").alias("_gone")))
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")
