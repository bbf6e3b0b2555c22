"""A Merkle manifest of a table of documents: one digest vouches for every row.

Each document is a leaf.  The leaves of a language, by ascending id, are hashed
in pairs up to one subroot, and the subroots likewise up to the root.

1. Ids are merged into bitmaps, 64 ids to a word, and only words that hold an id
   are stored.  Directories of running counts over ranges of words, and over
   ranges of those, make up each language's index.
2. The number of ids before an id is its leaf's place.  It is looked up from the
   counts and the bits of one word, so no language is ever sorted or numbered as
   a whole.
3. Places deal the leaves into blocks of 1024 slots.  A task fills the slots of a
   block and hashes ten levels at once; the blocks' digests are the leaves of the
   next pass.

Nothing but the number of passes goes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardscope.session import job_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Ids in a word of the bitmap, and words or ranges in a range of each directory, as powers of two.
WORD_BITS, RANGE_BITS = 6, (14, 22, 22)
#: Levels that one pass hashes.
LEVELS = 10

#: How a step of a proof stands to the node: its partner is on the left or right, or it has none.
LEFT, RIGHT, ALONE = b"L", b"R", b"-"
SIZE = 32


def hashed(*inputs: str) -> str:
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes and value, or a dash for null."""
    def told(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(told, fields)), 256)


def _group() -> Column:
    """A text that orders languages bytewise, null first, and is never null."""
    return F.coalesce(F.concat(F.lit("1"), F.col("lang").cast("string")), F.lit("0"))


def _word() -> Column:
    """The number of the word that holds an id, from zero on for the smallest long."""
    return F.shiftright("doc_id", WORD_BITS) + (1 << (63 - WORD_BITS))


def rank_index(rows: DataFrame) -> DataFrame:
    """(group, word, bits, before): each word of the bitmaps and the number of ids in those before it.

    ``rows`` has group and doc_id; repeated ids count once.
    """
    bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    index = rows.groupBy("group", _word().alias("word")).agg(F.bit_or(bit).alias("bits")).withColumn("n", F.bit_count("bits").cast("long"))
    folder = job_folder(rows.sparkSession, "rank-index")
    index.write.parquet(folder)
    index = rows.sparkSession.read.parquet(folder)
    counts, above = index.select("group", F.col("word").alias("key"), "n"), []
    for bits in RANGE_BITS:
        within = Window.partitionBy("group", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        ranged = counts.withColumn("range", F.shiftright("key", bits))
        above.append(ranged.select("group", "key", "range", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("before")))
        counts = ranged.groupBy("group", F.col("range").alias("key")).agg(F.sum("n").alias("n"))
    # The last directory has one range a language; each one below adds what lies before its own range.
    before = above.pop().drop("range")
    while above:
        outer = before.select("group", F.col("key").alias("range"), F.col("before").alias("outer"))
        before = above.pop().join(outer, ["group", "range"]).select(
            "group", "key", (F.col("before") + F.col("outer")).alias("before"))
    return index.select("group", "word", "bits").join(before.withColumnRenamed("key", "word"), ["group", "word"])


def with_places(leaves: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``place``, the number of smaller ids in the row's group."""
    smaller = F.expr("bit_count(bits & ~shiftleft(-1L, int(doc_id & 63)))")
    return (leaves.withColumn("word", _word()).join(index, ["group", "word"])
            .withColumn("place", F.col("before") + smaller).drop("word", "bits", "before"))


def reduce_block(nodes: list[str], levels: int) -> tuple[str, list[bytes]]:
    """The digest of a block of consecutive nodes and each node's way up to it."""
    ways = [b""] * len(nodes)
    for level in range(levels):
        steps = [(RIGHT if i % 2 == 0 else LEFT) + bytes.fromhex(nodes[i ^ 1]) if i ^ 1 < len(nodes) else ALONE
                 for i in range(len(nodes))]
        ways = [way + steps[i >> level] for i, way in enumerate(ways)]
        nodes = [hashed(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def _pass(nodes: DataFrame, folder: str) -> DataFrame:
    """(group, id, digest, way, block, first, top, size) of nodes (group, id, place, digest, size).

    ``size`` counts a group's nodes, afterwards its blocks; ``top`` is the digest of the node's block.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for group, block, size, rows in zip(*(c.to_pylist() for c in batch.columns)):
                slots, ids = [""] * len(rows), [0] * len(rows)
                for row in rows:
                    slots[row["slot"]], ids[row["slot"]] = row["digest"], row["id"]
                top, ways = reduce_block(slots, min(LEVELS, (size - 1).bit_length()))
                out += [(group, i, digest, way, block, k == 0, top, -(-size >> LEVELS))
                        for k, (i, digest, way) in enumerate(zip(ids, slots, ways))]
            columns = list(zip(*out)) or [()] * 8
            types = (pa.string(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.bool_(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["group", "id", "digest", "way", "block", "first", "top", "size"])

    blocks = nodes.groupBy("group", F.shiftright("place", LEVELS).alias("block")).agg(
        F.first("size").alias("size"), F.collect_list(F.struct(
            F.col("place").bitwiseAND((1 << LEVELS) - 1).cast("int").alias("slot"), "id", "digest")).alias("rows"))
    blocks.select("group", "block", "size", "rows").mapInArrow(
        reduce, "group string, id long, digest string, way binary, block long, first boolean, top string, size long"
    ).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def _reduced(nodes: DataFrame, passes: int, folder: str) -> DataFrame:
    """(group, id, digest, way, top): every node's way to the one digest that its group ends in."""
    done = []
    for step in range(max(1, passes)):
        done.append(_pass(nodes, f"{folder}-{step}"))
        nodes = done[-1].where("first").select(
            "group", F.col("block").alias("id"), F.col("block").alias("place"), F.col("top").alias("digest"), "size")
    ways = done.pop()
    while done:
        upper = ways.select("group", F.col("id").alias("block"), F.col("way").alias("further"), F.col("top").alias("end"))
        ways = done.pop().join(upper, ["group", "block"]).select(
            "group", "id", "digest", F.concat("way", "further").alias("way"), F.col("end").alias("top"))
    return ways.select("group", "id", "digest", "way", "top")


def _passes(most: int) -> int:
    return -(-(most - 1).bit_length() // LEVELS)


def build_manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, group, leaf, subroot, root, way) for every id of ``docs``, ``group`` standing for its language.

    ``way`` holds the digests that lead from the leaf to the root.  Rows of one
    id and language are one leaf, the smallest digest among them.  Rows without
    an id have none.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "manifest")
    (docs.where("doc_id is not null").select(_group().alias("group"), F.col("doc_id").cast("long"), leaf_digest().alias("leaf"))
     .groupBy("group", "doc_id").agg(F.min("leaf").alias("digest")).write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves")
    sizes = leaves.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    sizes.write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    groups, most = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(1))).first()

    nodes = with_places(leaves, rank_index(leaves)).join(F.broadcast(sizes) if groups < 1000 else sizes, "group")
    ways = _reduced(nodes.withColumnRenamed("doc_id", "id"), _passes(most), f"{folder}/level")

    # One row per language from here on.
    tops = ways.groupBy("group").agg(F.first("top").alias("digest")).withColumn(
        "place", F.row_number().over(Window.orderBy("group")).cast("long") - 1)
    tops.write.parquet(f"{folder}/subroots")
    tops = spark.read.parquet(f"{folder}/subroots")
    roots = _reduced(tops.select(F.lit("").alias("group"), F.col("place").alias("id"), "place", "digest",
                                 F.lit(groups).cast("long").alias("size")), _passes(max(groups, 1)), f"{folder}/top")
    upper = tops.select("group", "place").join(
        roots.select(F.col("id").alias("place"), F.col("way").alias("further"), F.col("top").alias("root")), "place")
    return ways.join(upper, "group").select(
        F.col("id").alias("doc_id"), "group", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("way", "further").alias("way"))


def follow(leaf: str, way: bytes) -> tuple[str, str]:
    """(root, proof): where a leaf's way leads, and the digest of all partners on it."""
    at, partners = 0, []
    while at < len(way):
        side = way[at:at + 1]
        if side == ALONE:
            leaf, at = hashed(leaf), at + 1
            continue
        partners.append(way[at + 1:at + 1 + SIZE].hex())
        leaf = hashed(partners[-1], leaf) if side == LEFT else hashed(leaf, partners[-1])
        at += 1 + SIZE
    return leaf, hashed(*partners)


def verify(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check every row of ``docs`` against a manifest.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).
    ``folded_root`` is what the row as it is now leads to; it equals the root
    unless the row has changed.  A row that the manifest lacks isn't verified and
    has nulls.  Each repeated row is checked for itself.
    """
    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, ways = batch.column(4).to_pylist(), batch.column(5).to_pylist()
            ends = [(None, None) if way is None else follow(leaf, way) for leaf, way in zip(leaves, ways)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([proof for _, proof in ends], pa.string()),
                 pa.array([root for root, _ in ends], pa.string())],
                names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    now = docs.select(F.col("doc_id").cast("long"), _group().alias("group"), leaf_digest().alias("now"))
    rows = now.join(manifest, ["doc_id", "group"], "left").select("doc_id", "leaf", "subroot", "root", "now", "way")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return rows.mapInArrow(folded, schema).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
