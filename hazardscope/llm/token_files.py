"""Token ids in compressed files with direct access to single documents.

Layout of an output folder, all written and read by Spark:

dictionary  one row: the zstandard dictionary and its hash.
blocks      rows of a few MB, in ascending document order: for each document
            its id, token count and the end of its frame in ``payload``.  A
            frame is one document's ids (little-endian unsigned 32-bit) on its
            own, compressed with the shared dictionary, so a short document is
            read without its neighbours.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.llm.subwords import text_ids, word_ids
from hazardscope.llm.words import binary_values, map_batches

END_ID = 1
BLOCK_BYTES = 4 << 20
#: The dictionary is trained on at most this many pieces of this many bytes.
SAMPLE_PIECES, PIECE_BYTES, DICTIONARY_BYTES = 4000, 4096, 64 << 10

BLOCKS = ("part int, block int, first_doc_id long, last_doc_id long, start long, n_tokens long, dictionary string, "
          "doc_ids array<long>, counts array<long>, ends array<long>, payload binary")


def train_dictionary(pieces: list[bytes]) -> bytes:
    """A zstandard dictionary; few or uniform pieces serve as one themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _with_dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def _sample(docs: DataFrame, tokenizer: str) -> list[bytes]:
    """Serialized ids of about a thousand documents, spread evenly, in pieces."""
    every = max(1, docs.count() // 1000)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_ids(tokenizer)
        for batch in batches:
            for text in binary_values(batch.column(0)):
                ids = text_ids(memory, text)
                yield pa.RecordBatch.from_pydict(
                    {"ids": [ids[i:i + PIECE_BYTES] for i in range(0, len(ids), PIECE_BYTES)]},
                    schema=pa.schema([("ids", pa.binary())]))

    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = picked.select(F.col("text").cast("binary")).mapInArrow(pieces, "ids binary").limit(SAMPLE_PIECES).collect()
    return [bytes(r.ids) for r in rows]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write the files into the new folder ``folder``.

    Rows are ordered by ``doc_id``, null first; rows of one id follow in an order
    that their texts fix.  A null text is empty and holds only ``end_id``.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(_sample(docs, tokenizer))
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, data binary").coalesce(1) \
        .write.parquet(f"{folder}/dictionary")
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_ids(tokenizer)
        packer = zstandard.ZstdCompressor(level=3, **_with_dictionary(dictionary))
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_doc_id", pa.int64()),
                            ("last_doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                            ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                            ("counts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                            ("payload", pa.binary())])
        part = TaskContext.get().partitionId()
        block = start = 0
        ids, counts, ends, frames = [], [], [], []

        def full() -> pa.RecordBatch:
            row = (part, block, ids[0], ids[-1], start, sum(counts), name, ids, counts, ends, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), binary_values(batch.column(1))):
                tokens = text_ids(memory, text) + end
                frames.append(packer.compress(tokens))
                ids.append(doc_id)
                counts.append(len(tokens) // 4)
                ends.append((ends[-1] if ends else 0) + len(frames[-1]))
                if ends[-1] >= BLOCK_BYTES:
                    yield full()
                    block, start = block + 1, start + sum(counts)
                    ids, counts, ends, frames = [], [], [], []
        if ids:
            yield full()

    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    (map_batches(ordered.select("doc_id", F.col("text").cast("binary")), blocks, BLOCKS)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    data = bytes(row.data)
    if hashlib.sha256(data).hexdigest() != row.dictionary:
        raise ValueError(f"the dictionary in {folder} does not match its hash")
    return row.dictionary, data


def _frames(row: dict) -> Iterator[tuple[int | None, int, bytes]]:
    begin = 0
    for doc_id, count, end in zip(row["doc_ids"], row["counts"], row["ends"]):
        yield doc_id, count, row["payload"][begin:end]
        begin = end


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids_crc32, n_bytes), one row per document.

    ``start`` counts the ids of all documents before it and ``n_bytes`` is the
    compressed size.  Every frame is unpacked and its length checked.
    """
    name, dictionary = _dictionary(spark, folder)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(**_with_dictionary(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError("a block was written with another dictionary")
                start, rows = row["start"], []
                for doc_id, count, frame in _frames(row):
                    ids = unpacker.decompress(frame)
                    if len(ids) != 4 * count:
                        raise ValueError(f"document {doc_id}: {len(ids)} bytes of ids, expected {4 * count}")
                    rows.append((row["part"], doc_id, start, count, zlib.crc32(ids), len(frame)))
                    start += count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.int64()] * 5])],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32", "n_bytes"])

    # One row per written file: the window over them stays small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.selectExpr("part", "coalesce(sum(total) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING"
                                      " AND 1 PRECEDING), 0) AS before")
    found = blocks.mapInArrow(
        documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, n_bytes long")
    return found.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "n_bytes")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, unpacking only its own frame; None if there is none."""
    _, dictionary = _dictionary(spark, folder)
    unpacker = zstandard.ZstdDecompressor(**_with_dictionary(dictionary))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    near = blocks.where((F.coalesce("first_doc_id", F.lit(doc_id)) <= doc_id) & (F.col("last_doc_id") >= doc_id))
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    begin = F.when(at == 1, F.lit(0)).otherwise(F.get("ends", at - 2))
    row = near.where(at > 0).select(
        F.expr("payload").substr(begin.cast("int") + 1, (F.get("ends", at - 1) - begin).cast("int")).alias("frame")
    ).first()
    return None if row is None else np.frombuffer(unpacker.decompress(bytes(row.frame)), "<u4")
