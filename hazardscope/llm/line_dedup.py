"""Remove lines that repeat an earlier line, with up to one word changed.

Earliest is the order of (doc_id, line number).  Two lines are within one edit
when they are equal, one lacks a single word of the other, or one word differs.
The one word may be up to a fifth of the longer line; shorter lines say
something else with another word, so only their exact repeats go.

1. Every line gives a hash of itself and of its halves.  Lines within one edit
   share the first or the last half, cut for the shorter one's length, so only
   lines that share a half with an unlike line can have a near copy.
2. These few lines give their deletion neighbourhood: a hashed key for the line
   without each of its words.  Equal keys join lines within the bound: both
   without the word at the same place, or one whole and one without a word.
3. Per key the earliest line is enough, so no pairs within a key are made.
   The edit distance to it is verified on the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType

from hazardscope.llm.membership import key_filter, may_hold
from hazardscope.llm.words import binary_values, map_batches, mixed, word_hashes
from hazardscope.session import job_folder

#: Lines of fewer words only go as exact copies: one word is more than a fifth of them.
LEAST_NEAR_WORDS = 5
#: Lines that a worker holds before it gives them, however many a text has.
LINES_AT_ONCE = 5_000

LINES = "doc_id long, mark long, line int, hash long, halves array<long>"
NEAR_LINES = "doc_id long, mark long, line int, hash long, words binary"
AT = "struct<doc_id: bigint, mark: bigint, line: int>"



def place() -> Column:
    """What orders lines from the earliest to the latest; those without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("none"), F.struct("doc_id", "mark", "line").alias("at"))


def _hash(words: list[bytes], seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words), seed) - (1 << 63)


def _lines(text: bytes) -> Iterator[tuple[int, list[bytes]]]:
    """The numbers and words of the lines that aren't blank."""
    for i, line in enumerate(text.split(b"\n")):
        if words := line.split():
            yield i, words


def halves(words: list[bytes]) -> list[int]:
    """Hashed halves for a partner of the same length or longer, and for a shorter one."""
    out = []
    for n in (len(words), len(words) - 1):
        cut = n // 2
        out += [_hash(words[:cut], 2 * n), _hash(words[len(words) - (n - cut):], 2 * n + 1)]
    return out


def deletion_keys(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every hashed word: a key of the rest with the place, a key of the rest; and the key of the whole line."""
    weights = mixed(np.arange(1, len(h) + 1, dtype=np.uint64)) | np.uint64(1)
    here = h * weights
    before = np.cumsum(here) - here
    after = np.cumsum((h[1:] * weights[:-1])[::-1])[::-1]
    rest = mixed(before + np.append(after, np.uint64(0)) + np.uint64(len(h) - 1))
    whole = mixed(here.sum(keepdims=True) + np.uint64(len(h)))
    placed = mixed(rest + weights)
    return placed.view(np.int64), rest.view(np.int64), whole.view(np.int64)


def within_one_edit(a: list[int], b: list[int]) -> bool:
    """Whether one word changed, added or removed makes the lines equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + 1:] == b[same + 1:] or a[same + 1:] == b[same:] or a[same:] == b[same + 1:]


def _scan(docs: DataFrame, rows_of, schema: str) -> DataFrame:
    """One pass over the texts; ``rows_of(doc_id, mark, text)`` gives tuples in the order of ``schema``."""
    empty = docs.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(empty)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), binary_values(batch.column(2))
            rows = []
            for doc in zip(ids, marks, texts):
                for row in rows_of(*doc):
                    rows.append(row)
                    if len(rows) == LINES_AT_ONCE:
                        yield packed(rows)
                        rows = []
            yield packed(rows)

    return map_batches(docs.select("doc_id", "mark", F.col("text").cast("binary")), scan, schema)


def _deletion_neighbourhood(lines: DataFrame) -> DataFrame:
    """(key, whole, hash): the keys of every line's variants, and of the line itself."""
    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, whole, sizes = [np.zeros(0, np.int64)], [np.zeros(0, bool)], []
            for words in batch.column(1).to_pylist():
                keys += deletion_keys(np.frombuffer(words, np.uint64))
                sizes.append(sum(map(len, keys[-3:])))
                whole.append(np.arange(sizes[-1]) == sizes[-1] - 1)
            hashes = np.repeat(batch.column(0).to_numpy(), sizes) if sizes else keys[0]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(whole)),
                                              pa.array(hashes)], names=["key", "whole", "hash"])

    return map_batches(lines.select("hash", "words"), variants, "key long, whole boolean, hash long")


def _near_lines(docs: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """(hash, near): the earliest other line within one edit of each line that has one."""
    spark = docs.sparkSession
    half = lines.select("hash", F.explode("halves").alias("half"))
    unlike = half.groupBy("half").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least != most")
    shared = key_filter(unlike.select("half"))

    def near(doc_id: int | None, mark: int, text: bytes) -> Iterator[tuple]:
        bits = shared.value
        for i, words in _lines(text):
            if len(words) >= LEAST_NEAR_WORDS - 1 and any(may_hold(bits, half) for half in halves(words)):
                yield doc_id, mark, i, _hash(words), word_hashes(words).tobytes()

    (_scan(docs, near, NEAR_LINES).groupBy("hash").agg(F.min(place()).alias("place"), F.first("words").alias("words"))
     .write.parquet(f"{folder}/near"))
    found = spark.read.parquet(f"{folder}/near")
    _deletion_neighbourhood(found).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    # Most variants are a single line's; only the others need their lines' places.
    equal = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keys.join(equal, "key", "left_semi").join(found.select("hash", "place"), "hash")
    first = F.struct("place", "hash")
    by_key = members.groupBy("key").agg(F.min(F.when(F.col("whole"), first)).alias("whole_first"),
                                        F.min(F.when(~F.col("whole"), first)).alias("cut_first"))
    other = F.when(F.col("whole"), F.array("cut_first")).otherwise(F.array("whole_first", "cut_first"))
    pairs = (members.select("key", "whole", "hash").join(by_key, "key").select("hash", F.explode(other).alias("o"))
             .where("o is not null and o.hash != hash")
             .select("hash", F.col("o.hash").alias("near"), "o.place").distinct())
    both = (pairs.join(found.select("hash", F.col("words").alias("a")), "hash")
            .join(found.select(F.col("hash").alias("near"), F.col("words").alias("b")), "near"))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [within_one_edit(np.frombuffer(a, np.uint64).tolist(), np.frombuffer(b, np.uint64).tolist())
                    and max(len(a), len(b)) >= 8 * LEAST_NEAR_WORDS
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["hash", "place"]).filter(pa.array(keep, pa.bool_()))

    return (both.select("hash", "place", "a", "b").mapInArrow(verified, f"hash long, place struct<none: boolean, at: {AT}>")
            .groupBy("hash").agg(F.min("place").alias("near")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, mark, lines): the numbers of the lines that each document repeats.

    ``docs`` needs doc_id, text and ``mark``, a hash of the text that tells rows
    of one id apart; rows equal in both are one document.  A null id comes last.
    """
    folder = job_folder(docs.sparkSession, "line-dedup")

    def hashed(doc_id: int | None, mark: int, text: bytes) -> Iterator[tuple]:
        for i, words in _lines(text):
            yield doc_id, mark, i, _hash(words), halves(words) if len(words) >= LEAST_NEAR_WORDS - 1 else []

    _scan(docs, hashed, LINES).write.parquet(f"{folder}/lines")
    lines = docs.sparkSession.read.parquet(f"{folder}/lines")
    places = lines.groupBy("hash").agg(F.min(place()).alias("first"))
    near = _near_lines(docs, lines, folder)
    earliest = places.join(near, "hash", "left").select("hash", F.least("first", "near").alias("earliest"))
    return (lines.select("doc_id", "mark", "line", "hash").join(earliest, "hash").where(place() > F.col("earliest"))
            .groupBy("doc_id", "mark").agg(F.collect_set("line").alias("lines")))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, lines: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers; null where there are none."""
    def rest(text: str, numbers: np.ndarray) -> str:
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([None if text is None else rest(text, numbers) for text, numbers in zip(texts, lines)], dtype=object)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with ``text`` less its repeated lines, and ``n_removed`` in a struct ``dedup``.

    The other lines stay as they are, in order; a text may end up empty, a null
    text stays null.  Blank lines always stay.  ``dedup`` replaces a column of
    that name.
    """
    mark = F.xxhash64("text").alias("mark")
    found = repeated_lines(docs.select(F.col("doc_id").cast("long"), "text", mark)).select(
        F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "lines")
    # The text comes once, within the row, which keeps its columns apart from those of the join.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), mark)
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    has_lines = F.col("lines").isNotNull()
    text = F.when(has_lines, _without(F.when(has_lines, F.col("row.text")), F.col("lines"))).otherwise(F.col("row.text"))
    return rows.select(*(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "dedup"),
                       F.struct(F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed"),
                                F.array_sort("lines").alias("lines")).alias("dedup"))
