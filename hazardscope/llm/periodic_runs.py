"""Passages that say the same few words over and over.

A run is a stretch of words that repeats with some smallest period, at least
four times and over six words, and that no neighbouring word continues.

1. Every word of a run occurs at least four times in it.  Words that are rarer
   within a segment of the text belong to no run there, so they split it, and
   the parts are counted anew until no word is too rare.  Little is left of
   ordinary prose.
2. The segments that remain are scanned lag by lag.  A run with a period of
   ``lag`` words covers three neighbouring blocks of that length that start at
   multiples of it.  Comparing hashes of the blocks takes one step per block, so
   all lags of a segment together take little more time than its length.
3. Blocks that are alike are extended word by word, which also proves them equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardscope.llm.words import binary_values, mixed

LEAST_TIMES, LEAST_WORDS = 4, 6
BASE = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal words sharing one."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def segments(numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches in which no word is too rare for a run."""
    todo = [(0, len(numbers))]
    while todo:
        start, end = todo.pop()
        _, place, times = np.unique(numbers[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(times[place] < LEAST_TIMES)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate(([-1], rare, [end - start])) + start
        long = np.flatnonzero(np.diff(edges) > LEAST_WORDS)
        todo += [(int(edges[i]) + 1, int(edges[i + 1])) for i in long]


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two sequences are equal."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        unlike = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(unlike):
            return at + int(unlike[0])
        at, step = at + step, 2 * step
    return n


def scan_lags(part: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in one segment."""
    n = len(part)
    powers = np.full(n + 1, BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mixed(part.astype(np.uint64) + np.uint64(1)) * powers[:n], dtype=np.uint64))
    runs = []
    # The furthest end of the runs so far that hold each word.
    reach = np.zeros(n, np.int64)
    for lag in range(1, n // LEAST_TIMES + 1):
        blocks = np.diff(sums[::lag])
        same = blocks[1:] == blocks[:-1] * powers[lag]
        at = np.flatnonzero(same[1:] & same[:-1]) * lag
        # Within a known run, these blocks have its shorter period.
        for x in at[reach[at] < at + 3 * lag].tolist():
            if reach[x] >= x + 3 * lag:
                continue
            end = x + lag + _alike(part[x:], part[x + lag:])
            start = x - _alike(part[:x][::-1], part[lag:x + lag][::-1])
            if end - start >= max(LEAST_WORDS, LEAST_TIMES * lag):
                runs.append((start, end - start, lag))
                reach[start:end] = np.maximum(reach[start:end], end)
    return runs


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text's words, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = word_numbers(words)
    return sorted((start + at, length, period) for start, end in segments(numbers)
                  for at, length, period in scan_lags(numbers[start:end]))


def said_once(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without what each run repeats after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) for every row: the runs by start and period, and the text that says each only once.

    The words of the new text are joined by single spaces.  A null or blank text
    has no runs and an empty text; repeated rows and rows without an id are
    treated like others; other columns are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in binary_values(batch.column(1)):
                words = text.split()
                runs = find_runs(words)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(said_once(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, RUNS_ARROW), pa.array(texts, pa.binary())],
                names=["doc_id", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(collapse, f"doc_id long, runs {RUNS}, text binary").withColumn("text", F.col("text").cast("string"))
