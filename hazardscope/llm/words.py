"""Words of a text and a bounded memory of what was worked out for each word.

A word is a run of characters other than space and the control characters tab
to carriage return, which is what ``bytes.split`` gives for UTF-8 text.  Texts
repeat their frequent words so often that per-word work (tokenizing, hashing)
is worth remembering between rows and tasks of one Python worker.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

LONGEST_REMEMBERED = 64
BATCH_BYTES = 4 << 20


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` in batches of about BATCH_BYTES, so that long texts don't fill a worker's memory.

    The session keeps this batch size.  Spark uses its Python workers again, so
    a worker first forgets the words that it remembers from any other pass.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    name = uuid.uuid4().hex

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WordMemory.begin_pass(name)
        return function(batches)

    return rows.mapInArrow(alone, schema)


class WordMemory(dict):
    """word -> ``make(word)``, forgetting words not seen for a while.

    Entries move to an older generation when ``limit`` is reached; what is
    looked up again comes back, the rest goes with the next change.  Memory is
    bounded by two generations of short words, and none is kept from one pass
    over the data to the next.
    """

    everywhere: list[WordMemory] = []
    current_pass = ""

    def __init__(self, make: Callable[[bytes], Any], limit: int = 100_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}
        self.everywhere.append(self)

    @classmethod
    def begin_pass(cls, name: str) -> None:
        """Empty all memories, unless this worker's last task was of the same pass."""
        if name != cls.current_pass:
            cls.current_pass = name
            for memory in cls.everywhere:
                memory.older = {}
                memory.clear()
            pa.default_memory_pool().release_unused()

    def __missing__(self, word: bytes) -> Any:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> Iterator[Any]:
        """The values of ``words`` in order."""
        return map(self.__getitem__, words)


WORD_HASHES = WordMemory(xxhash.xxh64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter(WORD_HASHES.of(words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` word hashes; none if there are fewer."""
    n = len(h) - width + 1
    if n <= 0:
        return h[:0]
    out = h[:n].copy()
    for i in range(1, width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i:i + n]
    return mixed(out)


def binary_values(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column one by one, null as empty."""
    return (value.as_py() or b"" for value in column)
