"""Quality rules from how well a public tokenizer fits a text.

A vocabulary made from ordinary text cuts ordinary text into long and varied
tokens.  Tables, markup remains and texts with symbols between the words get
shorter tokens, the same few again and again, and text in damaged encodings
falls back to single bytes.  Three figures per document show that:

chars_per_token  characters in words per token
byte_share       share of tokens that stand for a single byte
token_entropy    mean entropy in bits of the tokens of each run of 64 tokens,
                 which does not depend on the length of the text

What is usual differs between languages, so every language has its own bands,
taken from the median and the upper quartile of all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardscope.llm.words import WordMemory, binary_values, map_batches, window_hashes, word_hashes
from hazardscope.session import job_folder

PIECE_TOKENIZER = "piece_bpe_32k.model"
RUN = 64
SYMBOLS = b"#*$%&|<>"
WORD_START = np.array([b & 0xC0 != 0x80 and b != 0x20 and not 9 <= b <= 13 for b in range(256)])
IS_SYMBOL = np.array([b in SYMBOLS for b in range(256)])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
SHARES = ["chars_per_token", "byte_share", "token_entropy"]


@dataclass(frozen=True)
class Bands:
    """How many standard deviations from a language's median a document may lie.

    Deviations count for a document of ``typical_tokens`` tokens; they shrink
    with the root of the length for shorter ones, whose figures vary more, and
    grow for longer ones up to ``longest_tokens``.  A language with fewer than
    ``least_documents`` measured documents is judged by the bands of all languages, and a deviation is at least ``least_spread``
    (bits, or characters per token).
    """

    entropy_below: float = 3.0
    chars_below: float = 8.0
    byte_share_above: float = 0.2
    typical_tokens: int = 600
    longest_tokens: int = 2000
    least_documents: int = 30
    least_spread: float = 0.04


@lru_cache(maxsize=1)
def _pieces(path: str) -> tuple[WordMemory, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return WordMemory(lambda w: np.array(model.encode(w.decode("utf-8", "replace")), "<u4").tobytes()), is_byte


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = window_hashes(hashes, width)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for i in range(width):
        covered[i:i + len(windows)] |= again
    return int(covered.sum())


def token_entropy(ids: np.ndarray) -> float | None:
    """Mean entropy of full runs of ``RUN`` tokens; null for shorter texts."""
    runs = len(ids) // RUN
    if not runs:
        return None
    where = np.repeat(np.arange(runs, dtype=np.int64) << 32, RUN)
    _, counts = np.unique(where + ids[:runs * RUN], return_counts=True)
    return float(np.log2(RUN) - (counts * np.log2(counts)).sum() / (runs * RUN))


def measure(text: bytes, pieces: WordMemory, is_byte: np.ndarray) -> tuple:
    """The figures of one text, in the order of COUNTS and SHARES."""
    words = text.split()
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ids = np.frombuffer(b"".join(pieces.of(words)), "<u4")
    chars = int(by_byte[WORD_START].sum())
    return (len(words), chars, int(by_byte[IS_SYMBOL].sum()), len(lines) - len(set(lines)),
            repeated_words(word_hashes(words)), len(ids),
            chars / len(ids) if len(ids) else None,
            float(is_byte[ids].mean()) if len(ids) else None, token_entropy(ids))


def measured(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All columns of ``docs`` with the figures of ``text`` in a struct column ``figures``."""
    kind = "struct<" + ", ".join([*(f"{c}: bigint" for c in COUNTS), *(f"{c}: double" for c in SHARES)]) + ">"
    arrow = pa.struct([*((c, pa.int64()) for c in COUNTS), *((c, pa.float64()) for c in SHARES)])
    names = docs.columns
    at = names.index("text")
    schema = ", ".join([*(f"`{n}` {t}" for n, t in docs.dtypes), f"figures {kind}"])

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, is_byte = _pieces(tokenizer)
        for batch in batches:
            texts = binary_values(batch.column(at).cast(pa.binary()))
            rows = [dict(zip([*COUNTS, *SHARES], measure(t, pieces, is_byte))) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, arrow)], names=[*names, "figures"])

    return map_batches(docs, figures, schema)


def judge(figures: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the result of ``measured``; needs a ``lang`` column.

    The base rules reject texts of under 50 words and those with over half of
    their words in repeated windows.  The language bands are taken from texts
    that pass them.
    """
    f = F.col("figures")
    failed = (f.n_words < 50) | (100 * f.n_repeat_words > 50 * f.n_words)
    rows = figures.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(f[c], [0.5, 0.75], 10_000).alias(c) for c in ("token_entropy", "chars_per_token")]
    usual = (rows.where(~failed).groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *quartiles)
             .where(F.col("n") >= bands.least_documents))
    anywhere = rows.where(~failed).agg(*quartiles).first()
    usual = usual.select(F.col("lang").alias("_lang"), F.struct("token_entropy", "chars_per_token").alias("usual"))
    rows = rows.join(usual, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    weight = F.sqrt(F.least(f.n_tokens, F.lit(bands.longest_tokens)) / bands.typical_tokens)

    def deviation(name: str):
        overall = F.array(*(F.lit(x) for x in anywhere[name] or [None, None])).cast("array<double>")
        band = F.coalesce(F.col("usual")[name], overall)
        spread = F.greatest((band[1] - band[0]) / 0.6745, F.lit(bands.least_spread))
        return F.coalesce((f[name] - band[0]) / spread * weight, F.lit(0.0))

    rejected = ((deviation("token_entropy") < -bands.entropy_below)
                | (deviation("chars_per_token") < -bands.chars_below)
                | (F.coalesce(f.byte_share, F.lit(0.0)) > bands.byte_share_above))
    return rows.withColumn("kept", ~failed & ~rejected).drop("_lang", "usual")


def quality_rules(docs: DataFrame, tokenizer: str, bands: Bands = Bands()) -> DataFrame:
    """One row per row of ``docs`` with its figures, ``base_failed`` and ``kept``.

    A null text has no words and fails.  The measured rows are written to the
    shared job folder first, so that each text is tokenized once.
    """
    folder = job_folder(docs.sparkSession, "quality-rules")
    measured(docs, tokenizer).write.parquet(folder)
    return judge(docs.sparkSession.read.parquet(folder), bands)

