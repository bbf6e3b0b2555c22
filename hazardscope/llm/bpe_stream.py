"""Byte-pair encoding as a stream with bounded lookahead, and its decoding.

Merge rules apply in the order of their rank, so what follows a text can only
change its tokens through a chain of rules of rising rank, each reaching one
left-hand side further back.  The longest such chain of the merge list is its
sufficient lookahead: a token that ends at least that far before the end of
what was read is final.  The encoder emits it and forgets its letters, so a run
of letters of any length needs constant memory.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardscope.llm.subwords import BYTE_LETTERS, plain_parts
from hazardscope.llm.words import WordMemory, binary_values, map_batches

TOKENS_AT_ONCE = 1 << 16
SHORT_RUN = 32
#: Bytes of text that are encoded before their ids are given; a word is never cut.
BYTES_AT_ONCE = 1 << 18
PIECES_REMEMBERED = 100_000
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many letters past a token's end decide that it is final.

    Text that follows can differ from nothing in the symbol that starts where
    it begins.  Going through the rules from the last to the first, ``reach``
    holds for each symbol how far back such a difference can still travel by
    later rules: a rule with the symbol on its right carries it to the start of
    its left side, one with the symbol on its left changes the symbol in place.
    """
    made: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if any(made.get(part, -1) >= rank for part in (left, right)):
            raise ValueError(f"rule {rank} uses a token that a later rule makes")
        made[left + right] = rank
    for left, right in merges:
        if max(made.get(left, -1), made.get(right, -1)) >= made[left + right]:
            raise ValueError(f"{left + right!r} is made before its parts")
    reach: dict[str, int] = {}
    for left, right in reversed(merges):
        whole = reach.get(left + right, 0)
        back = len(left) + max(whole, reach.get(left, 0))
        reach[left] = max(reach.get(left, 0), whole)
        reach[right] = max(reach.get(right, 0), back)
    return max((n for symbol, n in reach.items()), default=0)


class StreamingEncoder:
    """Encodes runs of letters with the vocabulary and merge list of a tokenizer file."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, vocabulary), default=1))

    def merged(self, symbols: list[str]) -> list[str]:
        """``symbols`` with all merge rules applied in place, the lowest rank first, from left to right."""
        rank, none = self.ranks.get, len(self.ranks)
        found = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) < none:
            # A rule makes symbols that only later rules use, so the pairs beside the new one never come first.
            i = found.index(best)
            while i >= 0:
                symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
                del found[i]
                if i:
                    found[i - 1] = rank((symbols[i - 1], symbols[i]), none)
                if i < len(found):
                    found[i] = rank((symbols[i], symbols[i + 1]), none)
                # In a long run it pays to go on to the rule's next place.
                i = found.index(best, i) if len(found) > SHORT_RUN and best in found[i:] else -1
        return symbols

    def encode(self, letters: Iterable[str]) -> Iterator[int]:
        """The ids of one run of letters, each given as soon as it is final."""
        letters = iter(letters)
        held = list(islice(letters, self.window + 1))
        while len(held) > self.window:
            # The newest letter stays out: it could be the last, which has its own symbol.
            final = self.window - self.lookahead
            done = 0
            for token in self.merged(held[:-1]):
                if done + len(token) > final:
                    break
                done += len(token)
                yield self.vocabulary[token]
            held = held[done:]
            held += islice(letters, self.window + 1 - len(held))
        if held:
            held[-1] += self.word_end
            yield from (self.vocabulary[token] for token in self.merged(held))


class TextDecoder:
    """Ids to text piece by piece: bytes that don't end a character wait for the next ids.

    A tokenizer file without a decoder joins its tokens' names with spaces; a
    byte-level one joins their bytes, malformed ones replaced.
    """

    def __init__(self, names: dict[int, str], byte_level: bool):
        self.byte_level = byte_level
        own = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self.parts = {i: bytes(own[c] for c in name) if byte_level and all(c in own for c in name) else name.encode()
                      for i, name in names.items()}

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        ids = iter(ids)
        return self.decode_lists(iter(lambda: list(islice(ids, TOKENS_AT_ONCE)), []))

    def decode_lists(self, lists: Iterable[list[int]]) -> Iterator[str]:
        """The text of ids that come in lists, one piece for each."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        between, first = b"" if self.byte_level else b" ", True
        for some in lists:
            if some:
                piece = between.join(map(self.parts.__getitem__, some))
                yield state.decode(piece if first else between + piece)
                first = False
        yield state.decode(b"", final=True)


class TextEncoder:
    """Whole texts to ids, as a tokenizer file of the ``tokenizers`` library defines them.

    Supports its byte-pair models that compose characters, lower-case them and
    split at white space.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text())
        model = spec["model"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if (model["type"], steps, split["behavior"], level["type"]) != (
                "BPE", ["NFC", "Replace", "Lowercase"], "Removed", "ByteLevel"):
            raise ValueError(f"{path}: not a byte-pair model that drops white space")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.encoder = StreamingEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.is_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else re.compile("(?!)")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        names = {i: name for name, i in (model["vocab"] | self.added).items()}
        self.decoder = TextDecoder(names, (spec["decoder"] or {}).get("type") == "ByteLevel")
        self.memory = WordMemory(self._word)
        self.runs = WordMemory(self._run, PIECES_REMEMBERED)

    def _run(self, run: bytes) -> bytes:
        """The ids of one piece, given as UTF-8."""
        letters = run.decode("latin-1").translate(BYTE_LETTERS)
        if len(letters) <= self.encoder.window:
            return np.fromiter(self.encoder.encode(letters), "<u4").tobytes()
        return b"".join(i.to_bytes(4, "little") for i in self.encoder.encode(letters))

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if parts := plain_parts(text):
            return b"".join(self.runs[part.encode()] for part in parts if part)
        out = []
        for k, part in enumerate(self.is_added.split(text)):
            if k % 2:
                out.append(self.added[part].to_bytes(4, "little"))
                continue
            lower = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            out += (self.runs[run.encode()] for run in self.pieces.findall(lower))
        return b"".join(out)

    def encode_pieces(self, text: bytes) -> Iterator[np.ndarray]:
        """The ids of a whole text, piece by piece as it is read."""
        start = 0
        while start < len(text):
            cut = SPACE.search(text, start + BYTES_AT_ONCE)
            end = cut.start() if cut else len(text)
            yield np.frombuffer(b"".join(self.memory.of(text[start:end].split())), "<u4")
            start = end

    def encode(self, text: bytes) -> np.ndarray:
        return np.concatenate([np.zeros(0, "<u4"), *self.encode_pieces(text)])


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(path)


def text_digests(coder: TextEncoder, text: bytes, keep: list[bytes] | None = None) -> tuple[int, str, str, int]:
    """Number and digest of a text's ids, digest and length of what they decode to.

    Each piece is encoded, hashed and decoded before the next one is read.  The
    ids themselves are only added to ``keep``.
    """
    encoded, decoded, n_tokens, n_decoded = hashlib.sha256(), hashlib.sha256(), 0, 0

    def ids() -> Iterator[list[int]]:
        nonlocal n_tokens
        for piece in coder.encode_pieces(text):
            encoded.update(piece)
            n_tokens += len(piece)
            if keep is not None:
                keep.append(piece.tobytes())
            yield piece.tolist()

    for piece in coder.decoder.decode_lists(ids()):
        decoded.update(piece.encode())
        n_decoded += len(piece)
    return n_tokens, encoded.hexdigest(), decoded.hexdigest(), n_decoded


def encode_and_decode(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, n_decoded) of every row's whole text.

    The digests are of the ids as little-endian unsigned 32-bit integers and of
    the decoded text in UTF-8, ``n_decoded`` its characters.  ``with_ids`` adds
    the ids in that form as the column ``ids``.  A null text counts as empty; each
    repeated row gives a row; other columns are ignored.
    """
    columns = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(),
               "n_decoded": pa.int64()} | ({"ids": pa.binary()} if with_ids else {})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), binary_values(batch.column(1))):
                ids: list[bytes] | None = [] if with_ids else None
                row = (doc_id, *text_digests(coder, text, ids))
                rows.append(row if ids is None else (*row, b"".join(ids)))
            values = zip(*rows) if rows else [()] * len(columns)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], names=[*columns])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_decoded long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), digests,
                       schema + ", ids binary" * with_ids)
