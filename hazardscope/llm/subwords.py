"""Token ids of words with a tokenizer file of the ``tokenizers`` library.

For tokenizers that drop white space and split at it, the ids of a text are
those of its words in order, so each word is encoded once and remembered.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from hazardscope.llm.words import WordMemory

WORD_TOKENIZER = "word_bpe_49k.json"
WORDS_REMEMBERED, CORES_REMEMBERED = 400_000, 400_000


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    letters = {b: chr(0x100 + i) for i, b in enumerate(others)}
    return [chr(b) if b in own else letters[b] for b in range(256)]


BYTE_LETTERS = dict(enumerate(byte_letters()))


def plain_parts(word: str) -> tuple[str, str] | None:
    """(lower-case letters, trailing punctuation) of a word of that simple form, else None."""
    core = word.rstrip(string.punctuation)
    if not core.isalpha():
        return None
    tail = word[len(core):]
    if not core.isascii():
        core = unicodedata.normalize("NFC", core)
        if "Σ" in core or not core.lower().isalpha():
            return None
    return core.lower(), tail


def splits_at_spaces(path: str) -> bool:
    """Whether the tokenizer drops white space, so that words can be encoded one by one."""
    spec = json.loads(Path(path).read_text())
    parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return any(p.get("type") == "Split" and p.get("behavior") == "Removed" for p in parts)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordMemory:
    """word -> its ids as little-endian unsigned 32-bit integers, encoded by the library."""
    if not splits_at_spaces(path):
        raise ValueError(f"{path} keeps white space; words can't be encoded one by one")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def whole(word: str) -> bytes:
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    codes = [i.to_bytes(4, "little") for i in range(1 + max(tokenizer.get_vocab().values(), default=0))]
    tails = WordMemory(lambda tail: whole(tail.decode()), 10_000)

    def core_ids(core: bytes) -> bytes:
        letters = core.decode() if core.isascii() else core.decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([codes[token.id] for token in model.tokenize(letters)])

    # Words differ more often in capitals and punctuation than in their letters.
    cores = WordMemory(core_ids, CORES_REMEMBERED)

    def ids(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        parts = plain_parts(text)
        if parts is None:
            return whole(text)
        core, tail = parts
        return cores[core.encode()] + tails[tail.encode()] if tail else cores[core.encode()]

    return WordMemory(ids, WORDS_REMEMBERED)


def text_ids(memory: WordMemory, text: bytes) -> bytes:
    """The ids of a whole UTF-8 text."""
    return b"".join(memory.of(text.split()))
