"""How well each word fits between its neighbours, by a network that sees both sides.

Masked pseudo-likelihood: a small network predicts every word of a text from the
words before and after it, and the logarithms of these probabilities, added up,
score the document.  The probabilities come from a softmax of two levels.  The
network gives the first: frequent words are tokens of their own and the others
share tokens by their ending, so its tables stay small.  The second is a word's
share among the words of its token, from the counts of the whole corpus.

All documents train it: the corpus is counted into distinct windows of three
tokens, and every round each task improves a copy of the network on the next
part of its windows before the copies are averaged.  After the last round every
window has been used with its whole count, so training grows with the corpus.

Each text is read twice: to count its words, then to write down their tokens,
from which windows are counted and documents scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardscope.llm.words import binary_values, map_batches
from hazardscope.session import job_folder

#: Token 0 stands before and after a text, then come frequent words, then the endings of the others.
FREQUENT, ENDINGS = 255, 256
TOKENS = 1 + FREQUENT + ENDINGS
HIDDEN = 24
#: A share of few windows goes over them again until a round has LEAST_STEPS.
ROUNDS, LEAST_STEPS, BATCH, RATE = 5, 40, 1024, 0.03
#: The windows are dealt into this many shares, and into more where a share could have over SHARE_WINDOWS of them.
LEAST_SHARES, SHARE_WINDOWS = 16, 2_000_000
#: Words that make up at least this part of a corpus have a share of their own, so there are at most a million of them.
#: The rarer ones of a token share theirs evenly.
LEAST_PART = 1e-6
DISTINCT_COUNTED, WINDOWS_COUNTED, WORDS_PLACED, POSITIONS_AT_ONCE = 200_000, 1 << 20, 1 << 17, 1 << 15
PUNCTUATION = b""".,;:!?"'()[]{}"""


def ending(core: bytes) -> int:
    """The token of a lower-case word that isn't frequent: its last three letters, and whether it has other signs."""
    return 1 + FREQUENT + xxhash.xxh32_intdigest(core[-3:] if core.isalnum() or not core.isascii() else b"\0" + core[-2:]) % ENDINGS


class Vocabulary:
    """The frequent words of a corpus, and the logarithm of every other word's share within its token."""

    def __init__(self, frequent: tuple[bytes, ...], hashes: np.ndarray, shares: np.ndarray, rare: np.ndarray):
        """``hashes`` of the words with ``shares`` of their own, ascending, and the share of any ``rare`` word per token."""
        self.frequent, self.hashes, self.shares, self.rare = frequent, hashes, shares, rare
        self.ids = {word: i for i, word in enumerate(frequent, 1)}

    def place(self, word: bytes) -> tuple[int, float]:
        """A word's token and the logarithm of its share within it."""
        tokens, shares = self.places([word])
        return int(tokens[0]), float(shares[0])

    def places(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many words and the logarithms of their shares; equal words are looked up once."""
        number = {word: i for i, word in enumerate(set(words))}
        cores = [word.lower().strip(PUNCTUATION) for word in number]
        frequent = np.fromiter((self.ids.get(core, 0) for core in cores), np.int16, len(cores))
        tokens = np.fromiter((i or ending(core) for i, core in zip(frequent.tolist(), cores)), np.int16, len(cores))
        shares = self.rare[tokens].astype(np.float64)
        if len(self.hashes):
            codes = np.fromiter(map(xxhash.xxh64_intdigest, cores), np.uint64, len(cores))
            at = np.minimum(self.hashes.searchsorted(codes), len(self.hashes) - 1)
            shares = np.where(self.hashes[at] == codes, self.shares[at], shares)
        shares[frequent > 0] = 0
        which = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
        return tokens[which], shares[which]


def count_words(docs: DataFrame, folder: str) -> DataFrame:
    """(word, n, token) of every distinct word in lower case without punctuation; ``token`` is that of its ending."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            cores: dict[bytes, int] = {}
            for word, n in found.items():
                core = word.strip(PUNCTUATION)
                cores[core] = cores.get(core, 0) + n
            return pa.RecordBatch.from_arrays(
                [pa.array(cores.keys(), pa.binary()), pa.array(cores.values(), pa.int64()),
                 pa.array(map(ending, cores), pa.int32())], names=["word", "n", "token"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in binary_values(batch.column(0)):
                found.update(text.lower().split())
                if len(found) > DISTINCT_COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    counts = map_batches(docs.select(F.col("text").cast("binary")), count, "word binary, n long, token int")
    counts.groupBy("word", "token").agg(F.sum("n").alias("n")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """The FREQUENT most frequent words, and the shares of all others from their counts.

    A rare word's share is that of all rare words of its token, spread evenly
    over them and one more, which stands for words that the corpus lacks.
    """
    top = counts.where("length(word) > 0").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = tuple(bytes(r.word) for r in top)
    least = (counts.agg(F.sum("n")).first()[0] or 0) * LEAST_PART
    own = (F.col("n") >= least) & (F.col("n") > 1)
    others = counts.where(~F.col("word").isin(*(bytearray(w) for w in frequent))) if frequent else counts
    rare = F.when(~own, F.col("n"))
    sums = np.zeros((3, TOKENS))
    for r in others.groupBy("token").agg(F.sum("n").alias("n"), F.sum(rare).alias("rare"), F.count(rare).alias("kinds")).collect():
        sums[:, r.token] = r.n, r.rare or 0, r.kinds
    every, rare, kinds = sums
    known = others.where(own).select("word", "n", "token").toArrow()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, binary_values(known["word"])), np.uint64, len(known))
    order = np.argsort(hashes)
    shares = np.log(known["n"].to_numpy() / (every[known["token"].to_numpy()] + 1))
    return Vocabulary(frequent, hashes[order], shares[order].astype(np.float32),
                      np.log((rare + 1) / (every + 1) / (kinds + 1)).astype(np.float32))


class WindowNetwork:
    """P(token | left, right) = softmax(tanh(left table + right table) @ output + bias)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, output: np.ndarray, bias: np.ndarray):
        self.parts = [left, right, output, bias]

    @classmethod
    def start(cls, seed: int = 5) -> WindowNetwork:
        random = np.random.default_rng(seed)
        sizes = [(0.3, (TOKENS, HIDDEN)), (0.3, (TOKENS, HIDDEN)), (0.1, (HIDDEN, TOKENS)), (0, TOKENS)]
        return cls(*(random.normal(0, spread, shape).astype(np.float32) for spread, shape in sizes))

    def probabilities(self, left: np.ndarray, right: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and probabilities of all tokens for pairs of neighbours; these are put into ``room``."""
        a, b, output, bias = self.parts
        hidden = np.tanh(a[left] + b[right])
        likely = np.matmul(hidden, output, out=room[:len(left)])
        likely += bias
        likely -= likely.max(axis=1, keepdims=True)
        np.exp(likely, out=likely)
        likely /= likely.sum(axis=1, keepdims=True)
        return hidden, likely

    def improve(self, windows: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """A step of Adam for every BATCH windows (left, middle, right), each counting by its weight."""
        slow, fast = ([np.zeros_like(p) for p in self.parts] for _ in range(2))
        usual, room = weights.mean(), np.empty((BATCH, TOKENS), np.float32)
        for step, start in enumerate(range(0, len(windows), BATCH), 1):
            left, middle, right = windows[start:start + BATCH].T
            hidden, error = self.probabilities(left, right, room)
            error[np.arange(len(middle)), middle] -= 1
            error *= (weights[start:start + BATCH] / (usual * BATCH))[:, None]
            inner = (error @ self.parts[2].T) * (1 - hidden ** 2)
            gradients = [np.zeros_like(self.parts[0]), np.zeros_like(self.parts[1]), hidden.T @ error, error.sum(axis=0)]
            np.add.at(gradients[0], left, inner)
            np.add.at(gradients[1], right, inner)
            for part, g, s, f in zip(self.parts, gradients, slow, fast):
                s += 0.1 * (g - s)
                f += 0.01 * (g * g - f)
                part -= rate * (s / (1 - 0.9 ** step)) / (np.sqrt(f / (1 - 0.99 ** step)) + 1e-8)


def round_part(counts: np.ndarray, number: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, weights) of the windows that round ``number`` uses, in random order.

    Over all rounds the weights of each row add up to its count, or to the same
    multiple of it for all rows if there are few.  Frequent windows come several
    times with a part of their count, so that no single one decides a step.
    """
    copies = np.ceil(counts / counts.mean()).astype(np.int64)
    order = np.random.default_rng(seed).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), copies))
    again = -(-LEAST_STEPS * BATCH * ROUNDS // len(order))
    rows = order[number::ROUNDS] if again == 1 else np.tile(order, -(-again // ROUNDS))
    return rows, (counts / copies).astype(np.float32)[rows]


def word_lists(texts: Iterable[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in lists of texts that have WORDS_PLACED words together."""
    held, size = [], 0
    for text in texts:
        held.append(text.split())
        size += len(held[-1])
        if size >= WORDS_PLACED:
            yield held
            held, size = [], 0
    if held:
        yield held


def place_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, share, tokens) of every row: the sum of its words' logarithmic shares, and their tokens as 16-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, found = [], []
            for texts in word_lists(binary_values(batch.column(1))):
                tokens, shares = shared.value.places(list(chain.from_iterable(texts)))
                start = 0
                for end in accumulate(map(len, texts)):
                    sums.append(float(shares[start:end].sum()))
                    found.append(tokens[start:end].astype("<i2").tobytes())
                    start = end
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.float64()), pa.array(found, pa.binary())],
                                             names=["doc_id", "share", "tokens"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), place,
                       "doc_id long, share double, tokens binary")


def with_ends(tokens: bytes) -> np.ndarray:
    """The tokens of a text with a boundary at each end."""
    return np.pad(np.frombuffer(tokens, "<i2").astype(np.int64), 1)


def share_count(n_words: int) -> int:
    """Shares for the windows of a corpus; every word is the middle of one, and TOKENS ** 3 can differ."""
    return max(LEAST_SHARES, -(-min(n_words, TOKENS ** 3) // SHARE_WINDOWS))


def count_windows(placed: DataFrame, folder: str, shares: int) -> DataFrame:
    """How often each window of three tokens stands in all documents, packed into one row for each share."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["window", "n"])

        for batch in batches:
            for tokens in binary_values(batch.column(0)):
                t = with_ends(tokens)
                held.append((t[:-2] * TOKENS + t[1:-1]) * TOKENS + t[2:])
                size += len(held[-1])
                if size > WINDOWS_COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    def pack(share: pa.Table) -> pa.Table:
        share = share.sort_by("window")
        return pa.table({"share": share["share"][:1],
                         "windows": pa.array([share["window"].to_numpy().astype("<i4").tobytes()], pa.binary()),
                         "counts": pa.array([share["n"].to_numpy().astype("<f4").tobytes()], pa.binary())})

    counts = (map_batches(placed.select("tokens"), count, "window long, n long")
              .groupBy("window").agg(F.sum("n").alias("n"))
              .withColumn("share", F.pmod(F.xxhash64("window"), F.lit(shares)).cast("int")))
    counts.groupBy("share").applyInArrow(pack, "share int, windows binary, counts binary").write.parquet(folder)
    return placed.sparkSession.read.parquet(folder)


def train(windows: DataFrame, shares: int) -> WindowNetwork:
    """Rounds of training on all windows: one copy of the network per share, then their average."""
    network = WindowNetwork.start()
    for number in range(ROUNDS):
        parts, rate = network.parts, RATE * (1 - number / ROUNDS)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    copy = WindowNetwork(*(p.copy() for p in parts))
                    rows, weights = round_part(np.frombuffer(row["counts"], "<f4"), number, row["share"])
                    code = np.frombuffer(row["windows"], "<i4")[rows]
                    copy.improve(np.stack([code // TOKENS ** 2, code // TOKENS % TOKENS, code % TOKENS], axis=1), weights, rate)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["share"]]), *(pa.array([p.tobytes()], pa.binary()) for p in copy.parts)],
                        names=["share", *"abcd"])

        spread = windows.repartition(shares, "share")
        rows = spread.mapInArrow(improve, "share long, a binary, b binary, c binary, d binary").collect()
        if not rows:
            break
        rows.sort(key=lambda r: r.share)
        network = WindowNetwork(*(np.mean([np.frombuffer(r[i + 1], np.float32) for r in rows], axis=0).reshape(p.shape)
                                  for i, p in enumerate(parts)))
    return network


def _fit(docs: DataFrame) -> tuple[Vocabulary, WindowNetwork, DataFrame]:
    folder = job_folder(docs.sparkSession, "word-windows")
    counts = count_words(docs, f"{folder}/words")
    vocabulary, shares = learn_vocabulary(counts), share_count(counts.agg(F.sum("n")).first()[0] or 0)
    place_words(docs, vocabulary).write.parquet(f"{folder}/places")
    placed = docs.sparkSession.read.parquet(f"{folder}/places")
    return vocabulary, train(count_windows(placed, f"{folder}/windows", shares), shares), placed


def fit(docs: DataFrame) -> tuple[Vocabulary, WindowNetwork]:
    """The vocabulary and the network of a corpus."""
    return _fit(docs)[:2]


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) for every row's whole text.

    ``log_likelihood`` adds the natural logarithms of each word's probability
    given its neighbours; ``per_word`` is their mean, null for a text without words.
    """
    return score_placed(place_words(docs, vocabulary), network)


def fit_and_score(docs: DataFrame) -> DataFrame:
    """``score_documents`` by the vocabulary and the network of the same documents, whose words are placed once."""
    _, network, placed = _fit(docs)
    return score_placed(placed, network)


def score_placed(placed: DataFrame, network: WindowNetwork) -> DataFrame:
    """The scores of documents from the result of ``place_words``."""
    a, b, output, bias = (p.astype(np.float32) for p in network.parts)
    # Normalizers of all pairs of neighbours: TOKENS ** 2 numbers.
    totals = np.empty((TOKENS, TOKENS), np.float32)
    for left in range(TOKENS):
        logit = np.tanh(a[left] + b) @ output + bias
        top = logit.max(axis=1)
        totals[left] = top + np.log(np.exp(logit - top[:, None]).sum(axis=1))
    shared = placed.sparkSession.sparkContext.broadcast((a, b, output.T.copy(), bias, totals))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, output, bias, totals = shared.value
        for batch in batches:
            sizes, sums = [], []
            for total, tokens in zip(batch.column(1).to_pylist(), binary_values(batch.column(2))):
                t = with_ends(tokens)
                for i in range(0, len(t) - 2, POSITIONS_AT_ONCE):
                    part = t[i:i + POSITIONS_AT_ONCE + 2]
                    left, middle, right = part[:-2], part[1:-1], part[2:]
                    logit = np.einsum("nh,nh->n", np.tanh(a[left] + b[right]), output[middle]) + bias[middle]
                    total += float((logit - totals[left, right]).sum(dtype=np.float64))
                sizes.append(len(t) - 2)
                sums.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()),
                 pa.array([s / n if n else None for s, n in zip(sums, sizes)], pa.float64())],
                names=["doc_id", "n_words", "log_likelihood", "per_word"])

    return map_batches(placed.select("doc_id", "share", "tokens"), score,
                       "doc_id long, n_words long, log_likelihood double, per_word double")
