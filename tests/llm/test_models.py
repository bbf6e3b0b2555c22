"""Trained scorers: held-out accuracy and checks on made-up texts."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from hazardscope.llm import attention_quality, jobs, pseudo_likelihood


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    scored = jobs.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert len(scored) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) >= 0.93
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    texts = [b"some plain words here. " * 40, b"X ### Y ### " * 60, b""]
    parts = [attention_quality.passages(t) for t in texts]
    model = attention_quality.train(parts, np.array([1.0, 0.0, 1.0]))
    x, starts, y = np.concatenate(parts), np.cumsum([0, *(len(p) for p in parts[:-1])]), np.array([1.0, 0.0, 0.0])

    def loss():
        s = model.forward(x, starts)["score"]
        return -np.mean(y * np.log(s) + (1 - y) * np.log(1 - s))

    for name, g in model.gradients(x, starts, y).items():
        w = model.weights[name]
        at = tuple(rng.integers(n) for n in w.shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        assert np.isclose((up - loss()) / 2e-5, g[at], atol=1e-5), name
        w[at] += 1e-5


def test_words_in_their_usual_order_are_likelier(spark):
    rng = random.Random(4)
    nouns, verbs = ["dog", "cat", "bird", "fish"], ["sees", "hears", "likes"]
    sentence = lambda: ["the", rng.choice(nouns), rng.choice(verbs), "a", rng.choice(nouns)]
    texts = [sum((sentence() for _ in range(20)), []) for _ in range(200)]
    mixed = [rng.sample(t, len(t)) for t in texts[:50]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    fitted = pseudo_likelihood.fit(docs)
    score = lambda df: [r["per_word"] for r in pseudo_likelihood.score_documents(df, *fitted).collect()]
    shuffled = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(mixed)], "doc_id long, text string")
    assert min(score(docs.where("doc_id < 200"))) > max(score(shuffled)) + 0.5
    assert score(docs.where(F.col("doc_id") >= 900)) == [None, None]
    assert pseudo_likelihood.score_documents(docs.where("false"), *pseudo_likelihood.fit(docs.where("false"))).count() == 0


def test_training_uses_every_window_by_its_count():
    rng = np.random.default_rng(6)
    for size in (7, 300_000):
        counts = np.ceil(rng.pareto(1, size)).astype(np.float32)
        used = np.zeros(size)
        for number in range(pseudo_likelihood.ROUNDS):
            rows, weights = pseudo_likelihood.round_part(counts, number, 3)
            assert len(rows) >= pseudo_likelihood.LEAST_STEPS * pseudo_likelihood.BATCH
            np.add.at(used, rows, weights)
        assert np.allclose(used / counts, used[0] / counts[0], rtol=1e-4)


def test_every_word_of_a_token_has_its_share(spark, tmp_path):
    # Made-up words with few endings, so that many share a token.
    rng = random.Random(8)
    words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{i}{e}" for i in range(400) for e in ("ing", "ers")]
    found = [w for i, w in enumerate(words) for _ in range(1 + 2000 // (i + 1))]
    rng.shuffle(found)
    docs = spark.createDataFrame([(i, " ".join(found[i::50])) for i in range(50)], "doc_id long, text string")
    vocabulary = pseudo_likelihood.learn_vocabulary(pseudo_likelihood.count_words(docs, str(tmp_path / "words")))
    assert len(vocabulary.frequent) == pseudo_likelihood.FREQUENT
    sums = {}
    for word in {*words} - {w.decode() for w in vocabulary.frequent}:
        token, share = vocabulary.place(word.encode())
        assert share < 0
        sums[token] = sums.get(token, 0) + np.exp(share)
    # What is missing from 1 is left for words that the corpus lacks.
    assert all(0.9 < total < 1 for total in sums.values())
    usual, unknown = (vocabulary.place(w)[1] for w in (words[300].encode(), b"qqqing"))
    assert usual > unknown


def test_all_passages_of_a_long_document_train(spark):
    # Made-up documents whose only sign of quality is one passage in a long text.
    plain, sign = "some plain words here. " * 18, "### $$$ ### %%% " * 26
    rows = [(i, plain * (i % 60) + (sign if i % 2 else plain) + plain * (59 - i % 60)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    scored = attention_quality.score_quality(docs, attention_quality.learn_quality(docs, labels)).where("held_out").collect()
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in scored]) > 0.95


def test_a_corpus_scored_by_itself_equals_fitting_and_scoring(spark):
    rng = random.Random(9)
    # Made-up texts of few words.
    texts = [" ".join(rng.choices(["Storm", "storm,", "flood", "(rain)", "wind."], k=30)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "storm"), (30, None)], "doc_id long, text string")
    rows = lambda df: sorted(df.collect(), key=str)
    once = rows(pseudo_likelihood.fit_and_score(docs))
    assert once == rows(pseudo_likelihood.score_documents(docs, *pseudo_likelihood.fit(docs))) and len(once) == 22


def test_larger_corpora_train_on_more_shares_of_bounded_size(spark, tmp_path):
    assert pseudo_likelihood.share_count(0) == pseudo_likelihood.share_count(10_000_000) == 16
    for n_words in (10 ** 8, 10 ** 12):
        most = min(n_words, pseudo_likelihood.TOKENS ** 3)
        assert most / pseudo_likelihood.share_count(n_words) <= pseudo_likelihood.SHARE_WINDOWS
    tokens = np.random.default_rng(4).integers(1, 9, 5000).astype("<i2")
    placed = spark.createDataFrame([(bytearray(tokens.tobytes()),)], "tokens binary")
    rows = pseudo_likelihood.count_windows(placed, str(tmp_path / "windows"), 40).collect()
    assert 16 < len(rows) <= 40 and sum(np.frombuffer(r.counts, "<f4").sum() for r in rows) == 5000


def test_words_looked_up_together_have_their_own_places():
    hashes = np.sort(np.array([xxhash.xxh64_intdigest(w) for w in (b"flooding", b"raining")], np.uint64))
    rare = -np.arange(pseudo_likelihood.TOKENS, dtype=np.float32)
    words = [b"Storm", b"flooding,", b"storm.", b"Raining", b"hailing", b"flooding,", b"--"]
    for own in (hashes, hashes[:0]):
        vocabulary = pseudo_likelihood.Vocabulary((b"storm",), own, np.float32([-1, -2])[:len(own)], rare)
        tokens, shares = vocabulary.places(words)
        assert [*zip(tokens.tolist(), shares.tolist())] == [vocabulary.place(w) for w in words]
        assert vocabulary.place(b"STORM!") == (1, 0.0) and (vocabulary.place(b"flooding")[1] in (-1, -2)) == bool(len(own))
