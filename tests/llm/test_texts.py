"""Text operators on small rows against plain Python versions.  All texts are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hazardscope.llm import (
    bpe_stream,
    fertility,
    line_dedup,
    near_duplicates,
    page_text,
    source_mix,
    token_files,
    vector_search,
)
from hazardscope.llm.subwords import tokenizer_file, word_ids
from hazardscope.llm.words import BATCH_BYTES, WORD_HASHES, WordMemory, map_batches, word_hashes
from hazardscope.session import job_folder

ODD = [None, "", " \n\t ", "it's I'LL '' don't", "Σίσυφος ΣΑΣ İstanbul ẞ", "a\x1cb c\x85d e", "x<|endoftext|>y",
       "café ½ ² 12ab _a_ 中文 😀!", "ab" * 3000 + "c", "*" * 2000, "same words", "same words"]
DOCS = "doc_id long, text string, lang string, source string, n_words long"


def frame(spark, texts, source="s"):
    rows = [(i, t, "en", source, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)


def ids_of(text):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return tokenizer, tokenizer.encode(text or "", add_special_tokens=False).ids


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_token_files_hold_every_document_in_order(spark):
    docs = frame(spark, ODD).repartition(3)
    folder = job_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, tokenizer_file())
    got = {r["doc_id"]: r for r in token_files.read_token_index(spark, folder).collect()}
    start = 0
    for doc_id, text in [(None, None), *enumerate(ODD)]:
        ids = np.array([*ids_of(text)[1], token_files.END_ID], "<u4")
        r = got[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, folder, 3).tolist() == [*ids_of(ODD[3])[1], 1]
    assert token_files.read_document(spark, folder, 99) is None


def test_streamed_encoding_equals_the_library(spark):
    rng = random.Random(3)
    texts = [*ODD, *("".join(rng.choice("etaoinsh") for _ in range(3000)) for _ in range(4))]
    rows = bpe_stream.encode_and_decode(frame(spark, texts), tokenizer_file()).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        tokenizer, ids = ids_of(None if r["doc_id"] is None else texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_long_texts_are_encoded_in_pieces():
    rng = random.Random(4)
    text = " ".join(rng.choice(["water", "x1", "Don't", "é\u0301", "a" * 900]) for _ in range(60_000))
    coder = bpe_stream.text_encoder(tokenizer_file())
    pieces = list(coder.encode_pieces(text.encode()))
    tokenizer, ids = ids_of(text)
    assert len(pieces) > 10 and np.concatenate(pieces).tolist() == ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe_stream.text_digests(coder, text.encode()) == (
        len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
        hashlib.sha256(decoded.encode()).hexdigest(), len(decoded))


def test_byte_level_decoding_waits_for_whole_characters():
    names = dict(enumerate(bpe_stream.BYTE_LETTERS.values()))
    decoder = bpe_stream.TextDecoder(names, byte_level=True)
    assert "".join(decoder.decode(list("é😀\n".encode()) + [0xFF])) == "é😀\n�"


def test_quality_figures_and_verdicts(spark):
    rng = random.Random(5)
    normal = [" ".join(rng.choice("the of and to in is that for with water river people house large".split())
                       + rng.choice(["", "s", "ing"]) for _ in range(300)) for _ in range(60)]
    junk = " ".join(f"{w}***" for w in normal[0].split())
    repeated = "one two three four five " * 30
    rows = fertility.quality_rules(frame(spark, [*normal, junk, repeated, "a | b\n\na | b\n # \n #"]),
                                   tokenizer_file(fertility.PIECE_TOKENIZER)).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert sum(kept[i] for i in range(60)) >= 58 and not kept[60] and not kept[61] and not kept[None]
    short = next(r for r in rows if r["doc_id"] == 62)
    f = short["figures"]
    assert (f["n_words"], f["word_chars"], f["n_symbols"], f["n_dup_lines"], f["n_repeat_words"]) == (8, 8, 4, 1, 6)
    assert short["base_failed"]


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    rng = random.Random(7)
    base = [words(rng, n) for n in (1, 2, 4, 5, 6, 9, 10, 14, 30, 60) for _ in range(3)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(4):
            line = rng.choice(base).split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(line) or 1)
                line[at:at + rng.choice([0, 1])] = rng.choice([[], ["new"], [f"x{rng.randrange(5)}"]])
            lines.append(" ".join(line))
        texts.append("\n".join([*lines, "", "tiny"]))
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(frame(spark, [*texts, ""])).collect()}
    seen = []
    for i, text in enumerate(texts):
        rest = []
        for line in text.split("\n"):
            w = line.split()
            if w and any(w == s or max(len(w), len(s)) >= 5 and line_dedup.within_one_edit(w, s) for s in seen):
                seen.append(w)
                continue
            seen += [w] if w else []
            rest.append(line)
        assert got[i] == "\n".join(rest), i
    assert got[len(texts)] == "" and got[None] is None


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", "two words", "two  WORDS", "one"]
    for size in (1, 2, 5, 40):
        original = words(rng, 150, 10_000).split()
        texts.append(" ".join(original))
        for _ in range(size - 1):
            copy = list(original)
            for _ in range(rng.choice([0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    texts = [texts[i] for i in order]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_pairs_are_found_in_a_crowd_that_shares_a_long_text(spark):
    rng = random.Random(29)
    common = words(rng, 400, 10_000).split()
    texts = []
    for i in range(900):
        own = words(rng, 104, 100_000).split()
        texts.append(" ".join(common + own))
        if i < 150:
            # 64 of the 104 words stay: with the common text about 86 % of both sets.
            texts.append(" ".join(common + own[:68] + words(rng, 36, 100_000).split()))
    order = list(range(len(texts)))
    rng.shuffle(order)
    place = {old: new for new, old in enumerate(order)}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    linked = [(2 * i, 2 * i + 1) for i in range(150)]
    assert all(100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) for a, b in linked)
    assert 100 * len(sets[0] & sets[2]) < 85 * len(sets[0] | sets[2])
    rows = near_duplicates.near_duplicate_groups(frame(spark, [texts[i] for i in order])).where("doc_id is not null").collect()
    expected = {place[i]: place[i] for i in range(len(texts))} | {
        place[i]: min(place[a], place[b]) for a, b in linked for i in (a, b)}
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_pipeline_keeps_one_of_documents_four_fifths_alike(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(30):
        original = words(rng, 154, 10_000).split()
        # Each change takes 5 of 150 shingles: 135 of 165 stay common after three, 130 of 170 after four.
        for changes in (0, 3, 4):
            copy = list(original)
            for i in range(changes):
                copy[10 + 30 * i + changes] = "changed"
            texts.append(" ".join(copy))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, texts), "").where("doc_id is not null")
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(90) if i % 3 != 1]


def test_mix_meets_targets_and_repeats_nothing_too_often(spark):
    rng = random.Random(13)
    rows = [(i, words(rng, int(rng.expovariate(1 / 60)) + 1), "en", rng.choice(["a", "a", "a", "b", "c", "é", None]), 0)
            for i in range(900)]
    rows += [(900, None, "en", "empty", 0), (None, "x y", None, None, None), (5, rows[5][1], "en", rows[5][3], 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = source_mix.mix_sources(docs).select("doc_id", "source", "mix.*").cache()
    size = {}
    for r in rows:
        size[r[3]] = size.get(r[3], 0) + len((r[1] or "").split())
    names = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    weight, left, target = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(size.values()), {}
    while full := [s for s in names if s not in target
                   and left * weight[s] / sum(weight[x] for x in names if x not in target) >= 2 * size[s]]:
        for s in full:
            target[s] = 2 * size[s]
        left = 1.5 * sum(size.values()) - sum(target.values())
    open_weight = sum(weight[s] for s in names if s not in target)
    target |= {s: left * weight[s] / open_weight for s in names if s not in target}
    assert got.count() == len(rows)
    for r in got.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.max("copies").alias("c")).collect():
        assert r["t"] == pytest.approx(target[r["source"]]) and r["c"] <= 2
        assert abs(r["n"] - r["t"]) <= 0.02 * r["t"] + 2
    key = lambda df: sorted(map(repr, df.collect()))
    assert key(got) == key(source_mix.mix_sources(docs.repartition(7)).select("doc_id", "source", "mix.*"))
    assert source_mix.mix_sources(docs.where("false")).count() == 0


def test_largest_products_equal_brute_force(spark):
    rng = np.random.default_rng(17)
    x = np.floor(rng.normal(size=(700, 20)) * 50)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 20), (None, x[0].tolist()), (1150, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "id long, v array<double>")
    got = vector_search.largest_products(vectors.where("id % 50 = 0"), vectors).collect()
    products = x @ x.T
    expected = {(q, k, int(i), int(products[q, i])) for q in range(0, 700, 50) for k, i in enumerate(
        [i for i in np.lexsort((np.arange(700), -products[q])) if i != q][:5], 1)}
    assert {tuple(r) for r in got} == expected
    # A repeated query is one query.
    again = vectors.where("id % 50 = 0")
    assert sorted(map(tuple, vector_search.largest_products(again.union(again), vectors).collect())) == sorted(expected)


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>{}
<div id=comments><p>{}</p></div><form>Search</form><footer>&copy; us</footer></body>"""


def test_main_text_of_pages(spark):
    long = "A long sentence about rivers and floods, with commas. " * 5
    body = f"<h1>Rivers &amp; <i>floods</i></h1><p>{long}<br>More\n text<p>Short.<p>{long}"
    text = "\n".join(["Rivers & floods", f"{long}More text", "Short.", long.strip()])
    pages = [PAGE.format(f"<article>{body}</article>", long), PAGE.format(f"<div class=post>{body}</div>", long),
             None, "", "<p>open", "<div><div></p>"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit("u"))
    rows = {r["page_id"]: r for r in page_text.extract_pages(df).collect()}
    assert [rows[i]["text"] for i in range(6)] == [text, text, "", "", "open", ""]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


def test_main_text_keeps_all_sections_of_the_article():
    long = "A long sentence about rivers and floods, with commas. " * 5
    body = (f"<h1>Rivers</h1><div><p>In short.</p></div><div><p>{long}</p><p>{long}</p></div>"
            "<div class=share><p>Share this</p></div><section><h2>Sources</h2><p>A map.</p></section>")
    text = "\n".join(["Rivers", "In short.", long.strip(), long.strip(), "Sources", "A map."])
    teaser = "<article><h2><a href=/x>Another page</a></h2></article>"
    for page in (f"<article>{body}</article>", f"<main><article>{body}</article>{teaser * 4}</main>", f"<main>{body}</main>"):
        assert page_text.main_text(PAGE.format(page, long)) == text


def test_main_text_leaves_out_adverts_and_comments_within_the_article():
    long = "A long sentence about rivers and floods, with commas. " * 5
    adverts = ["<figure class=advert><img src=x><figcaption>Buy boats</figcaption></figure>",
               "<ul><li class=ad><p>Buy boats<p>now<li>A list item.</ul>", "<p class='ad'>Buy boats<p>Rain.</p>",
               "<article class=comment><p>First!</p></article>", "<div class=sponsored><div><p>Buy boats</p></div></div>"]
    kept = ["", "A list item.", "Rain.", "", ""]
    for advert, rest in zip(adverts, kept):
        body = f"<h1>Rivers</h1><p>{long}</p>{advert}<p>{long}<span class=ad><span>Buy</span> boats</span>The end.</p>"
        text = "\n".join(filter(None, ["Rivers", long.strip(), rest, f"{long}The end."]))
        assert page_text.main_text(PAGE.format(f"<article>{body}</article>", long)) == text, advert
    apart = f"<article><p>{long}</p></article><div><article class='comment odd'><p>{long}{long}</p></article></div>"
    assert page_text.main_text(PAGE.format(apart, long)) == long.strip()


def test_pipeline_stages_carry_columns_whose_names_clash(spark):
    rng = random.Random(41)
    names = ("kept", "figures", "usual", "dedup", "mix", "base_failed", "row", "mark", "others")
    texts = [None, "", *(" ".join(rng.choice("the of river water house people large small".split()) + rng.choice(["", "s", "ly"])
                                  for _ in range(120)) for _ in range(6))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select(*docs.columns, *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        rows = result.collect()
        assert result.columns == docs.columns and rows
        assert all(r[n] == f"{n} {r['doc_id']}" for r in rows for n in names)
    encoded = corpus_pipeline.encode(spark, docs, "").collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded} == {
        i: ids_of(t)[1] for i, t in enumerate(texts)}


def test_near_copies_in_a_large_group_are_compared_beyond_its_smallest_set(spark):
    from hazardscope.llm import near_duplicates as N

    # Made-up sets: all hold shingle 7; 100 and 101 are near copies, the others resemble nothing.
    rng = np.random.default_rng(5)
    sets = {key: np.unique(rng.integers(0, 1 << 62, 200, dtype=np.uint64)) for key in range(1, 60)}
    sets[100] = np.unique(rng.integers(0, 1 << 62, 200, dtype=np.uint64))
    sets[101] = sets[100][:195]
    classes = spark.createDataFrame([(k, bytearray(N.minhashes(v).tobytes())) for k, v in sets.items()], "key long, values binary")
    rare = spark.createDataFrame([(k, len(v), 7, len(sets), k) for k, v in sets.items()],
                                 "key long, size long, shingle long, n long, cluster long")
    groups = spark.createDataFrame([(k, 1) for k in range(1, 30)], "id long, cluster_id long")
    assert [tuple(r) for r in N._parted_pairs(rare, classes, groups, 85).collect()] == [(100, 101)]


def test_pairs_to_compare_in_a_crowd_of_copies_grow_with_the_copies(spark):
    from hazardscope.llm import near_duplicates as N

    # Made-up sets: copies of one text that each change some of its 400 shingles; the last two copies change the same ones.
    rng = np.random.default_rng(23)
    original = rng.integers(0, 1 << 62, 400, dtype=np.uint64)

    def copy(changed):
        made = original.copy()
        made[rng.choice(400, changed, replace=False)] = rng.integers(0, 1 << 62, changed, dtype=np.uint64)
        return made

    sets = {1: original} | {k: copy(20) for k in range(2, 200)} | {k: copy(45) for k in range(200, 400)}
    sets[400] = copy(45)
    sets[401] = sets[400].copy()
    sets[401][:10] = rng.integers(0, 1 << 62, 10, dtype=np.uint64)
    classes = spark.createDataFrame([(k, bytearray(np.sort(v).tobytes())) for k, v in sets.items()], "key long, values binary")
    rare = spark.createDataFrame([(k, 400, s, len(sets), k) for k in sets for s in (7, 8)],
                                 "key long, size long, shingle long, n long, cluster long")
    groups = spark.createDataFrame([(k, 1) for k in range(1, 200)], "id long, cluster_id long")
    pairs = {tuple(r) for r in N._parted_pairs(rare, classes, groups, 85).collect()}
    assert (400, 401) in pairs and len(pairs) < len(sets)


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(60).selectExpr("repeat('some words ', 50000) AS text").coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    found = [r["size"] for r in map_batches(docs, sizes, "size long").collect()]
    assert sum(found) > 60 * 550_000 and max(found) < BATCH_BYTES + 1_000_000


def test_words_that_differ_in_capitals_and_punctuation_are_encoded_once():
    memory = word_ids(tokenizer_file())
    plain, *others = memory.of([b"thunderclouds", b"Thunderclouds", b"THUNDERCLOUDS!", b"thunderclouds."])
    assert others[0] == plain and all(ids.startswith(plain) for ids in others)
    assert sum(other.get(b"thunderclouds") is plain for other in WordMemory.everywhere) == 2


def test_workers_forget_the_words_of_earlier_passes(spark):
    def remembered(batches):
        held = len(WORD_HASHES) + len(WORD_HASHES.older)
        for batch in batches:
            word_hashes([b"%d" % i for i in range(1000)])
            yield pa.RecordBatch.from_pydict({"held": [held]})

    docs = spark.range(0, 16, 1, 16)
    for _ in range(2):
        # A task that follows another one of the same pass may find its words.
        assert {r.held for r in map_batches(docs, remembered, "held long").collect()} <= {0, 1000}
        assert map_batches(docs.coalesce(1), remembered, "held long").first().held == 0
