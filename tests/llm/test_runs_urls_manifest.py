"""Periodic runs, address verdicts and manifests against plain Python versions.  All texts are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from hazardscope.llm import manifest, periodic_runs, url_templates

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, way int"


def all_runs(words):
    """Every run by comparing the words at each distance one by one."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[i:end + q]
            shorter = any(run[p:] == run[:-p] for p in range(1, q))
            if len(run) >= max(6, 4 * q) and not shorter:
                found.append((i, len(run), q))
            i = max(end, i + 1)
    return sorted(found)


def random_text(rng):
    letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
    words = [rng.choice(letters) for _ in range(rng.randrange(40))]
    for _ in range(rng.choice([0, 1, 2])):
        unit = [rng.choice(letters) for _ in range(rng.randrange(1, 7))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (unit * 9)[:rng.randrange(3 * len(unit), 8 * len(unit))]
    return " ".join(words)


def test_runs_equal_a_word_by_word_comparison(spark):
    rng = random.Random(19)
    texts = [random_text(rng) for _ in range(1500)]
    odd = [None, "", " \n ", "a a a a a", "a a a a a a", "é\x1c é\x1c é\x1c é\x1c é\x1c é\x1c", "same same", "same same"]
    texts += odd
    docs = spark.createDataFrame([*enumerate(texts), (None, "b b b b b b")], "doc_id long, text string").withColumn(
        "runs", F.lit("another column of that name"))
    rows = periodic_runs.collapse_repeats(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = ("b b b b b b" if row["doc_id"] is None else texts[row["doc_id"]] or "").split(" ")
        words = [w for w in words if w.strip("\n")]
        runs = all_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs.collapse_repeats(docs.where("false")).count() == 0


def test_very_long_runs_and_texts_are_found_whole():
    prose = [b"%d" % (i * i % 99_991) for i in range(300_000)]
    assert periodic_runs.find_runs(prose[:50_000] + [b"x", b"y", b"z"] * 100_000 + prose[:50_000]) == [(50_000, 300_000, 3)]
    assert periodic_runs.find_runs(prose[:60_000] * 4) == [(0, 240_000, 60_000)]


RULES = {"bad.example/": "block", "ok.bad.example/en/": "allow", "shop.example/sale/x": "block", "shop.example/help/p": "allow"}


def test_addresses_follow_the_longest_rule_or_their_template(spark):
    urls = [("HTTP://A.Bad.example/X?y", "a.bad.example", "/X", "bad.example/", "block"),
            ("x://ok.bad.example/en/1#z", "ok.bad.example", "/en/1", "ok.bad.example/en/", "allow"),
            ("http://notbad.example/", "notbad.example", "/", None, "allow"),
            ("http://bad.example", "bad.example", "", None, "allow"),
            ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
            ("http://a/b://c/d", "a", "/b://c/d", None, "allow"),
            ("http://long.example" + "/p" * 5000, "long.example", "/p" * 5000, None, "allow")]
    # Most sale pages are blocked by rule, so their template goes; the help pages and the guides stay.
    for i in range(60):
        urls += [(f"http://shop.example/sale/x{i}", "shop.example", f"/sale/x{i}", "shop.example/sale/x", "block"),
                 (f"http://shop.example/help/q{i}", "shop.example", f"/help/q{i}", None, "allow"),
                 (f"http://shop.example/sale/guide/{i}", "shop.example", f"/sale/guide/{i}", None, "allow")]
    urls += [(f"http://shop.example/sale/new-{i}", "shop.example", f"/sale/new-{i}", None, "block") for i in range(9)]
    urls += [urls[0], urls[0]]
    rows = [(i, url, "html", "clash") for i, (url, *_) in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_templates.judge_urls(pages, RULES).collect()}
    assert got == {i: tuple(expected) for i, (_, *expected) in enumerate(urls)}
    assert url_templates.judge_urls(pages.where("false"), RULES).count() == 0
    assert {r["verdict"] for r in url_templates.judge_urls(pages, {}).collect()} == {"allow"}


def test_branches_merge_only_where_their_labels_agree(spark):
    rows = [("h", ["de", "*"], 100, 100, 0), ("h", ["en", "*"], 100, 0, 0), ("h", ["fr", "*"], 50, 0, 0),
            ("i", ["a", "*"], 100, 9, 1), ("i", ["b", "*"], 100, 10, 0), ("i", ["c", "*"], 100, 0, 40)]
    templates = spark.createDataFrame(rows, "host string, template array<string>, n long, blocked long, allowed long")
    merged = {(r["host"], r["template"][0]): r["branch"] for r in url_templates.merged_branches(templates, 2).collect()}
    assert merged["h", "en"] == merged["h", "fr"] != merged["h", "de"]
    assert merged["i", "a"] == merged["i", "b"] != merged["i", "c"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def partners(levels, i):
    return [level[(i >> k) ^ 1] for k, level in enumerate(levels[:-1]) if (i >> k) ^ 1 < len(level)]


def test_manifest_equals_a_tree_built_in_one_piece(spark):
    rng = random.Random(23)
    ids = [*range(2600), *(rng.randrange(-2 ** 63, 2 ** 63) for _ in range(600)), 2 ** 63 - 1, -2 ** 63]
    rows = [(i, rng.choice(["a", "é", None]), rng.choice(["en"] * 8 + ["de", None]), rng.choice([None, k]),
             rng.choice([None, "", "text é", "x" * 50]), "clash", 1) for k, i in enumerate(ids)]
    rows.append((7, "a", "single", 1, "x", "clash", 1))
    by_lang = {}
    for r in rows:
        digest = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], r[4])))
        by_lang.setdefault(r[2], []).append((r[0], digest))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: tree([digest for _, digest in sorted(by_lang[lang])]) for lang in langs}
    top = tree([trees[lang][-1][0] for lang in langs])
    expected = {(i, digest): (trees[lang][-1][0], top[-1][0], sha(*partners(trees[lang], at), *partners(top, k)))
                for k, lang in enumerate(langs) for at, (i, digest) in enumerate(sorted(by_lang[lang]))}

    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    changed = docs.withColumn("text", F.when(F.pmod("doc_id", F.lit(10)) == 3, "changed").otherwise(F.col("text")))
    stranger = spark.createDataFrame([(12345678, "a", "en", 1, "new", "", 1), (None, "a", "en", 1, "new", "", 1)], DOCS)
    stored = manifest.build_manifest(docs.union(docs.where("doc_id = 5")))
    got = manifest.verify(changed.union(stranger), stored).collect()
    known = [r for r in got if r["leaf"] is not None]
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["proof_sha256"]) for r in known} == expected
    assert len(got) == len(known) + 2 == len(rows) + 2
    assert all(r["verified"] == (r["leaf"] is not None and r["doc_id"] % 10 != 3) for r in got)
    empty = docs.where("false")
    assert manifest.verify(empty, manifest.build_manifest(empty)).count() == 0
