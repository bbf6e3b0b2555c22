"""Random dicts written with repr() decode back to the same values."""

import ast
import math
import random

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hazardscope.functions.pyliteral import decode_literal

ALPHABET = ["a", "Z", "9", " ", "'", '"', "\\", "\n", "\t", "é", "\xa0", "​", "\x00", "\x7f", "ü",
            "{", "}", "[", "]", ":", ",", "None", "True", "nan", "😀", "\\x41", "d'eux"]
SCHEMA = StructType([
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("monty:country_codes", ArrayType(StringType())),
    StructField("severity", StringType()),
])


def random_text(rng):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12)))


def random_dict(rng):
    d = {"title": random_text(rng), "description": rng.choice([None, random_text(rng)]),
         "monty:country_codes": rng.choice([None, [], [random_text(rng) for _ in range(rng.randint(1, 3))]]),
         "severity": rng.choice([None, float("nan"), rng.randint(-5, 5), rng.random() * 10]),
         "active": rng.choice([True, False, None]), "roles": ["source", "event"]}
    if rng.random() < 0.3:
        d["extra"] = {"nested": random_text(rng)}
    if rng.random() < 0.3:
        d["monty:country_codes"] = tuple(random_text(rng) for _ in range(rng.randint(1, 3)))
    if rng.random() < 0.2:
        d["pair"] = (rng.randint(0, 9), (random_text(rng),))
    return d


def test_repr_round_trip(spark):
    rng = random.Random(21)
    # Made-up property dicts for the test, full of quotes, escapes and control characters.
    dicts = [random_dict(rng) for _ in range(400)]
    df = spark.createDataFrame([(i, repr(d)) for i, d in enumerate(dicts)], "i int, text string")
    got = {r["i"]: r["d"] for r in df.select("i", decode_literal("text", SCHEMA).alias("d")).collect()}
    for i, d in enumerate(dicts):
        out = got[i]
        assert out is not None, repr(d)
        assert out["title"] == d["title"], (repr(d), out)
        assert out["description"] == d["description"]
        assert (out["monty:country_codes"] or []) == list(d["monty:country_codes"] or [])
        sev = d["severity"]
        if sev is None:
            assert out["severity"] is None
        elif isinstance(sev, float) and math.isnan(sev):
            assert out["severity"].strip('"') in ("NaN", "nan")
        else:
            assert float(out["severity"]) == float(sev)


def test_cut_text_is_rejected(spark):
    rng = random.Random(8)
    # Made-up property dicts cut short at random points, as a truncated landing would leave them.
    texts = []
    for _ in range(200):
        t = repr(random_dict(rng))
        texts.append(t[: rng.randint(1, len(t) - 1)])
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    decoded = df.select(decode_literal("text", SCHEMA).alias("d")).collect()
    assert all(r["d"] is None for r in decoded)


def test_escapes_that_json_lacks_and_dicts_side_by_side(spark):
    # Texts made up for the test, with escapes of every kind.
    good = [r"{'title': 'a\U000e0001b \101\x41 \\101 \\\U0001F600 q\047s'}", r"{'title': 'x', 'more': {'a': {'b': {}}}}"]
    bad = ["{'title': 'x'} {'title': 'y'}", "{'title': 'x'}, {'title': 'y'}"]
    df = spark.createDataFrame([(t,) for t in good + bad], "text string")
    got = [r["d"] for r in df.select(decode_literal("text", SCHEMA).alias("d")).collect()]
    assert [d and d["title"] for d in got] == [ast.literal_eval(t)["title"] for t in good] + [None, None]
