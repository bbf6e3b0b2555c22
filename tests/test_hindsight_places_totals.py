"""Jobs on versions, places, windows and levels equal brute-force versions in plain Python."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from hazardscope.functions.codes import impact_label
from hazardscope.operators.asof import totals_as_of, version_spans
from hazardscope.operators.events import latest_version
from hazardscope.operators.impacts import impact_measures, map_hazard
from hazardscope.plans import approx_jobs, event_jobs, hindsight_jobs
from hazardscope.plans.impact_jobs import impact_series
from hazardscope.sources.tables import Tables
from tests.test_assessments import PERIODS, estimates, same


def measured(spark, folder):
    """Every impact row with its hazard, as the jobs read them."""
    t = Tables(spark, folder)
    rows = map_hazard(impact_measures(t.impact_items, "fetched_at"), t.hazard_taxonomy)
    return rows.withColumn("label", impact_label("impact_type")).collect()


def latest(rows, until=None):
    found = {}
    for r in rows:
        if (until is None or r.fetched_at < until) and (r.id not in found or found[r.id].fetched_at < r.fetched_at):
            found[r.id] = r
    return found.values()


def summed(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_totals_as_of_many_instants_of_one_key(spark):
    rng = random.Random(31)
    # Most instants and versions belong to one key; many fall on the same time.
    instants = {("hot" if rng.random() < 0.8 else rng.choice("abc"), rng.randrange(300)) for _ in range(400)}
    fetches = {}
    for _ in range(900):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        fetches[f"i{rng.randrange(250)}", rng.randrange(300)] = (key, rng.choice("xy"), rng.choice([None, 1.0, 2.5]))
    rows = [(item, since, *rest) for (item, since), rest in fetches.items()]
    versions = spark.createDataFrame(rows + rows[:50], "item string, since int, k string, kind string, q double")
    versions = version_spans(versions.withColumn("one", F.lit(1)), "item", "since")
    got = totals_as_of(spark.createDataFrame([*instants, (None, 5)], "k string, at int"), versions, "k", "at", "since", ["kind"],
                       {"n": ("sum", "one"), "total": ("sum", "q"), "newest": ("max", "since")})
    expected = []
    for key, at in instants:
        valid = {}
        for item, since, *rest in sorted(rows, key=lambda r: r[1]):
            if since <= at:
                valid[item] = (since, *rest)
        for kind in "xy":
            if found := [v for v in valid.values() if v[1:3] == (key, kind)]:
                expected.append((key, at, kind, len(found), summed(v[3] for v in found), max(v[0] for v in found)))
    same(got, expected)


def test_figures_known_when_an_event_was_reported(spark, odd):
    versions = defaultdict(dict)
    for r in measured(spark, odd):
        versions[r.id][r.fetched_at] = r
    expected = []
    for event_id, at, corr_id in {(r.id, r.fetched_at, r.corr_id) for r in event_jobs.decoded_events(spark, odd).collect()
                                  if not r.decode_error and r.corr_id is not None}:
        known = defaultdict(list)
        for fetches in versions.values():
            past = [t for t in fetches if t <= at]
            if past and (r := fetches[max(past)]).corr_id == corr_id:
                known[r.impact_type].append(r)
        expected += [(event_id, at, kind, len(rows), summed(r.quantity for r in rows), max(r.fetched_at for r in rows))
                     for kind, rows in known.items()]
    same(hindsight_jobs.event_figures_as_known(spark, odd), expected)


def test_changes_between_two_runs(spark, odd):
    rows = measured(spark, odd)
    runs = []
    for until in (dt.datetime(2025, 10, 1), None):
        series = defaultdict(list)
        for r in latest(rows, until):
            if r.date:
                series[r.source, r.country, r.hazard, r.label].append((r.date, r.quantity))
        runs.append({k: (len(v), *(lambda span, e: (span, *(e[p] for p in PERIODS)))(*estimates(v))) for k, v in series.items()})
    old, new = runs
    expected = []
    for key in old.keys() | new.keys():
        a, b = old.get(key, (None,) * 7), new.get(key, (None,) * 7)
        if a != b:
            change = "added" if key not in old else "gone" if key not in new else "changed"
            expected.append((*key, change, *(v for pair in zip(a, b) for v in pair)))
    same(hindsight_jobs.return_period_changes(spark, odd), expected)
    assert hindsight_jobs.return_period_changes(spark, odd, "2100-01-01 00:00:00").count() == 0


def touch(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def apart(a, b):
    return ((a[0] + a[2]) / 2 - (b[0] + b[2]) / 2) ** 2 + ((a[1] + a[3]) / 2 - (b[1] + b[3]) / 2) ** 2


def is_box(b):
    return b is not None and len(b) == 4 and all(x is not None and math.isfinite(x) for x in b) and b[0] <= b[2] and b[1] <= b[3]


def test_overlap_of_sources_from_stored_sketches(spark, odd, tmp_path):
    reported = defaultdict(set)
    for r in measured(spark, odd):
        if r.corr_id is not None:
            reported[r.source].add(r.corr_id)
    got = {(r.source_a, r.source_b): (r.either, r.shared) for r in approx_jobs.source_overlap(spark, odd).collect()}
    assert got.keys() == set(combinations(sorted(reported), 2))
    for (a, b), (either, shared) in got.items():
        exact = len(reported[a] | reported[b])
        assert abs(either - exact) <= 0.03 * exact and abs(shared - len(reported[a] & reported[b])) <= 0.03 * exact
    # Items added in two parts, some of them twice, make the same sketches.
    items, store = Tables(spark, odd).impact_items, str(tmp_path / "sketches")
    approx_jobs.add_source_sketches(spark, items.where("crc32(id) % 3 < 2"), store)
    counted = approx_jobs.add_source_sketches(spark, items.where("crc32(id) % 3 > 0"), store).select(
        "source", F.theta_sketch_estimate("disasters").alias("n"))
    assert all(abs(r.n - len(reported[r.source])) <= 0.02 * len(reported[r.source]) for r in counted.collect())


def test_trailing_year_percentiles(spark, sf001):
    days = defaultdict(list)
    for r in impact_series(spark, sf001).where("quantity is not null").collect():
        days[r.source, r.impact_type].append((r.date, r.quantity))
    got = approx_jobs.trailing_year_percentiles(spark, sf001).collect()
    assert {(r.source, r.impact_type, r.month) for r in got} == {(*k, d.replace(day=1)) for k, v in days.items() for d, _ in v}
    for r in got:
        first = r.month.replace(year=r.month.year - 1, month=r.month.month + 1) if r.month.month < 12 else r.month.replace(month=1)
        after = (r.month + dt.timedelta(32)).replace(day=1)
        span = sorted(q for d, q in days[r.source, r.impact_type] if first <= d < after)
        assert r.n == len(span) and r.p50 <= r.p90 <= r.p99
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * r.n)
            low, high = bisect_left(span, value) + 1, bisect_right(span, value)
            assert low <= high and low - 0.01 * r.n <= rank <= high + 0.01 * r.n, (r, q)
