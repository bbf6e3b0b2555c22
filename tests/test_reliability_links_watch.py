"""Year-by-year sensitivity, linked tables, streamed matches and silence alerts equal brute-force versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazardscope.functions.timeparse import parse_iso_utc
from hazardscope.operators import estimates as E
from hazardscope.operators.events import decode_events, label_events, with_event_times
from hazardscope.plans import impact_jobs, linked_jobs, reliability_jobs, stream_jobs
from hazardscope.sources.tables import Tables
from hazardscope.streaming.silences import SilenceWatch
from tests.test_assessments import by_series, estimates, same

WEEK = dt.timedelta(days=7)


def newest(rows, order):
    found = {}
    for r in rows:
        if r.id not in found or found[r.id][order] < r[order]:
            found[r.id] = r
    return found.values()


def test_sensitivity_to_single_years(spark, odd):
    expected = []
    for key, rows in by_series(spark, odd).items():
        rows = [(r.date, r.quantity) for r in rows]
        span, whole = estimates(rows)
        if span <= 4:
            continue
        years = sorted({d.year for d, _ in rows})
        anew = {y: estimates([r for r in rows if r[0].year != y])[1] for y in years}
        for p, estimate in whole.items():
            values = {y: found[p] for y, found in anew.items() if found[p] is not None}
            decisive = None
            if values and estimate is not None:
                decisive = max(values, key=lambda y: (abs(values[y] - estimate), -y))
            expected.append((*key, p, estimate, min(values.values(), default=None), max(values.values(), default=None), decisive))
    same(reliability_jobs.return_period_sensitivity(spark, odd), expected)


def test_one_year_holding_all_largest_quantities(spark):
    rows = [("s", "c", "h", "t", dt.date(2000 + i % 12, 1, 1), float(i)) for i in range(60)]
    rows += [("s", "c", "h", "t", dt.date(2005, 2, 1), 1000.0 + i) for i in range(300)]
    series = spark.createDataFrame(rows, "source string, country string, hazard string, impact_type string, date date, quantity double")
    periods = E.periods_from_summary(reliability_jobs.leave_one_year_out(series), ["left_out"])
    for r in periods.collect():
        _, expected = estimates([(x[4], x[5]) for x in rows if x[4].year != r.left_out])
        assert [r[f"rp_{p}"] for p in expected] == list(expected.values())


def test_linked_tables(spark, odd):
    linked = linked_jobs.linked_risk_tables(spark, odd).collect()
    t = Tables(spark, odd)
    assert len(linked) == t.impact_items.select("id").distinct().count()
    periods = {(r.source, r.country, r.hazard, r.impact_type): r for r in impact_jobs.impact_return_periods(spark, odd).collect()}
    key_of_id = {}
    for r in linked:
        if r.return_period_id is None:
            assert r.source and (r.country, r.hazard, r.impact_type, r.impact_count, r.rp_1) == (None,) * 5
            continue
        key = (r.source, r.country, r.hazard, r.impact_type)
        assert key_of_id.setdefault(r.return_period_id, key) == key
        assert [r[c] for c in ("impact_count", "rp_1", "rp_20")] == [periods[key][c] for c in ("impact_count", "rp_1", "rp_20")]
    assert len(set(key_of_id.values())) == len(key_of_id) > 0


def test_broken_links_are_reported(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "link string")
    linked_jobs.check_links(rows, "link", spark.createDataFrame([("a",), ("b",), ("c",)], "k string"), "k")
    for keys in (["a"], ["a", "b", "b"]):
        with pytest.raises(linked_jobs.BrokenLinkError):
            linked_jobs.check_links(rows, "link", spark.createDataFrame([(k,) for k in keys], "k string"), "k")


def test_streamed_events_and_appeals(spark, odd):
    t = Tables(spark, odd)
    events = newest(with_event_times(label_events(decode_events(t.event_items), t.hazard_labels)).collect(), "fetched_at")
    appeals = t.appeal_records.select("id", "modified_at", F.col("country.iso3").alias("iso3"), F.col("dtype.name").alias("hazard"),
                                      parse_iso_utc("start_date").alias("start"))
    by_place = defaultdict(list)
    for a in newest(appeals.collect(), "modified_at"):
        if a.start is not None and a.hazard is not None:
            by_place[a.iso3, a.hazard.strip(" ").lower()].append((a.id, a.start))
    expected = []
    for e in events:
        if e.decode_error:
            continue
        found = []
        if e.event_time is not None and e.hazard != "unknown":
            for country in {c for c in e.country_codes if c is not None}:
                found += [(e.id, a, e.event_time, (start - e.event_time).days)
                          for a, start in by_place[country, e.hazard.strip(" ").lower()]
                          if dt.timedelta(0) <= start - e.event_time <= dt.timedelta(days=60)]
        expected += found or [(e.id, None, e.event_time, None)]
    same(stream_jobs.streaming_event_appeals(spark, odd), expected)


def silent_spans(landings):
    """Silences of (collection, time) pairs by comparing all neighbours."""
    now = max(at for _, at in landings)
    times = defaultdict(set)
    for collection, at in landings:
        times[collection].add(at)
    out = []
    for collection, found in times.items():
        found = sorted(found)
        for since, resumed in zip(found, [*found[1:], None]):
            span = (resumed or now) - since
            if span >= WEEK:
                out.append((collection, since, resumed, span.days))
    return out


def test_streamed_silences(spark, odd):
    t = Tables(spark, odd)
    landings = [tuple(r) for name in ("impact_items", "event_items")
                for r in getattr(t, name).where("fetched_at is not null").select("collection", "fetched_at").collect()]
    same(stream_jobs.streaming_silence_alerts(spark, odd), silent_spans(landings))


def test_late_rows_withdraw_alerts_and_a_restart_repeats_none(spark, tmp_path):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    landings = [(rng.choice(["a", "b", None]), base + dt.timedelta(hours=rng.randrange(24 * 200))) for _ in range(60)]
    # Two landings exactly a week apart, which is a silence.
    landings += [("c", base), ("c", base + WEEK)]
    watch = SilenceWatch(spark, str(tmp_path / "watch"))
    told = {}
    for n in range(4):
        batch = spark.createDataFrame(landings[n::4], "collection string, fetched_at timestamp")
        name = f"b{n}"
        if n == 2:
            # The first attempt stops after the state is stored and before the alerts are.
            watch.weeks.apply(batch, name)
        watch.apply(batch, name)
        if n == 3:
            watch.apply(batch, name)
        for r in watch.alerts().where(F.col("batch") == name).collect():
            key = (r.collection, r.silent_since)
            assert (key in told) == (r.change != "raised")
            told.pop(key, None)
            if r.change != "withdrawn":
                told[key] = r.resumed_at
        seen = [x for i in range(n + 1) for x in landings[i::4]]
        assert told == {(c, since): resumed for c, since, resumed, _ in silent_spans(seen)}
    assert watch.alerts().where("change = 'withdrawn'").count() > 0
