"""Assessments of disasters and events equal brute-force versions in plain Python."""

import datetime as dt
from collections import defaultdict

from hazardscope.plans import appeal_jobs, event_jobs
from hazardscope.plans.impact_jobs import impact_series
from hazardscope.functions.codes import corr_id_date
from hazardscope.operators.events import latest_version
from tests.compare import normalise

PERIODS = (1, 2, 5, 10, 20)


def estimates(rows):
    """(timeframe, {period: estimate}) of (date, quantity) rows."""
    years = [d.year for d, _ in rows]
    span = max(years) - min(years) + 1
    values = sorted((q for _, q in rows if q is not None), reverse=True)
    if len(rows) == 1:
        return span, dict.fromkeys(PERIODS, values[0] if values else None)
    out = {}
    for p in PERIODS:
        top = values if p == 1 else values[:min(max(1, span // p), len(rows))]
        out[p] = float(int(sum(top) / len(top))) if top else None
    return span, out


def by_series(spark, folder):
    series = defaultdict(list)
    for r in impact_series(spark, folder).collect():
        series[r.source, r.country, r.hazard, r.impact_type].append(r)
    return series


def same(df, expected):
    assert normalise(map(tuple, df.collect())) == normalise(expected)
    assert expected


def test_response_lag(spark, odd):
    starts = defaultdict(set)
    rows = appeal_jobs.appeal_rows(spark, odd).collect()
    episodes = event_jobs.regional_episodes(spark, odd).collect()
    for e in episodes:
        for a in rows:
            if (a.region == e.region and a.hazard and a.hazard.strip(" ").lower() == e.hazard.strip(" ").lower()
                    and a.start_datetime <= (e.end_datetime or e.start_datetime)
                    and (a.end_datetime or a.start_datetime) >= e.start_datetime):
                starts[e.region, e.hazard, e.event_group].add(a.start_datetime)
    expected = []
    for e in episodes:
        found = starts[e.region, e.hazard, e.event_group]
        first, after = min(found, default=None), min((s for s in found if s >= e.start_datetime), default=None)
        expected.append((e.region, e.hazard, e.event_group, e.start_datetime, first,
                         first and (first - e.start_datetime).days, after and (after - e.start_datetime).days))
    same(appeal_jobs.episode_response_lag(spark, odd), expected)
