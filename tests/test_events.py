"""Event queries checked against the row-by-row Python versions in event_oracle."""

import pytest

from hazardscope.plans import event_jobs as EJ
from tests import event_oracle as O
from tests.compare import normalise


def rows_of(df, cols):
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def same(got, expected):
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), (len(g), len(e))
    assert g == e, [x for x in g if x not in e][:3]


@pytest.fixture(params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decode_flags_and_values(spark, folder):
    cols = ["id", "decode_error", "datetime", "start_datetime", "end_datetime", "title", "description",
            "corr_id", "country_codes", "hazard_codes", "episode_number", "severity"]
    got = rows_of(EJ.decode_legacy_events(spark, folder), cols)
    same(got, [tuple(r[c] for c in cols) for r in O.decoded(folder)])


def test_hazard_labels(spark, folder):
    cols = ["id", "fetched_at", "picked_code", "hazard"]
    same(rows_of(EJ.event_hazard_labels(spark, folder), cols),
         [tuple(r[c] for c in cols) for r in O.labelled(folder)])


def test_region_split(spark, folder):
    cols = ["region", "id", "collection", "datetime", "title", "country_codes", "hazard_codes"]
    same(rows_of(EJ.regional_event_split(spark, folder), cols),
         [tuple(r[c] for c in cols) for r in O.regional(folder)])


def test_sessions(spark, folder):
    cols = ["region", "hazard", "id", "event_time", "end_time", "delta_sd", "event_group"]
    same(rows_of(EJ.sessionized_regional_events(spark, folder), cols),
         [tuple(r[c] for c in cols) for r in O.sessions(folder)])


def test_episodes(spark, folder):
    cols = ["region", "hazard", "event_group", "start_datetime", "end_datetime", "country_codes", "id_list",
            "sub_event_count"]
    same(rows_of(EJ.regional_episodes(spark, folder), cols), O.episodes(folder))


def test_country_episodes(spark, folder):
    cols = ["country", "hazard", "event_group", "start_datetime", "end_datetime", "sub_event_count"]
    same(rows_of(EJ.country_episodes(spark, folder), cols), O.country_episodes(folder))


def test_clusters(spark, folder):
    same(rows_of(EJ.linked_disaster_clusters(spark, folder), ["id", "cluster_id", "cluster_size"]),
         O.clusters(folder))


def test_quarantine_and_unmapped_codes(spark, folder):
    bad = {r["id"] for r in O.decoded(folder) if r["decode_error"]}
    got = EJ.event_quarantine(spark, folder).collect()
    assert {r["id"] for r in got} == bad
    assert all(r["properties"] for r in got)
    expected = {(r["collection"], r["picked_code"]) for r in O.labelled(folder)
                if not r["decode_error"] and r["picked_code"] is not None and r["hazard"] == "unknown"}
    assert {tuple(r) for r in EJ.unmapped_event_codes(spark, folder).collect()} == expected
