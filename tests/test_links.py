"""Appeal overlap, response timeline and event-impact links against brute force."""

import re
from collections import defaultdict

import pytest

from hazardscope.plans import appeal_jobs as AJ
from hazardscope.plans import event_jobs as EJ
from tests import event_oracle as O
from tests.compare import duckdb_rows, normalise, reference_sql


@pytest.fixture(params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(df, cols):
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def appeal_rows(folder):
    cols, rows = duckdb_rows(folder, reference_sql("filtered_appeals"))
    out = [dict(zip(cols, r)) for r in rows]
    for r in out:
        for k in ("start_datetime", "end_datetime"):
            if r[k] is not None and r[k].tzinfo is not None:
                r[k] = r[k].replace(tzinfo=None)
    return [r for r in out if r["hazard"] != "Population Movement"]


def test_overlap(spark, folder):
    expected = set()
    appeals = appeal_rows(folder)
    for (region, hazard, group, start, end, *_rest) in O.episodes(folder):
        e_end = end or start
        for a in appeals:
            if a["region"] != region or a["hazard"] is None or a["start_datetime"] is None:
                continue
            if a["hazard"].strip().lower() != hazard.strip().lower():
                continue
            a_end = a["end_datetime"] or a["start_datetime"]
            if a["start_datetime"] <= e_end and a_end >= start:
                expected.add((region, hazard, group, a["id"]))
    got = rows_of(AJ.episode_appeal_overlap(spark, folder), ["region", "hazard", "event_group", "appeal_id"])
    assert got == normalise(expected)


def test_timeline_is_episodes_plus_appeals(spark, folder):
    t = AJ.regional_response_timeline(spark, folder)
    kinds = {r["kind"]: r["count"] for r in t.groupBy("kind").count().collect()}
    assert kinds.get("episode", 0) == len(O.episodes(folder))
    assert kinds.get("appeal", 0) == len(appeal_rows(folder))


def current_impacts(folder):
    latest = {}
    for r in O.read(folder, "impact_items"):
        cur = latest.get(r["id"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            latest[r["id"]] = r
    out = []
    for r in latest.values():
        p = r["properties"] or {}
        d = p.get("monty:impact_detail") or {}
        cat = d.get("category") or ""
        for prefixes, target in ((("adult", "children"), "people_disag"), (("houses", "buildings"), "structures"),
                                 (("livestock", "animals", "cattle"), "animals")):
            if cat.startswith(prefixes):
                cat = target
                break
        v = (d.get("value") or "").strip(" ")
        q = float(v) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) else None
        name = r["file_name"]
        source = "desinventar" if name.startswith("_") else name.split("_")[0]
        out.append({"id": r["id"], "corr_id": p.get("monty:corr_id"), "source": source,
                    "impact_type": (d.get("type") or "unknown") + "_" + cat, "quantity": q})
    return out


def totals(groups):
    out = []
    for key, rows in groups.items():
        qs = [r["quantity"] for r in rows if r["quantity"] is not None]
        out.append((*key, sum(qs) if qs else None, len(rows)))
    return out


def test_event_impact_totals(spark, folder):
    corr = {r["corr_id"] for r in O.decoded(folder) if not r["decode_error"] and r["corr_id"] is not None}
    groups = defaultdict(list)
    for r in current_impacts(folder):
        if r["corr_id"] in corr:
            groups[(r["corr_id"], r["impact_type"])].append(r)
    expected = [(*t, len({r["source"] for r in groups[t[:2]]})) for t in totals(groups)]
    got = rows_of(EJ.event_impact_totals(spark, folder),
                  ["corr_id", "impact_type", "quantity_total", "impact_rows", "source_count"])
    assert got == normalise(expected)


def test_episode_impact_totals(spark, folder):
    by_id = defaultdict(set)
    for r in O.decoded(folder):
        if not r["decode_error"] and r["corr_id"] is not None:
            by_id[r["id"]].add(r["corr_id"])
    impacts_by_corr = defaultdict(list)
    for r in current_impacts(folder):
        impacts_by_corr[r["corr_id"]].append(r)
    groups = defaultdict(dict)
    for (region, hazard, group, _s, _e, _c, ids, _n) in O.episodes(folder):
        corrs = {c for i in ids for c in by_id[i]}
        for c in corrs:
            for imp in impacts_by_corr.get(c, []):
                groups[(region, hazard, group, imp["impact_type"])][imp["id"]] = imp
    expected = totals({k: list(v.values()) for k, v in groups.items()})
    got = rows_of(EJ.episode_impact_totals(spark, folder),
                  ["region", "hazard", "event_group", "impact_type", "quantity_total", "impact_rows"])
    assert got == normalise(expected)


def test_episode_timeline_gaps(spark, folder):
    from collections import defaultdict

    by_key = defaultdict(list)
    spans = {}
    for r in O.sessions(folder):
        k = (r["region"], r["hazard"], r["event_group"])
        lo, hi = spans.get(k, (r["event_time"], r["event_time"]))
        spans[k] = (min(lo, r["event_time"]), max(hi, r["event_time"]))
    for (region, hazard, g), (lo, hi) in spans.items():
        by_key[(region, hazard)].append((g, lo, hi))
    expected = []
    for (region, hazard), eps in by_key.items():
        eps.sort()
        for (g0, _, hi0), (g1, lo1, _) in zip(eps, eps[1:]):
            expected.append((region, hazard, g1, (lo1 - hi0) // O.DAY))
    got = rows_of(AJ.episode_timeline_gaps(spark, folder), ["region", "hazard", "event_group", "gap_days"])
    assert got == normalise(expected)
    assert all(r[3] >= 7 for r in got)


def _add(x, y):
    return y if x is None else (x if y is None else x + y)


def test_appeal_funding_by_episode(spark, folder):
    pairs = AJ.episode_appeal_overlap(spark, folder).collect()
    latest = {}
    for r in O.read(folder, "appeal_records"):
        cur = latest.get(r["id"])
        if cur is None or r["modified_at"] > cur["modified_at"]:
            latest[r["id"]] = r
    sums = {}
    for p in pairs:
        k = (p["region"], p["hazard"], p["event_group"])
        a = latest[p["appeal_id"]]
        n, req, fun = sums.get(k, (0, None, None))
        sums[k] = (n + 1, _add(req, a["amount_requested"]), _add(fun, a["amount_funded"]))
    expected = [(*k, *v) for k, v in sums.items()]
    got = rows_of(AJ.appeal_funding_by_episode(spark, folder),
                  ["region", "hazard", "event_group", "appeals", "amount_requested", "amount_funded"])
    assert got == normalise(expected)
