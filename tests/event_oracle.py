"""Plain-Python versions of the event rules, computed row by row for tests."""

import datetime as dt
import re
from collections import defaultdict

import duckdb

from tests.pyliteral_oracle import literal_dict

REGIONS = {"drc": ("COD", "COG", "RWA", "BDI"), "moz": ("MOZ", "AGO")}
NULL_TOKENS = {"", " ", "NA", "N/A", "null", "None"}
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?"
                 r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
DAY = dt.timedelta(days=1)


def read(folder, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        row = dict(zip(cols, r))
        for k, v in row.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                row[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(row)
    return out


def iso(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                        int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def text(v):
    return None if v is None else str(v)


def number(v, whole=False):
    if isinstance(v, bool) or not isinstance(v, (int, float)) or v != v:
        return None
    if whole:
        return int(v) if float(v).is_integer() else None
    return float(v)


def decoded(folder):
    rows = []
    for r in read(folder, "event_items"):
        p = literal_dict(r["properties"])
        ok = p is not None
        p = p or {}
        rows.append({
            "id": r["id"], "collection": r["collection"], "fetched_at": r["fetched_at"], "decode_error": not ok,
            "datetime": text(p.get("datetime")), "start_datetime": text(p.get("start_datetime")),
            "end_datetime": text(p.get("end_datetime")), "title": text(p.get("title")),
            "description": text(p.get("description")), "corr_id": text(p.get("monty:corr_id")),
            "country_codes": list(p.get("monty:country_codes") or []),
            "hazard_codes": list(p.get("monty:hazard_codes") or []),
            "episode_number": number(p.get("monty:episode_number"), whole=True),
            "severity": number(p.get("severity")),
        })
    return rows


def pick(codes):
    for c in codes:
        if c is not None and len(c) == 6:
            return c
    best, cur = None, 0
    for c in codes:
        if c is not None and len(c) > cur:
            best, cur = c, len(c)
    return best


def labelled(folder):
    labels = {r["code"]: r["label"] for r in read(folder, "hazard_labels")}
    rows = decoded(folder)
    for r in rows:
        r["picked_code"] = pick(r["hazard_codes"])
        r["hazard"] = labels.get(r["picked_code"], "unknown") if r["picked_code"] is not None else "unknown"
    return rows


def times(r):
    d = None if r["datetime"] in NULL_TOKENS else r["datetime"]
    s = None if r["start_datetime"] in NULL_TOKENS else r["start_datetime"]
    t = iso(d) or iso(s) or iso(r["end_datetime"])
    return t, iso(r["end_datetime"])


def regional(folder):
    out = []
    for r in labelled(folder):
        for region, codes in REGIONS.items():
            if any(c in codes for c in r["country_codes"]):
                out.append(dict(r, region=region))
    return out


def sessionize(rows, keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    out = []
    for g in groups.values():
        g.sort(key=lambda r: (r["event_time"], r["id"], r["fetched_at"]))
        group, prev = 0, None
        for r in g:
            delta = 0 if prev is None else (r["event_time"] - prev) // DAY
            if delta > 6:
                group += 1
            out.append(dict(r, delta_sd=delta, event_group=group))
            prev = r["event_time"]
    return out


def sessions(folder):
    rows = []
    for r in regional(folder):
        t, end = times(r)
        if t is not None:
            rows.append(dict(r, event_time=t, end_time=end))
    return sessionize(rows, ["region", "hazard"])


def episodes(folder):
    groups = defaultdict(list)
    for r in sessions(folder):
        groups[(r["region"], r["hazard"], r["event_group"])].append(r)
    out = []
    for (region, hazard, g), rows in groups.items():
        rows.sort(key=lambda r: (r["event_time"], r["id"]))
        ends = [r["end_time"] for r in rows if r["end_time"] is not None]
        codes = sorted({c for r in rows for c in r["country_codes"] if c is not None})
        out.append((region, hazard, g, min(r["event_time"] for r in rows), max(ends) if ends else None,
                    codes, [r["id"] for r in rows], len(rows)))
    return out


def country_episodes(folder):
    rows = []
    for r in labelled(folder):
        t, _ = times(r)
        if t is None:
            continue
        for c in {c for c in r["country_codes"] if c is not None}:
            rows.append(dict(r, country=c, event_time=t))
    groups = defaultdict(list)
    for r in sessionize(rows, ["country", "hazard"]):
        groups[(r["country"], r["hazard"], r["event_group"])].append(r["event_time"])
    return [(c, h, g, min(ts), max(ts), len(ts)) for (c, h, g), ts in groups.items()]


def clusters(folder):
    """Connected components by checking every pair of nodes (small inputs only)."""
    latest = {}
    for r in labelled(folder):
        cur = latest.get(r["id"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            latest[r["id"]] = r
    nodes = []
    for r in latest.values():
        t, _ = times(r)
        nodes.append((r["id"], r["hazard"], t, {c for c in r["country_codes"] if c is not None}))
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linkable = [n for n in nodes if n[1] != "unknown" and n[2] is not None and n[3]]
    for i, a in enumerate(linkable):
        for b in linkable[i + 1:]:
            if a[1] == b[1] and abs(a[2] - b[2]) < 7 * DAY and a[3] & b[3]:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[ra] = rb
    members = defaultdict(list)
    for n in nodes:
        members[find(n[0])].append(n[0])
    out = []
    for ids in members.values():
        cid = min(ids)
        out += [(i, cid, len(ids)) for i in ids]
    return out
