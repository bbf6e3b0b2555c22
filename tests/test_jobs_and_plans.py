"""Whole jobs write what their queries return; plans stay in the JVM."""

import pytest
from pyspark.sql import functions as F

from hazardscope.plans import appeal_jobs as AJ
from hazardscope.plans import event_jobs as EJ
from hazardscope.plans import impact_jobs as IJ
from hazardscope.plans import landing_jobs as LJ
from tests.compare import normalise


def rows(df, cols=None):
    cols = cols or df.columns
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def read_csv(spark, path):
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def test_return_period_job_writes_series_reports_and_codes(spark, odd, tmp_path):
    out = IJ.run_impact_return_periods(spark, odd, str(tmp_path / "rp"))
    series = spark.read.parquet(out["series"])
    assert rows(series, ["id", "source", "country", "hazard", "quantity"]) == rows(
        IJ.impact_series(spark, odd), ["id", "source", "country", "hazard", "quantity"])
    assert {p.name for p in (tmp_path / "rp" / "impact_series").iterdir() if p.is_dir()} == {
        f"source={r['source']}" for r in series.select("source").distinct().collect()}
    report = read_csv(spark, out["return_periods"])
    expected = IJ.impact_return_periods(spark, odd)
    assert report.count() == expected.count()
    assert {r["source"] for r in report.select("source").distinct().collect()} == {
        r["source"] for r in expected.select("source").distinct().collect()}
    codes = read_csv(spark, out["unmapped_hazard_codes"])
    assert sorted(r["code"] for r in codes.collect()) == sorted(
        r["code"] for r in IJ.unmapped_hazard_codes(spark, odd).collect())


def test_episode_and_appeal_jobs(spark, odd, tmp_path):
    out = EJ.run_regional_episodes(spark, odd, str(tmp_path / "ep"))
    episodes = read_csv(spark, out["episodes"])
    assert episodes.count() == EJ.regional_episodes(spark, odd).count()
    assert spark.read.parquet(str(tmp_path / "ep" / "event_quarantine")).count() == \
        EJ.event_quarantine(spark, odd).count()
    ap = AJ.run_regional_appeals(spark, odd, str(tmp_path / "ap"))
    assert read_csv(spark, ap["appeals"]).count() == AJ.regional_appeals(spark, odd).count()
    assert read_csv(spark, ap["filtered"]).count() == AJ.filtered_appeals(spark, odd).count()
    stored = spark.read.parquet(AJ.run_land_appeal_pages(spark, odd, str(tmp_path / "appeals")))
    assert rows(stored) == rows(AJ.land_appeal_pages(spark, odd))


PLAN_QUERIES = [
    IJ.impact_return_periods, IJ.impact_series, IJ.series_severity_ranks, IJ.summed_same_day_return_periods,
     LJ.current_impact_items,
    LJ.landing_quality_report, EJ.decode_legacy_events, EJ.regional_episodes, EJ.country_episodes,
    EJ.event_impact_totals, EJ.hazard_code_profile, AJ.regional_appeals, AJ.episode_appeal_overlap,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, odd, query):
    plan = plan_text(query(spark, odd))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_scans_items_once_and_prunes_columns(spark, odd):
    df = IJ.impact_return_periods(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    item_scans = [line for line in plan.splitlines() if "impact_items" in line and "Scan" in line]
    assert len(item_scans) == 1
    assert "bbox" not in item_scans[0] and "fetched_at" not in item_scans[0]


def test_series_filter_reaches_scan(spark, odd):
    df = LJ.land_impact_items(spark, odd).where(F.col("collection") == "emdat-impacts")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(collection), EqualTo(collection,emdat-impacts)]" in plan


def test_decode_runs_tokenizer_and_parser_once(spark, odd):
    from hazardscope.operators.events import decode_events
    from hazardscope.sources.tables import Tables

    plan = plan_text(decode_events(Tables(spark, odd).event_items))
    # The rare escapes are looked for in the text, tokens in the text without them.
    assert plan.count("regexp_extract_all(_text") == 1
    assert plan.count("regexp_extract_all") == 2
    assert plan.count("from_json") == 1


def test_plain_codes_are_lists_of_one(spark):
    from hazardscope.operators.events import decode_events

    # Property texts made up for the test.
    texts = ["{'monty:country_codes': 'MOZ', 'title': \"it's\", 'monty:hazard_codes': ['x', None]}",
             "{'monty:country_codes': ['MOZ'], 'title': 3}", "{'monty:country_codes': ['MOZ'] 'title': 3}"]
    items = spark.createDataFrame([("i", "c", "f", None, t) for t in texts],
                                  "id string, collection string, file_name string, fetched_at timestamp, properties string")
    got = decode_events(items).select("decode_error", "country_codes", "hazard_codes", "title").collect()
    assert [tuple(r) for r in got] == [(False, ["MOZ"], ["x", None], "it's"), (False, ["MOZ"], [], "3"), (True, [], [], None)]


def test_flatten_and_quarantine_jobs(spark, odd, tmp_path):
    path = IJ.run_flatten_impact_properties(spark, odd, str(tmp_path / "flat"))
    stored = spark.read.parquet(path)
    assert rows(stored, ["id", "source", "corr_id", "detail_value"]) == rows(
        IJ.flatten_impact_properties(spark, odd), ["id", "source", "corr_id", "detail_value"])
    out = IJ.run_impact_quarantine(spark, odd, str(tmp_path / "q"))
    q = spark.read.parquet(out["quarantine"])
    assert q.count() == IJ.impact_record_quarantine(spark, odd).count()
    usable = spark.read.parquet(out["usable_ids"]).count()
    import re
    from tests.event_oracle import read
    clean = 0
    for r in read(odd, "impact_items"):
        p = r["properties"] or {}
        d = p.get("monty:impact_detail")
        m = re.search(r"[0-9]{8}", p.get("monty:corr_id") or "")
        dated = False
        if m and m.group(0)[:4] != "0000":
            try:
                __import__("datetime").datetime.strptime(m.group(0), "%Y%m%d")
                dated = True
            except ValueError:
                pass
        v = None if d is None else d.get("value")
        good_value = v is None or re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v.strip(" "))
        clean += bool(dated and d is not None and good_value)
    assert usable == clean


def test_hazard_code_profile_counts(spark, odd):
    from tests import event_oracle as O

    taxonomy = spark.read.parquet(f"{odd}/hazard_taxonomy.parquet").collect()
    known = {r[c] for r in taxonomy if r["description"] is not None for c in ("glide", "em_dat", "undrr")
             if r[c] is not None}
    labels = {r["code"]: r["label"] for r in spark.read.parquet(f"{odd}/hazard_labels.parquet").collect()}
    counts = {}
    for r in spark.read.parquet(f"{odd}/impact_items.parquet").collect():
        for c in r["properties"]["monty:hazard_codes"] or []:
            if c is not None:
                counts[(r["collection"], c)] = counts.get((r["collection"], c), 0) + 1
    for r in O.decoded(odd):
        if not r["decode_error"]:
            for c in r["hazard_codes"]:
                if c is not None:
                    counts[(r["collection"], c)] = counts.get((r["collection"], c), 0) + 1
    expected = [(k[0], k[1], n, k[1] in known, labels.get(k[1])) for k, n in counts.items()]
    got = rows(EJ.hazard_code_profile(spark, odd), ["collection", "code", "rows", "in_taxonomy", "label"])
    assert got == normalise(expected)


def test_command_line_runs_every_job(spark, odd, tmp_path):
    from hazardscope.__main__ import JOBS, run

    written = run(spark, odd, str(tmp_path / "out"))
    assert set(written) == set(JOBS)
    assert {p.name for p in (tmp_path / "out").iterdir()} == set(JOBS)


def test_command_line_arguments(spark, odd, tmp_path, capsys):
    import json

    from hazardscope.__main__ import main

    main(["--input", odd, "--output", str(tmp_path / "cli"), "--jobs", "dimensions"])
    written = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert list(written) == ["dimensions"]
    assert (tmp_path / "cli" / "dimensions" / "hazard_lookup").is_dir()
