"""Streaming and resumable jobs end equal to the one-shot batch queries."""

from hazardscope.plans import event_jobs as EJ
from hazardscope.plans import impact_jobs as IJ
from hazardscope.plans import landing_jobs as LJ
from hazardscope.plans import stream_jobs as SJ
from tests.compare import duckdb_rows, normalise


def rows(df, cols=None):
    cols = cols or df.columns
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def test_streaming_return_periods(spark, odd):
    expected = IJ.impact_return_periods(spark, odd)
    assert rows(SJ.streaming_return_periods(spark, odd), expected.columns) == rows(expected)


def test_resume_return_periods(spark, odd):
    expected = IJ.impact_return_periods(spark, odd)
    assert rows(SJ.resume_return_periods(spark, odd), expected.columns) == rows(expected)


def test_streaming_regional_episodes(spark, odd):
    expected = EJ.regional_episodes(spark, odd)
    assert rows(SJ.streaming_regional_episodes(spark, odd), expected.columns) == rows(expected)


def test_streaming_upserts(spark, odd):
    for streamed, batch in ((SJ.streaming_current_items, LJ.current_impact_items),
                            (SJ.streaming_appeal_upserts, LJ.current_appeal_records)):
        expected = batch(spark, odd)
        assert rows(streamed(spark, odd), expected.columns) == rows(expected)


def test_streaming_landing_counts(spark, odd):
    got = rows(SJ.streaming_landing_counts(spark, odd),
               ["table_name", "collection", "fetch_day", "rows", "distinct_ids"])
    expected = []
    for t in ("impact_items", "event_items"):
        _, r = duckdb_rows(odd, f"SELECT '{t}', collection, CAST(fetched_at AS DATE), count(*), count(DISTINCT id) "
                                f"FROM {t} GROUP BY ALL")
        expected += r
    assert got == normalise(expected)


def test_episode_table_late_reports_bridge_episodes(spark, tmp_path):
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    from hazardscope.operators import events as V
    from hazardscope.streaming.episodes import EpisodeTable

    rng = random.Random(3)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(600):
        region, hazard = rng.choice([("moz", "Flood"), ("moz", "Drought"), ("drc", "Flood")])
        t = base + dt.timedelta(hours=rng.randint(0, 24 * 500))
        end = t + dt.timedelta(days=rng.randint(0, 3)) if rng.random() < 0.8 else None
        rows.append((region, hazard, f"r{i:04d}", base, t, end, [rng.choice(["MOZ", "AGO", "COD"])]))
    schema = ("region string, hazard string, id string, fetched_at timestamp, event_time timestamp, "
              "end_time timestamp, country_codes array<string>")
    everything = spark.createDataFrame(rows, schema)
    expected = V.episode_summary(V.sessionize(everything, ["region", "hazard"]), ["region", "hazard"])
    # Late batches land in random order, so reports arrive long after later-dated ones.
    order = list(range(len(rows)))
    rng.shuffle(order)
    table = EpisodeTable(spark, str(tmp_path / "eps"), lambda df: df)
    for k, part in enumerate([order[:200], order[200:350], order[350:500], order[500:]]):
        table.apply(spark.createDataFrame([rows[i] for i in part], schema), f"b{k}")
    table.apply(spark.createDataFrame([rows[i] for i in order[500:]], schema), "b3")
    got = table.result()
    assert rows_of(got, expected.columns) == rows_of(expected, expected.columns)
    assert got.groupBy("region", "hazard").agg((F.max("event_group") + 1 - F.count("*")).alias("gap")) \
        .where("gap != 0").count() == 0


def rows_of(df, cols):
    return rows(df, cols)


class _Crash(RuntimeError):
    pass


def test_stream_survives_a_crash_between_state_and_commit(spark, odd, tmp_path):
    from hazardscope.sources.tables import SCHEMAS, Tables
    from hazardscope.streaming import jobs as S

    t = Tables(spark, odd)
    table = S.return_period_table(spark, str(tmp_path / "table"), t.hazard_taxonomy)
    real_write = table._write_batches
    calls = {"n": 0}

    def flaky_write(df, path):
        real_write(df, path)
        calls["n"] += 1
        if path.endswith("/state") and calls["n"] == 3:
            raise _Crash("stopped after writing state, before the commit marker")

    table._write_batches = flaky_write
    S.stage_files(t.impact_items, str(tmp_path / "landing"))
    checkpoint = str(tmp_path / "checkpoint")
    try:
        S.run_stream(spark, str(tmp_path / "landing"), SCHEMAS["impact_items"], table, checkpoint)
        crashed = False
    except Exception:
        crashed = True
    assert crashed
    table._write_batches = real_write
    table.refresh()
    S.run_stream(spark, str(tmp_path / "landing"), SCHEMAS["impact_items"], table, checkpoint)
    expected = IJ.impact_return_periods(spark, odd)
    assert rows(table.result(), expected.columns) == rows(expected)


def test_landed_files_are_of_even_size_within_one_month(spark, tmp_path):
    from pyspark.sql import functions as F

    from hazardscope.streaming import jobs as S

    day = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3)
    path = S.stage_files(spark.range(8000).withColumn("fetched_at", day), str(tmp_path / "landing"), files=8)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 2000


def test_larger_tables_land_as_more_files(spark, monkeypatch):
    from pyspark.sql import functions as F

    rows = spark.range(100).withColumn("fetched_at", F.timestamp_seconds("id"))
    monkeypatch.setattr(SJ, "ROWS", 30)
    assert SJ._two_waves(rows, "fetched_at")[2] == 4


def test_batches_committed_in_groups_read_their_rows_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from hazardscope.streaming.summary import SummaryTable

    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    add = lambda rows, keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"))
    table = SummaryTable(spark, str(tmp_path / "sums"), ["k"], add, add, lambda state: state)
    rows = spark.createDataFrame([(i % 2, 1, f"b{i // 4}") for i in range(20)], "k long, n long, name string")
    names = [f"b{i}" for i in range(5)]
    assert table.apply_group(rows.mapInArrow(counted, rows.schema), "name", names, at_once=2) == names
    assert seen.value == 20
    assert [sorted(map(tuple, table.state(before=n).collect())) for n in names[1:]] == [[(0, 2 * i), (1, 2 * i)] for i in range(1, 5)]
    assert sorted(map(tuple, table.state().collect())) == [(0, 10), (1, 10)]


def _shuffles(plan):
    """Names of the exchanges in the physical plan of a query, as text."""
    return [line.strip(" :+-") for line in plan.splitlines() if "Exchange " in line]


def _written_plans(table, monkeypatch):
    """Physical plans of the states that ``table`` writes from now on."""
    plans, write = [], table._write_batches

    def noted(df, path):
        if path.endswith("/state"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path)

    monkeypatch.setattr(table, "_write_batches", noted)
    return plans


def test_states_of_a_group_are_copied_after_the_shuffle(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from hazardscope.streaming.summary import SummaryTable

    add = lambda rows, keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"))
    table = SummaryTable(spark, str(tmp_path / "sums"), ["k"], add, add, lambda state: state)
    plans = _written_plans(table, monkeypatch)
    # Key 1 comes in some batches only, the null key in one, key 3 late; b2 and b5 have no rows.
    told = [("b0", 1), ("b0", 1), ("b1", None), ("b3", 1), ("b4", 2), ("b6", 3), ("b6", 1)]
    rows = spark.createDataFrame([(k, 1, name) for name, k in told], "k long, n long, name string")
    names = [f"b{i}" for i in range(7)]
    assert table.apply_group(rows, "name", names, at_once=4) == names
    for i, name in enumerate(names):
        expected = {}
        for batch, k in told:
            if batch <= name:
                expected[k] = expected.get(k, 0) + 1
        state = spark.read.parquet(f"{table.root}/state/batch={name}")
        assert {r["k"]: r["n"] for r in state.collect()} == expected, i
    for plan in plans:
        lines = plan.splitlines()
        assert len(_shuffles(plan)) == 1
        assert max(i for i, line in enumerate(lines) if "Generate " in line) < next(i for i, line in enumerate(lines) if "Exchange " in line)


def test_a_batch_is_shuffled_once_to_join_the_stored_state(spark, tmp_path, monkeypatch):
    import datetime as dt

    from hazardscope.streaming import jobs as S

    day = lambda n: dt.datetime(2024, 1, n)
    table = S.current_state_table(spark, str(tmp_path / "items"), "id", "at", ["id", "at", "v"], lambda rows, *extra: rows)
    plans = _written_plans(table, monkeypatch)
    schema = "id string, at timestamp, v string"
    table.apply(spark.createDataFrame([("a", day(2), "new"), ("b", day(1), None), (None, day(1), "x")], schema), "b0")
    table.apply(spark.createDataFrame([("a", day(1), "late"), ("b", day(3), "y"), ("b", day(3), "y"), (None, day(2), "z")], schema), "b1")
    assert {r["id"]: (r["v"], r["versions"]) for r in table.result().collect()} == {"a": ("new", 2), "b": ("y", 2), None: ("z", 2)}
    assert [len(_shuffles(plan)) for plan in plans] == [1, 2]
