"""The reader of crawled files gives the same rows as a batch and as a stream.  All files are made up for the tests."""

from hazardscope.plans.stream_jobs import streaming_page_items
from hazardscope.sources.crawled_files import read_crawled_files, stream_crawled_files


def rows(df):
    return sorted((r.file_name, r.body) for r in df.collect())


def test_batch_and_stream_read_every_file_once(spark, tmp_path):
    folder = tmp_path / "pages"
    (folder / "more").mkdir(parents=True)
    texts = {"_impacts_p1.csv": "id,title\n1,\"a\n b\"", "empty.csv": "", "more/é.csv": "ä\r\n", "long.csv": "x" * 200_000}
    for name, text in texts.items():
        (folder / name).write_text(text, newline="")
    (folder / "bad.csv").write_bytes(b"\xffa")
    (folder / "other.json").write_text("{}")
    expected = sorted([(name.rsplit("/")[-1], text) for name, text in texts.items()] + [("bad.csv", "�a")])
    assert rows(read_crawled_files(spark, str(folder), ".csv")) == expected
    assert rows(read_crawled_files(spark, f"file://{folder}", ".csv")) == expected

    def run():
        query = (stream_crawled_files(spark, str(folder), ".csv", settle=0).writeStream.format("parquet")
                 .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return rows(spark.read.parquet(str(tmp_path / "out")))

    assert run() == expected
    (folder / "_late.csv").write_text("late")
    assert run() == sorted([*expected, ("_late.csv", "late")]) == run()
    assert rows(read_crawled_files(spark, str(folder), ".txt")) == []
