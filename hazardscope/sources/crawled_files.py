"""Crawled page files as a Spark data source, for batch and for stream reads.

Spark's own readers skip files whose names start with ``_``, which is how the
crawl names the pages of one source.  This source lists the folder itself and
gives one row per file: its name, path, time of change and whole text.  Small
files are read together by one task.

As a stream, it goes through the files in the order of their times of change and
remembers the last one in the query's checkpoint, so each file comes once, also
after a restart.  A file counts once it hasn't changed for ``settle`` seconds.
One that is put there later with an older time of change is not noticed.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "crawled_files"
COLUMNS = pa.schema([("file_name", pa.string()), ("path", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                     ("body", pa.string())])

#: Bytes of files that one task reads, unless a single file is larger.
BYTES_AT_ONCE = 32 << 20


def list_files(folder: str, suffix: str) -> list[tuple[int, str, int]]:
    """(time of change in nanoseconds, path, size) of all files under ``folder`` whose names end in ``suffix``."""
    system, root = fs.FileSystem.from_uri(folder)
    found = system.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted((f.mtime_ns or 0, f.path, f.size or 0) for f in found
                  if f.type == fs.FileType.File and f.base_name.endswith(suffix))


def dealt(files: list[tuple[int, str, int]]) -> list[InputPartition]:
    """Partitions of consecutive files."""
    before, numbered = 0, []
    for changed, path, size in files:
        numbered.append((before // BYTES_AT_ONCE, (changed, path)))
        before += size
    return [InputPartition([file for _, file in part]) for _, part in groupby(numbered, lambda item: item[0])]


class PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.suffix = options["path"], options.get("suffix", "")

    def partitions(self) -> list[InputPartition]:
        return dealt(list_files(self.folder, self.suffix)) or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """One batch per file; bytes that aren't UTF-8 are replaced."""
        system, _ = fs.FileSystem.from_uri(self.folder)
        for changed, path in partition.value:
            with system.open_input_stream(path, compression=None) as file:
                body = file.read().decode("utf-8", "replace")
            at = datetime.fromtimestamp(changed / 1e9, timezone.utc)
            row = {"file_name": path.rsplit("/", 1)[-1], "path": path, "fetched_at": at, "body": body}
            yield pa.RecordBatch.from_pylist([row], COLUMNS)


class PageStreamReader(PageReader, DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.settle = float(options.get("settle", "10"))

    def initialOffset(self) -> dict:
        return {"changed": -1, "path": ""}

    def latestOffset(self) -> dict:
        settled = [f for f in list_files(self.folder, self.suffix) if f[0] <= time.time_ns() - self.settle * 1e9]
        return {"changed": settled[-1][0], "path": settled[-1][1]} if settled else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        after, until = ((o["changed"], o["path"]) for o in (start, end))
        return dealt([f for f in list_files(self.folder, self.suffix) if after < f[:2] <= until])


class CrawledFiles(DataSource):
    """Options: ``path``, the folder; ``suffix`` of the names; ``settle``, see above."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file_name string, path string, fetched_at timestamp, body string"

    def reader(self, schema) -> PageReader:
        return PageReader(dict(self.options))

    def streamReader(self, schema) -> PageStreamReader:
        return PageStreamReader(dict(self.options))


def read_crawled_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """One row per file under ``folder``."""
    spark.dataSource.register(CrawledFiles)
    return spark.read.format(FORMAT).option("suffix", suffix).load(folder)


def stream_crawled_files(spark: SparkSession, folder: str, suffix: str = "", settle: float = 10) -> DataFrame:
    """The same rows as a stream that goes on with new files."""
    spark.dataSource.register(CrawledFiles)
    return spark.readStream.format(FORMAT).option("suffix", suffix).option("settle", str(settle)).load(folder)
