"""Writers for reports and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _csv_safe(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text so they fit in a CSV cell."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def write_report_csv(df: DataFrame, path: str, by: list[str] | None = None) -> str:
    """Headed CSV report, overwritten, one folder per value of ``by``."""
    writer = (_csv_safe(df).write.mode("overwrite").option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)
    return path


def write_table(df: DataFrame, path: str, by: list[str] | None = None, sort_within: list[str] | None = None,
                max_records_per_file: int | None = None, mode: str = "overwrite",
                split_on: list[str] | None = None) -> str:
    """Parquet table, optionally partitioned and sorted within partitions.

    Rows are range-partitioned on (partition columns, sort columns), so a hot
    partition value is split over several writer tasks instead of one;
    ``split_on`` adds finer columns (such as an id) to the range key so that
    even a single hot key is divided.
    """
    out = df
    order = [*(by or []), *(sort_within or [])]
    if order:
        out = out.repartitionByRange(*order, *(split_on or [])).sortWithinPartitions(*order)
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)
    return path
