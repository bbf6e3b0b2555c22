"""Suggest hazard labels for unlabelled event reports and disaster types for
untyped appeals, from text learned on the labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.operators import events as V
from hazardscope.operators import text_models as M
from hazardscope.session import job_folder
from hazardscope.sources.tables import Tables


def event_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every event id with its hazard label, decode flag and text.

    The title is the text and the whole description its context.  The rows are
    stored once, so that the fitting steps don't decode the events again.
    """
    t = Tables(spark, folder)
    decoded = V.decode_events(t.event_items).select("id", "fetched_at", "decode_error", "title", "description",
                                                    "hazard_codes")
    labelled = V.label_events(V.latest_version(decoded), t.hazard_labels)
    out = job_folder(spark, "event-texts")
    labelled.select("id", "hazard", "decode_error", M.clean_text("title").alias("text"),
                    M.clean_text("description").alias("context")).write.parquet(out)
    return spark.read.parquet(out)


def hazard_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted hazard label for every decodable event id whose codes give none."""
    rows = event_training_rows(spark, folder)
    model = M.train(rows.where(F.col("hazard") != V.UNKNOWN), "hazard")
    todo = rows.where((F.col("hazard") == V.UNKNOWN) & ~F.col("decode_error"))
    return M.predict(model, todo, "predicted_label").select("id", "predicted_label")


def appeal_name_headline(name: str = "name") -> F.Column:
    """The part of an appeal name that says what happened.

    Names read '<country>: <event> <year>', sometimes followed by ' - ' and a
    narrative.  The event's words get features of their own, next to those of
    the whole name.
    """
    head = F.substring_index(F.coalesce(F.col(name), F.lit("")), " - ", 1)
    event = F.when(head.contains(":"), F.substring_index(head, ":", -1)).otherwise(head)
    return F.lower(F.trim(F.regexp_replace(event, "[0-9]+", " ")))


def appeal_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every appeal id with its disaster type and name."""
    appeals = Tables(spark, folder).appeal_records.select(
        "id", "modified_at", F.col("dtype.name").alias("dtype_name"), "name")
    latest = V.latest_version(appeals, "id", "modified_at")
    return latest.select("id", "dtype_name", appeal_name_headline().alias("text"),
                         M.clean_text("name").alias("context"))


def appeal_hazard_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted disaster type for every appeal id without one."""
    rows = appeal_training_rows(spark, folder)
    model = M.train(rows.where(F.col("dtype_name").isNotNull()), "dtype_name")
    todo = rows.where(F.col("dtype_name").isNull())
    return M.predict(model, todo, "predicted_type").select("id", "predicted_type")
