"""A corpus from raw documents to token ids, in five stages.

Every stage takes the session, the documents that the stage before it kept and
the folder of the tables; its result is written and read back for the next one.
All but the last return the columns that they get.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.llm import bpe_stream, fertility, line_dedup, near_duplicates, source_mix
from hazardscope.llm.subwords import tokenizer_file
from hazardscope.session import job_folder


#: The columns that stages work with; all others are carried along.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_others(stage: Stage) -> Stage:
    """Keep the other columns of the documents in one struct during a stage, so that no name clashes."""
    @wraps(stage)
    def whole(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        own = [c for c in docs.columns if c in COLUMNS]
        kept = stage(spark, docs.select(*own, F.struct(*(f"`{c}`" for c in others)).alias("others")), sf_dir)
        return kept.select(*(c if c in COLUMNS else F.col("others")[c].alias(c) for c in docs.columns))

    return whole


@carrying_others
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    judged = fertility.quality_rules(docs, tokenizer_file(fertility.PIECE_TOKENIZER))
    return judged.where("kept").select(docs.columns)


@carrying_others
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that an earlier document has; ``n_chars`` follows the text."""
    cut = line_dedup.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("dedup.n_removed") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(docs.columns)


@carrying_others
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that has four fifths or more in common."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


@carrying_others
def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their shares of words."""
    return source_mix.copied(source_mix.mix_sources(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix, with their number and digests of them and of the decoded text."""
    return bpe_stream.encode_and_decode(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    folder = job_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
