"""The operators applied to whole tables of a folder, one function per query.

Every function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns one row per document, page or query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.llm import (
    attention_quality,
    bpe_stream,
    fertility,
    line_dedup,
    near_duplicates,
    page_text,
    pseudo_likelihood,
    source_mix,
    token_files,
    url_templates,
    vector_search,
)
from hazardscope.llm.subwords import tokenizer_file
from hazardscope.session import job_folder
from hazardscope.sources.tables import read_table

#: Which addresses are wanted; see ``url_templates.judge_urls``.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back: where each starts, its length and checksum."""
    out = job_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, tokenizer_file())
    return token_files.read_token_index(spark, out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fertility figures and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    out = job_folder(spark, "quality-figures")
    path = tokenizer_file(fertility.PIECE_TOKENIZER)
    fertility.measured(docs, path).drop("text").write.parquet(out)
    f = fertility.judge(spark.read.parquet(out))
    return f.select("doc_id", *(f"figures.{c}" for c in fertility.COUNTS[:5]), "base_failed", "kept",
                    "figures.n_tokens", *(f"figures.{c}" for c in fertility.SHARES))


def encoded_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    return bpe_stream.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file())


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mix.mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", F.col("mix.copies"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and which lines went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("doc_id", "dedup.n_removed", "dedup.lines", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products with all embeddings for every fiftieth one."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    return vector_search.largest_products(vectors.where("vec_id % 50 = 0"), vectors)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from labelled documents, then score every document."""
    docs = read_table(spark, folder, "documents")
    model = attention_quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return attention_quality.score_quality(docs, model)


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the window network on all documents and score each of them."""
    docs = read_table(spark, folder, "documents")
    return pseudo_likelihood.fit_and_score(docs)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is wanted, by rule or by similar addresses."""
    return url_templates.judge_urls(read_table(spark, folder, "pages"), URL_RULES)
