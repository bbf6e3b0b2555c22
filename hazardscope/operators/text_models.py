"""Text classifiers that suggest missing hazard labels and disaster types.

Both are Spark ML pipelines (tokenizer, hashed term frequencies, IDF and
multinomial naive Bayes), so training and scoring are distributed jobs over
the labelled rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def _field_stages(column: str) -> list:
    """Lower-cased word tokens of one text column as hashed TF-IDF in ``_idf_<column>``."""
    return [
        RegexTokenizer(inputCol=column, outputCol=f"_tokens_{column}", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol=f"_tokens_{column}", outputCol=f"_tf_{column}", numFeatures=NUM_FEATURES),
        IDF(inputCol=f"_tf_{column}", outputCol=f"_idf_{column}"),
    ]


def text_pipeline(label_col: str, text_col: str = "text", context_col: str = "context", smoothing: float = 0.5) -> Pipeline:
    """Naive Bayes over ``label_col`` with features of their own for a short text and its long context.

    All words of the context count, but together they weigh as much as one
    count, so that a long description doesn't drown the words of its title.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip"),
        *_field_stages(text_col),
        *_field_stages(context_col),
        Normalizer(inputCol=f"_idf_{context_col}", outputCol="_context", p=1.0),
        VectorAssembler(inputCols=[f"_idf_{text_col}", "_context"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def train(rows: DataFrame, label_col: str, text_col: str = "text", context_col: str = "context") -> PipelineModel:
    """Fit the pipeline on rows with a known label."""
    return text_pipeline(label_col, text_col, context_col).fit(rows)


def predict(model: PipelineModel, rows: DataFrame, out_col: str) -> DataFrame:
    """Predicted label names for ``rows``, in column ``out_col``.

    The label indexer is left out when scoring: rows to predict have no (or an
    unseen) label, and the indexer would drop them.
    """
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(rows)
    back = IndexToString(inputCol="prediction", outputCol=out_col, labels=labels)
    return back.transform(scored)


def clean_text(*cols: str) -> F.Column:
    """Concatenated text fields, trimmed and lower-cased, nulls as empty."""
    return F.lower(F.trim(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])))
