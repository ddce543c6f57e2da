"""A corpus made ready for training: toxic documents go, one document of each group of near
duplicates stays, quotes of benchmarks go, personal data is masked, and sources are mixed to
their target weights.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the same columns;
``run`` writes each result as Parquet to the shared checkpoint folder and reads it again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import decontamination, mixing, personal_data, similarity_join, toxicity
from martflow.llm.sides import unused
from martflow.sources.landing import read_landed
from martflow.sources.tables import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, is below 0.3."""
    model = toxicity.fit_on(docs, read_landed(spark, data_dir, "labels"))
    into = unused(docs, "_toxicity")
    return toxicity.score_toxicity(docs, model, into=into).where(F.col(into) < 0.3).drop(into)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of least id of each near-duplicate group."""
    return similarity_join.drop_near_duplicates(docs)


def remove_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    return decontamination.drop_leaked(docs, read_landed(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; lengths follow the new texts."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated as the target weights of their sources ask."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_quotes),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    docs, folder = read_landed(spark, data_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
