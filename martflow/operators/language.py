"""Language tags for posts the network left untagged.

A multinomial naive Bayes model (Spark ML) learns from posts tagged pt, en
or es, using hashed counts of their tokens and character trigrams of the
tokens (trigrams carry spelling cues such as "ção" or "ñ"). Posts whose tag
is null or 'und' get the predicted tag and its probability. Training and
prediction are distributed Spark ML stages; the model is a few MB of
per-class feature weights whatever the corpus size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import tokens
from martflow.operators.posts import distinct_posts

TRAIN_LANGS = ["pt", "en", "es"]


def _features(posts: DataFrame) -> DataFrame:
    """Token array plus the character trigrams of the padded tokens."""
    toks = tokens("text")
    chars = F.transform(toks, lambda t: F.concat(F.lit(" "), t, F.lit(" ")))
    grams = F.flatten(F.transform(chars, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))), lambda i: F.substring(w, i, 3))))
    return posts.withColumn("words", toks).withColumn("grams", grams)


def labelled_posts(posts: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["id", "text", "lang"]).where(F.col("text").isNotNull())
    return _features(p)


def train(train_rows: DataFrame, num_features: int = 1 << 18) -> PipelineModel:
    """Fit the pipeline on rows with ``lang`` in :data:`TRAIN_LANGS`."""
    rows = train_rows.where(F.col("lang").isin(TRAIN_LANGS))
    stages = [
        StringIndexer(inputCol="lang", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
        HashingTF(inputCol="grams", outputCol="tf_grams", numFeatures=num_features),
        VectorAssembler(inputCols=["tf_words", "tf_grams"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=0.5),
    ]
    model = Pipeline(stages=stages).fit(rows)
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted_lang",
                                                              labels=labels)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(id, lang, predicted_lang, probability) for ``rows``."""
    scored = model.transform(rows)
    return scored.select(
        "id", "lang", "predicted_lang", F.array_max(vector_to_array("probability")).alias("probability")
    )


def tag_untagged(posts: DataFrame) -> DataFrame:
    """Train on tagged posts and tag those whose lang is null or 'und'. Posts
    without a text get a null tag and probability."""
    rows = labelled_posts(posts)
    model = train(rows)
    untagged = F.col("lang").isNull() | (F.col("lang") == "und")
    silent = distinct_posts(posts, ["id", "text", "lang"]).where(untagged & F.col("text").isNull())
    return predict(model, rows.where(untagged)).unionByName(silent.select("id", "lang"), allowMissingColumns=True)
