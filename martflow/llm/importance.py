"""Quality selection by importance resampling.

Texts become counts of hashed words and word pairs. Two generative models over the same
buckets, one of target texts and one of all texts, give each document a log importance
weight: the mean log ratio of its features times ``length``, so that long texts do not win by
length alone. Gumbel noise seeded by the document is added, and the ``k`` highest sums are a
sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martflow.llm.hashing import chunks, sequence_hashes, word_hashes
from martflow.sources.tables import materialize

BUCKETS = 1 << 14
#: Keys are told apart to this part of one before ids decide.
STEPS = float(1 << 40)


def _features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Bucket numbers of the words and neighbouring pairs of each text."""
    for _, run in chunks(texts):
        words, bounds = word_hashes(run)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = words[a:b]
            yield (np.concatenate((own, sequence_hashes(own, 2))) % np.uint64(BUCKETS)).astype(np.int64)


def learn_ratios(docs: DataFrame, text: str, target: Column) -> np.ndarray:
    """Log ratio of each bucket's share in target texts to that in all texts; counts cover every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for found, good in zip(_features(batch["text"].to_pylist()), batch["target"].to_pylist(), strict=True):
                row = np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS else None
                for k in (0, 1) if good else (0,):
                    if row is None:
                        np.add.at(total[k], found, 1)
                    else:
                        total[k] += row
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], ["bucket", "n", "t"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    sums = rows.mapInArrow(count, "bucket bigint, n bigint, t bigint").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    table = np.ones((2, BUCKETS))  # one row per bucket, whatever the input
    for r in sums.toPandas().itertuples():
        table[:, r.bucket] += r.n, r.t
    share = table / table.sum(axis=1, keepdims=True)
    return np.log(share[1]) - np.log(share[0])


def resample(docs: DataFrame, target: Column, *, share: float = 0.8, length: float = 60.0, doc_id: str = "doc_id",
             text: str = "text", seed: int = 11, into: str = "sample") -> DataFrame:
    """(doc_id, into) with fields ``log_weight``, ``key`` and ``kept`` for every row; ``share`` of all rows is kept.

    ``target`` marks the rows of the target texts (null: not one). A null or empty text has no
    features and weight 1. Rows that repeat an id and text draw the same noise; ties at the edge
    go to the smaller id.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(learn_ratios(docs, text, target))

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([float(length * ratios.value[f].mean()) if len(f) else 0.0 for f in _features(texts.to_pylist())], pa.float64())

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    keyed = docs.select(F.col(doc_id).alias("id"), uniform.alias("u"), F.arrow_udf(weigh, "double")(F.col(text)).alias("w"))
    keyed = keyed.select("id", "w", (F.col("w") - F.log(-F.log("u"))).alias("key"))
    keyed = materialize(keyed.withColumn("step", F.floor(F.col("key") * STEPS)))
    kept = highest(keyed, int(keyed.count() * share))
    return kept.select(F.col("id").alias(doc_id), F.struct(F.col("w").alias("log_weight"), "key", "kept").alias(into))


def highest(keyed: DataFrame, k: int, few: int = 10_000) -> DataFrame:
    """``keyed`` (id, key, step) with ``kept``: whether a row is among the ``k`` highest keys, ties by smaller id.

    Rows are counted by ranges of ``step``, and the range that holds the last place is split
    again, until it has few rows or equal steps. Only that range is ranked.
    """
    edge, room, shift = keyed, k, 0
    for shift in (36, 26, 16, 6, 0):  # a range splits into 1,024
        part = F.shiftright("step", shift)
        for last, n in edge.groupBy(part).count().orderBy(part.desc()).collect():
            if n >= room:
                break
            room -= n
        else:
            return keyed.withColumn("kept", F.lit(k > 0))
        edge = edge.where(part == last)
        if n <= few:
            break
    part = F.shiftright("step", shift)
    ranked = edge.withColumn("kept", F.row_number().over(W.partitionBy(part).orderBy(F.col("key").desc(), "id")) <= room)
    return keyed.where(part != last).withColumn("kept", part > last).unionByName(ranked)


def choose_targets(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Distinct ids of target texts, marked to be sent to every task, which finds these texts without moving any.

    Of more than ``most`` ids, that many are chosen by their hashes: the model has a fixed number of buckets, so
    its shares no longer change by then. Counts over all texts are never cut.
    """
    ids = ids.dropna().distinct()
    if (n := ids.count()) > most:
        place = F.pmod(F.xxhash64(*ids.columns), F.lit(1 << 32))
        ids = ids.where(place < int((1 << 32) * most / n)).limit(most)
    return F.broadcast(ids)
