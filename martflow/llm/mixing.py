"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a target in words, and its rate is the
target over its size. A document is emitted floor(rate) times, plus once more when a
uniform number seeded by a hash of the document falls below the fraction, so reruns
agree and no document is repeated more than ceil(rate) times.

Targets share ``share`` of all words by weight. A source cannot give more than
``max_repeat`` times its size; what it would get beyond that is shared among the others
by weight until no source is above its limit. That is the level L for which the sum of
least(limit, weight * L) reaches the total; it is found with one running sum over the
sources ordered by limit / weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martflow.llm.sides import send_if_small, unused
from martflow.llm.words import word_count
from martflow.sources.tables import materialize


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_repeat: float = 2.0) -> DataFrame:
    """(source, source_size, target) from rows (source, size), one row per source.

    Sources take the weights in turn, ordered by code point with null last. An empty
    source has target 0.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = W.partitionBy()  # one row per source from here on
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    per = per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    per = per.withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
    ordered = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(ordered.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(W.currentRow, W.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    # the level is that of the first source that its own limit does not stop
    stopped = per.withColumn("place", F.row_number().over(ordered)).withColumn("level", level)
    stopped = stopped.withColumn("fits", F.col("limit") >= F.col("weight") * F.col("level"))
    common = F.min(F.when(F.col("fits"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * common, F.col("limit")))
    return stopped.select("source", "source_size", target.alias("target"))


def mix_rates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
              seed: int = 17, into: str = "mix", **targets) -> DataFrame:
    """``docs`` with a struct column ``into``: ``size``, ``source_size``, ``target`` and ``copies``.

    A null text has size 0; null sources form one source. Repeated rows with one id and text
    draw the same number. A column named ``into`` is replaced.
    """
    size = word_count(F.col(text))
    per = materialize(source_targets(docs.select(F.col(source).alias("source"), size.alias("size")), **targets))
    name, given = unused(docs, "_of"), unused(docs, "_given")
    per = send_if_small(per.select(F.col("source").alias(name), F.struct("source_size", "target").alias(given)))
    own = F.col(given)
    rate = F.coalesce(own["target"] / F.nullif(own["source_size"], F.lit(0)), F.lit(0.0))
    # 53 bits of the hash, as a double in [0, 1)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) / F.lit(float(2**53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    mixed = F.struct(
        size.alias("size"), own["source_size"].alias("source_size"), own["target"].alias("target"), copies.alias("copies"),
    )
    joined = docs.join(per, F.col(source).eqNullSafe(F.col(name)))
    return joined.withColumn(into, mixed).drop(name, given)


def mix(docs: DataFrame, **options) -> DataFrame:
    """Every document as often as its source's rate asks, with the columns of ``docs``."""
    into, copy = unused(docs, "_mix"), unused(docs, "_copy")
    marked = mix_rates(docs, into=into, **options)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col(into)["copies"]))
    return marked.where(F.col(into)["copies"] > 0).withColumn(copy, copies).drop(into, copy)
