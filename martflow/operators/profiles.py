"""Authors at the time they wrote, and the attention that accounts get."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.sources.tables import materialize

log = logging.getLogger(__name__)

#: A handle after an ``@`` that doesn't continue a word.
MENTION = r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)"


def last_captures(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per post id with ``columns`` as last captured."""
    last = posts.groupBy("id").agg(F.max(F.struct("ingested_at", *columns)).alias("_c"))
    return last.select("id", *[F.col(f"_c.{c}") for c in columns])


def profiles_as_of(posts: DataFrame, users: DataFrame) -> DataFrame:
    """``posts`` (id, author_id, created_at) with the author's ``name``, ``username`` and ``observed_at`` from the last
    snapshot not after ``created_at``; null where there is none.

    Posts and snapshots are merged in order of time within each author and day, so no post meets more than one
    snapshot, and an author with a large share of all posts is spread over the days. What is known from
    earlier days enters each day as one more snapshot, found from one row per author and day.
    """
    profile = F.struct("observed_at", "name", "username")
    seen = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("author_id"), "observed_at").agg(F.min(profile).alias("profile"))
    snapshots = seen.select("author_id", F.to_date("observed_at").alias("day"), F.col("observed_at").alias("at"), "profile")
    written = posts.where(F.col("author_id").isNotNull()).select("author_id", F.to_date("created_at").alias("day"), F.col("created_at").alias("at"), "id")

    days = snapshots.groupBy("author_id", "day").agg(F.max("profile").alias("profile"), F.lit(0).alias("posts"))
    days = days.unionByName(written.groupBy("author_id", "day").agg(F.count("*").cast("int").alias("posts")), allowMissingColumns=True)
    days = days.groupBy("author_id", "day").agg(F.max("profile").alias("profile"), F.max("posts").alias("posts"))
    before = Window.partitionBy("author_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("profile", F.last("profile", ignorenulls=True).over(before)).where("posts > 0 AND profile IS NOT NULL")
    carried = carried.select("author_id", "day", F.col("day").cast("timestamp_ntz").alias("at"), "profile")

    events = snapshots.unionByName(carried).unionByName(written, allowMissingColumns=True)
    # at one moment: what earlier days knew, then that moment's snapshot, then posts
    order = Window.partitionBy("author_id", "day").orderBy("at", F.col("id").isNotNull(), F.col("profile.observed_at"))
    known = events.withColumn("profile", F.last("profile", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    out = known.where(F.col("id").isNotNull()).select("id", "author_id", F.col("at").alias("created_at"), "profile.name", "profile.username", "profile.observed_at")
    return out.unionByName(posts.where(F.col("author_id").isNull()).select("id", "author_id", "created_at"), allowMissingColumns=True)


def mention_links(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct pairs (src, dst) of lower-cased handles: a writer and an account mentioned in ``posts`` (author_id, text)."""
    writers = users.groupBy(F.col("id").alias("author_id")).agg(F.max(F.struct("observed_at", "username")).alias("_u"))
    writers = writers.select("author_id", F.lower("_u.username").alias("src"))
    named = posts.where(F.col("text").contains("@")).select("author_id", F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("dst"))
    named = named.select("author_id", F.lower("dst").alias("dst")).distinct()
    return named.join(writers, "author_id").where("src <> dst").select("src", "dst").distinct()


def page_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, steps: int = 4) -> DataFrame:
    """(handle, n_mentioned_by, score) for every account in the distinct ``links``; scores sum to 1.

    Spreading the score of accounts without links evenly only scales the result, so the rounds solve
    ``y = 1 + damping * (shares of y that arrive)``, and y is scaled to sum to 1 at the end. Only accounts with links both
    ways can still change from round to round, so rounds run over those alone. y grows from below: the growth of its sum in a
    round bounds what is left, and rounds end when that is within ``tolerance`` of the whole.

    Each ``steps`` rounds are written to the checkpoint folder, so that lineage stays short.
    """
    links = materialize(links.withColumn("share", damping / F.count("*").over(Window.partitionBy("src"))))
    sources, targets = links.select(F.col("src").alias("handle")).distinct(), links.select(F.col("dst").alias("handle")).distinct()
    core = materialize(sources.join(targets, "handle", "left_semi"))
    into_core = links.join(core, links["dst"] == core["handle"], "left_semi")
    inside = materialize(into_core.join(core, into_core["src"] == core["handle"], "left_semi"))
    # what accounts that nobody mentions pass on stays the same
    fixed = into_core.join(core, into_core["src"] == core["handle"], "left_anti").groupBy(F.col("dst").alias("handle")).agg(F.sum("share").alias("y"))
    fixed = materialize(core.withColumn("y", F.lit(1.0)).unionByName(fixed).groupBy("handle").agg(F.sum("y").alias("y")))

    n = sources.union(targets).distinct().count()
    y, total, rounds = fixed, fixed.agg(F.sum("y")).first()[0] or 0.0, 0
    while total:
        for _ in range(steps):
            passed = inside.join(y, inside["src"] == y["handle"]).select(F.col("dst").alias("handle"), (F.col("share") * F.col("y")).alias("y"))
            y = fixed.unionByName(passed).groupBy("handle").agg(F.sum("y").alias("y"))
        y, rounds = materialize(y), rounds + steps
        before, total = total, y.agg(F.sum("y")).first()[0]
        log.info("page rank: %d rounds, sum %.12g", rounds, total)
        if (total - before) * damping / (1 - damping) <= tolerance * n:
            break

    passed = links.join(y.withColumnRenamed("handle", "src"), "src", "left").groupBy(F.col("dst").alias("handle")).agg(
        F.count("*").alias("n_mentioned_by"), F.sum(F.col("share") * F.coalesce("y", F.lit(1.0))).alias("y"))
    ranked = sources.withColumn("n_mentioned_by", F.lit(0).cast("long")).withColumn("y", F.lit(0.0)).unionByName(passed)
    ranked = materialize(ranked.groupBy("handle").agg(F.sum("n_mentioned_by").alias("n_mentioned_by"), (1 + F.sum("y")).alias("y")))
    whole = ranked.agg(F.sum("y")).first()[0] or 1.0
    return ranked.select("handle", "n_mentioned_by", (F.col("y") / whole).alias("score"))
