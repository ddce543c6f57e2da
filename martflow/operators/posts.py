"""Captured posts and user profiles: de-duplication, search, and reports.

A post may be captured more than once; its earliest capture (least
``ingested_at``) is the post. Filters find candidate ids in a scan with the
filter pushed down, only the candidates' captures are collapsed, and the
filter is applied again to the earliest capture (see
:func:`distinct_posts_where`).
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import ntz_literal, whole_seconds_between
from martflow.functions.text import has_all_tokens, has_token, hashtags, tokens
from martflow.sources.tables import materialize

POST_COLUMNS = ["id", "author_id", "text", "lang", "created_at", "ingested_at"]
PROFILE_FIELDS = ["name", "username", "description"]

#: Tie-break order for "latest": created_at, then id compared as a number.
NUMERIC_ID = "decimal(38,0)"


def numeric_id(c: str | Column = "id") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(NUMERIC_ID)


def distinct_posts(posts: DataFrame, columns: list[str] | None = None, last: bool = False) -> DataFrame:
    """One row per post id: its earliest capture, or its ``last`` (``columns`` to keep fewer fields).

    ``min`` or ``max`` over a struct led by ``ingested_at`` picks the capture
    deterministically in one aggregation keyed by id (ids are never hot:
    a post has a handful of captures).
    """
    wanted = columns or POST_COLUMNS
    rest = [c for c in wanted if c not in ("id", "ingested_at")]
    first = posts.groupBy("id").agg((F.max if last else F.min)(F.struct("ingested_at", *rest)).alias("_c"))
    out = ["id", *[F.col(f"_c.{c}").alias(c) for c in rest]]
    if "ingested_at" in wanted:
        out.append(F.col("_c.ingested_at").alias("ingested_at"))
    return first.select(*out)


def distinct_posts_where(posts: DataFrame, cond: Column, columns: list[str] | None = None, last: bool = False) -> DataFrame:
    """Earliest (or ``last``) capture per id, kept when it satisfies ``cond``.

    Captures of one post can differ, and the chosen one decides. A post
    whose chosen capture qualifies has at least one qualifying capture, so
    the ids of qualifying captures (found with the filter pushed into the
    scan) bound the work: only their captures are collapsed, and the filter
    is applied again to the chosen capture. When the candidate ids are
    few, adaptive execution broadcasts them and the big table is never
    shuffled.
    """
    candidates = posts.where(cond).select("id").distinct()
    first = distinct_posts(posts.join(candidates, "id", "left_semi"), POST_COLUMNS, last)
    kept = first.where(cond)
    return kept.select(*(columns or POST_COLUMNS))


def latest_profiles(users: DataFrame) -> DataFrame:
    """Each user's snapshot with the greatest observed_at, and how many
    distinct snapshots were seen."""
    g = users.groupBy("id").agg(
        F.max(F.struct("observed_at", *PROFILE_FIELDS)).alias("_s"),
        F.countDistinct("observed_at").alias("n_snapshots"),
    )
    return g.select(
        "id", *[F.col(f"_s.{c}").alias(c) for c in PROFILE_FIELDS], F.col("_s.observed_at").alias("observed_at"),
        "n_snapshots",
    )


def author_names(posts: DataFrame, users: DataFrame, field: str = "name") -> DataFrame:
    """Attach ``field`` of each author's latest profile (left join; null when
    the author has no profile or author_id is null).

    Profiles are first narrowed to the authors present (a semi join), so only
    the matched authors' snapshots are aggregated.
    """
    authors = posts.select(F.col("author_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    wanted = users.join(authors, "id", "left_semi")
    latest = wanted.groupBy("id").agg(F.max(F.struct("observed_at", field)).alias("_s")).select(
        F.col("id").alias("_uid"), F.col(f"_s.{field}").alias(field)
    )
    return posts.join(latest, posts["author_id"] == latest["_uid"], "left").drop("_uid")


def created_between(since: datetime | None, until: datetime | None) -> Column:
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("created_at") >= ntz_literal(since))
    if until is not None:
        cond = cond & (F.col("created_at") < ntz_literal(until))
    return cond


def search(
    posts: DataFrame,
    terms: list[str],
    lang: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Posts containing every term as a whole token, optionally of one
    language, created in [since, until), the ``limit`` latest if given.

    Filters come first (time range and language reach the scan), then the
    captures collapse to one row per id, then the limit is applied as a
    top-k (``TakeOrderedAndProject``: no global sort).
    """
    cond = created_between(since, until) & has_all_tokens("text", terms)
    if lang is not None:
        cond = cond & (F.col("lang") == lang)
    found = distinct_posts_where(posts, cond)
    if limit is not None:
        found = found.orderBy(F.desc("created_at"), numeric_id().desc_nulls_last(), F.desc("id")).limit(limit)
    return found


def lookback(until: datetime, days: int) -> tuple[datetime, datetime]:
    return until - timedelta(days=days), until


def search_with_names(posts: DataFrame, users: DataFrame, **kw) -> DataFrame:
    """:func:`search`, then author names; output (author_id, text, name)."""
    found = search(posts, **kw).select("author_id", "text")
    return author_names(found, users).select("author_id", "text", "name")


def mode_matches(mode: dict) -> Column:
    """Predicate of one configured search mode, ignoring its time window and limit."""
    cond = has_all_tokens("text", list(mode["terms"]))
    if mode.get("lang") is not None:
        cond = cond & (F.col("lang") == mode["lang"])
    return cond


def in_mode_window(mode: dict, until: datetime) -> Column:
    """Predicate of one configured search mode run at ``until``, ignoring its limit."""
    return created_between(*lookback(until, int(mode["recent_days"]))) & mode_matches(mode)


def matched_modes(posts: DataFrame, modes: list[dict], until: datetime | None = None) -> DataFrame:
    """``posts`` once for each mode that they match, with its name, in one scan.

    Each post gets the array of modes it matches, so adding a mode adds an expression, not a scan. With ``until``
    only posts in a mode's look-back window match it.
    """
    hits = F.array(*[
        F.when(mode_matches(m) if until is None else in_mode_window(m, until), F.lit(m["mode"])) for m in modes
    ]).cast("array<string>")
    return posts.withColumn("mode", F.explode(hits)).where(F.col("mode").isNotNull())


def search_modes(posts: DataFrame, modes: list[dict], until: datetime, last: bool = False) -> DataFrame:
    """Results of all ``modes`` run at ``until``, from one search: ``mode`` and the columns of a post.

    Only modes with a limit are ranked, and each map task keeps no more than the largest limit per mode. The matching
    posts are stored, as several steps go on from them and would each collapse all captures again.
    """
    found = distinct_posts_where(posts, reduce(or_, [in_mode_window(m, until) for m in modes]), last=last)
    hits = materialize(matched_modes(found, modes, until))
    limits = {m["mode"]: int(m["max_results"]) for m in modes if m.get("max_results") is not None}
    if not limits:
        return hits
    newest = Window.partitionBy("mode").orderBy(F.desc("created_at"), numeric_id().desc_nulls_last(), F.desc("id"))
    ranked = hits.where(F.col("mode").isin(*limits)).withColumn("_rank", F.row_number().over(newest))
    within = reduce(or_, [(F.col("mode") == m) & (F.col("_rank") <= n) for m, n in limits.items()])
    kept = ranked.where(F.col("_rank") <= max(limits.values())).where(within).drop("_rank")
    return hits.where(~F.col("mode").isin(*limits)).unionByName(kept)


def mode_hits_by_day(posts: DataFrame, modes: list[dict]) -> DataFrame:
    """Matching posts per mode and day."""
    found = matched_modes(distinct_posts(posts, ["id", "text", "lang", "created_at"]), modes)
    return found.groupBy("mode", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n_posts"))


def search_coverage(posts: DataFrame, returned: DataFrame, modes: list[dict]) -> DataFrame:
    """Per mode and day, how many matching posts there are and how many of them are in ``returned`` (mode, id, each once)."""
    found = matched_modes(posts, modes).select("mode", "id", F.to_date("created_at").alias("day"))
    joined = found.join(returned.withColumn("_hit", F.lit(1)), ["mode", "id"], "left")
    counts = joined.groupBy("mode", "day").agg(F.count("*").alias("n_matching"), F.count("_hit").alias("n_returned"))
    return counts.withColumn("coverage", F.col("n_returned") / F.col("n_matching"))


def brand_mentions_by_day(posts: DataFrame, term: str = "belvária") -> DataFrame:
    """Posts (and their distinct authors) mentioning ``term`` per day and language."""
    p = distinct_posts_where(posts, has_token("text", term), ["id", "author_id", "lang", "created_at"])
    return p.groupBy(F.to_date("created_at").alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("n_posts"), F.countDistinct("author_id").alias("n_authors")
    )


def hashtag_counts_by_day(posts: DataFrame) -> DataFrame:
    """Distinct posts per day and lower-cased hashtag."""
    p = distinct_posts_where(posts, F.col("text").contains("#"), ["id", "text", "created_at"])
    tags = p.select("id", F.to_date("created_at").alias("day"), F.explode(F.array_distinct(hashtags("text"))).alias("hashtag"))
    return tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))


def token_frequency_by_lang(posts: DataFrame) -> DataFrame:
    """Occurrences and posts per (language, token).

    Each post gives its tokens and, marked, its distinct tokens, so both
    counts come from one aggregation keyed by (lang, token). It combines common
    words before the shuffle and holds a row per word, not per word and post.
    """
    p = distinct_posts(posts, ["id", "text", "lang"]).select("lang", tokens("text").alias("_all"))
    counted = F.array(*[F.struct(c.alias("t"), F.lit(n).alias("n"), F.lit(1 - n).alias("p"))
                        for c, n in ((F.col("_all"), 1), (F.array_distinct("_all"), 0))])
    t = p.select("lang", F.inline(counted)).select("lang", "n", "p", F.explode("t").alias("token"))
    return t.groupBy("lang", "token").agg(F.sum("n").alias("occurrences"), F.sum("p").alias("n_posts"))


def word_associations(posts: DataFrame, term: str = "belvária") -> DataFrame:
    """How much commoner or rarer each token is in posts that mention ``term`` than in others of the same language.

    ``posts`` (text, lang) hold each post once; those without text don't count, and a token counts once per post. The score
    is the chi-square statistic of the two-by-two table of posts, negative for tokens that avoid the term; null if a margin is 0.
    Counts are combined before the shuffle, and the totals that they meet have one row per language.
    """
    words = posts.where(F.col("text").isNotNull()).select("lang", F.array_distinct(tokens("text")).alias("tokens"))
    words = words.withColumn("named", F.array_contains("tokens", term).cast("int"))
    totals = words.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_posts"), F.sum("named").alias("_named"))
    counts = words.select("lang", "named", F.explode("tokens").alias("token")).where(F.col("token") != term).groupBy("lang", "token").agg(
        F.sum("named").alias("n_with"), F.sum(1 - F.col("named")).alias("n_without"))
    table = counts.join(totals, F.col("lang").eqNullSafe(F.col("_lang")))

    whole = "decimal(18,0)"  # products of two counts stay exact
    a, b = F.col("n_with").cast(whole), F.col("n_without").cast(whole)
    c, d = (F.col("_named") - F.col("n_with")).cast(whole), (F.col("_posts") - F.col("_named") - F.col("n_without")).cast(whole)
    lean = (a * d - b * c).cast("double")
    margins = [(x + y).cast("double") for x, y in ((a, b), (c, d), (a, c), (b, d))]
    score = F.try_divide(F.col("_posts") * lean * F.abs(lean), reduce(mul, margins))
    return table.select("lang", "token", "n_with", "n_without", score.alias("score"))


def capture_latency_by_day(posts: DataFrame) -> DataFrame:
    """Per day written: posts, nearest-rank p50/p95 and max of capture latency (s)."""
    first = posts.groupBy("id").agg(F.min("ingested_at").alias("_ing"), F.min("created_at").alias("created_at"))
    lat = first.select(F.to_date("created_at").alias("day"), whole_seconds_between("created_at", "_ing").alias("_lat"))
    return lat.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _lat)").cast("bigint").alias("p50_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _lat)").cast("bigint").alias("p95_s"),
        F.max("_lat").alias("max_s"),
    )


def duplicate_captures(posts: DataFrame) -> DataFrame:
    """Posts captured more than once: captures, distinct capture times, first and last."""
    g = posts.groupBy("id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.countDistinct("ingested_at").alias("distinct_captures"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return g.where(F.col("captures") >= 2)


def latest_n_per_lang(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest posts per language tag (null included).

    ``row_number() <= n`` is planned with a window group limit: each map task
    keeps only its own top ``n`` per language before the shuffle, so the
    dominant language never sends its whole volume to one task.
    """
    p = distinct_posts(posts, ["id", "lang", "created_at"])
    w = Window.partitionBy("lang").orderBy(F.desc("created_at"), numeric_id().desc_nulls_last(), F.desc("id"))
    return p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "lang", "id", "created_at", F.col("rank").cast("int")
    )


def posts_missing_author(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Posts whose author_id is null or matches no profile."""
    p = distinct_posts(posts, ["id", "author_id"])
    known = users.select(F.col("id").alias("author_id")).distinct()
    no_author = p.where(F.col("author_id").isNull()).withColumn("reason", F.lit("no_author"))
    unknown = p.where(F.col("author_id").isNotNull()).join(known, "author_id", "left_anti").withColumn(
        "reason", F.lit("unknown_author")
    )
    return no_author.unionByName(unknown).select("id", "author_id", "reason")


def competition_rank(df: DataFrame, score: str) -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly larger ``score``.

    Rows are counted per score value (few distinct values), the counts are
    accumulated over the score order, and joined back: no single task ever
    holds all rows.
    """
    per = df.groupBy(score).agg(F.count(F.lit(1)).alias("_k"))
    above = F.coalesce(
        F.sum("_k").over(Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranks = per.select(score, (above + 1).cast("int").alias("rank"))
    return df.join(ranks, score)


def top_authors(posts: DataFrame, users: DataFrame, term: str = "belvária", k: int = 20) -> DataFrame:
    """Authors ranked by distinct posts mentioning ``term``; top ``k`` with ties."""
    p = distinct_posts_where(posts, has_token("text", term) & F.col("author_id").isNotNull(), ["id", "author_id"])
    per_author = p.groupBy("author_id").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = competition_rank(per_author, "n_posts").where(F.col("rank") <= k)
    named = author_names(ranked, users, field="username")
    return named.select("author_id", "n_posts", "rank", "username")


def profile_history(users: DataFrame) -> DataFrame:
    """Validity intervals of each user's profile, one row per change.

    Snapshots are compared with the one just before (nulls equal); a kept
    snapshot is valid until the next kept one.
    """
    s = users.dropDuplicates(["id", "observed_at"])
    w = Window.partitionBy("id").orderBy("observed_at")
    changed = F.lit(False)
    for c in PROFILE_FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    kept = s.withColumn("_first", F.row_number().over(w) == 1).withColumn("_chg", changed).where(
        F.col("_first") | F.col("_chg")
    )
    nxt = F.lead("observed_at").over(Window.partitionBy("id").orderBy("observed_at"))
    return kept.select(
        "id", F.col("observed_at").alias("valid_from"), nxt.alias("valid_to"), *PROFILE_FIELDS
    ).withColumn("is_current", F.col("valid_to").isNull())


def name_mentions(posts: DataFrame, names: DataFrame, lead: int = 3) -> DataFrame:
    """Distinct (id, name) of ``posts`` (id, text) and the ``names`` (name, each once) whose tokens occur in the text side by side.

    Each run of up to ``lead`` tokens of a post is looked up among the beginnings of names, so the work grows with the
    posts and not with the number of names. Names of more tokens are then compared with the whole text.
    """
    words = names.select("name", tokens("name").alias("_words")).where(F.size("_words") > 0)
    words = words.select("name", F.array_join(F.slice("_words", 1, lead), " ").alias("_run"),
                         F.when(F.size("_words") > lead, F.array_join("_words", " ")).alias("_whole"))
    texts = posts.select("id", tokens("text").alias("_tokens")).where(F.size("_tokens") > 0)
    starts = F.sequence(F.lit(0), F.size("_tokens") - 1)  # runs that reach the end are shorter ones once more
    runs = F.flatten(F.array("_tokens", *[
        F.transform(starts, lambda i: F.concat_ws(" ", *[F.get("_tokens", i + k) for k in range(n)])) for n in range(2, lead + 1)]))
    # the few matches are read twice below; the runs of all posts are built once
    found = materialize(texts.select("id", F.explode(F.array_distinct(runs)).alias("_run")).join(words, "_run").select("id", "name", "_whole"))
    long = found.where("_whole IS NOT NULL").join(texts, "id").where(
        F.concat(F.lit(" "), F.array_join("_tokens", " "), F.lit(" ")).contains(F.concat(F.lit(" "), "_whole", F.lit(" "))))
    return found.where("_whole IS NULL").select("id", "name").unionByName(long.select("id", "name"))


def posts_naming_pairs(posts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (marca_key, linha_key, each pair once) with ``n_posts`` that name both and their distinct ``n_authors``.

    ``posts`` (id, author_id, text) hold each post once. Only names that occur in one post meet each other.
    """
    keys = ["marca_key", "linha_key"]
    names = pairs.select(F.explode(F.array(*keys)).alias("name")).distinct()
    named = name_mentions(posts, names).groupBy("id").agg(F.collect_set("name").alias("_names")).where(F.size("_names") > 0)
    both = named.select("id", "_names", F.explode("_names").alias("marca_key")).select("id", "marca_key", F.explode("_names").alias("linha_key"))
    sold = both.join(pairs.select(*keys), keys).join(posts.select("id", "author_id"), "id")
    counts = sold.groupBy(*keys).agg(F.count("*").alias("n_posts"), F.countDistinct("author_id").alias("n_authors"))
    return pairs.join(counts, keys, "left").na.fill(0, ["n_posts", "n_authors"])
