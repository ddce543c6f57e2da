"""Post search and post/profile reports over captured posts and profiles.

The configured searches live in the ``search_modes`` table (mode, terms,
lang, max_results, recent_days, target_table). A search never reads the
clock: the run time ``until`` is an argument, and the look-back window is
``[until - recent_days, until)``. Without the argument it is the midnight after the
newest captured post, so that a daily run moves on with the posts.
"""

from __future__ import annotations

import logging
from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.text import brand_key
from martflow.operators import posts as P
from martflow.operators import profiles
from martflow.operators import responses as R
from martflow.operators import sales as S
from martflow.plans.sales import trusted_sales
from martflow.sources import landing as L
from martflow.sources.tables import TableStore, materialize

log = logging.getLogger(__name__)

#: Results of all searches of a run, with the mode that found them.
ALL_RESULTS = "raw.search_results"

#: Built-in searches (terms, language, limit, look-back days, target table).
KEYWORDS_MODE = {"mode": "palavras", "terms": ["belvária", "maquiagem"], "lang": None, "max_results": None,
                 "recent_days": 7, "target_table": "raw.posts_words"}
LATEST_50_MODE = {"mode": "50", "terms": ["belvária"], "lang": None, "max_results": 50,
                  "recent_days": 7, "target_table": "raw.posts_latest_50"}
LANGUAGE_MODE = {"mode": "portugues", "terms": ["belvária"], "lang": "pt", "max_results": None,
                 "recent_days": 7, "target_table": "raw.posts_portuguese"}


def load_modes(spark: SparkSession, data_dir: str) -> list[dict]:
    """The configured search modes (a small configuration table)."""
    return [r.asDict() for r in L.search_modes(spark, data_dir).collect()]


def run_time(posts: DataFrame, until: datetime | None) -> datetime:
    """``until``, or the midnight after the newest of ``posts``; this reads their times alone."""
    if until is None:
        newest = posts.agg(F.max("created_at")).first()[0] or datetime(1970, 1, 1)
        until = datetime.combine(newest.date() + timedelta(days=1), time())
    return until


def run_mode(posts: DataFrame, users: DataFrame, mode: dict, until: datetime) -> DataFrame:
    """One search mode: (author_id, text, name) of the matching posts."""
    since, until = P.lookback(until, int(mode["recent_days"]))
    return P.search_with_names(
        posts, users, terms=list(mode["terms"]), lang=mode.get("lang"), since=since, until=until,
        limit=mode.get("max_results"),
    )


def _store_search(spark: SparkSession, data_dir: str, mode: dict, until: datetime | None,
                  store: TableStore | None) -> DataFrame:
    store = store or TableStore(spark)
    posts = L.social_posts(spark, data_dir)
    result = run_mode(posts, L.social_users(spark, data_dir), mode, run_time(posts, until))
    store.write(result, mode["target_table"], string_columns=["author_id"])
    return store.read(mode["target_table"])


def search_keywords(spark: SparkSession, data_dir: str, until: datetime | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Posts of the last seven days with both 'belvária' and 'maquiagem'."""
    return _store_search(spark, data_dir, KEYWORDS_MODE, until, store)


def search_latest_50(spark: SparkSession, data_dir: str, until: datetime | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """The fifty latest posts of the last seven days with 'belvária'."""
    return _store_search(spark, data_dir, LATEST_50_MODE, until, store)


def search_language(spark: SparkSession, data_dir: str, until: datetime | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Posts of the last seven days with 'belvária' tagged 'pt'."""
    return _store_search(spark, data_dir, LANGUAGE_MODE, until, store)


def search_mode_dispatch(spark: SparkSession, data_dir: str, mode: str = "palavras",
                         until: datetime | None = None, store: TableStore | None = None) -> DataFrame:
    """Run one configured mode by name and replace its target table.

    An unknown mode writes nothing, logs the bad name and returns no rows.
    """
    modes = {m["mode"]: m for m in load_modes(spark, data_dir)}
    if mode not in modes:
        log.error("unknown search mode %r; configured: %s", mode, sorted(modes))
        return spark.createDataFrame([], "author_id string, text string, name string")
    return _store_search(spark, data_dir, modes[mode], until, store)


def search_all_modes(spark: SparkSession, data_dir: str, until: datetime | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Run every configured mode for one run time in one search, write all target tables
    at once, and return all results stacked with the mode name."""
    store = store or TableStore(spark)
    posts, users, modes = L.social_posts(spark, data_dir), L.social_users(spark, data_dir), load_modes(spark, data_dir)
    if not modes:
        return spark.createDataFrame([], "mode string, author_id string, text string, name string")
    found = P.author_names(P.search_modes(posts, modes, run_time(posts, until)), users)
    staged = {ALL_RESULTS: store.stage(found.select("mode", "author_id", "text", "name"), ALL_RESULTS, string_columns=["author_id"])}
    results = store.read_staged(ALL_RESULTS, staged[ALL_RESULTS])
    for table in dict.fromkeys(m["target_table"] for m in modes):  # modes may share a table
        own = [m["mode"] for m in modes if m["target_table"] == table]
        staged[table] = store.stage(results.where(F.col("mode").isin(*own)).drop("mode"), table)
    store.publish(staged)
    return store.read(ALL_RESULTS)


def search_mode_run_time(spark: SparkSession, data_dir: str, until: datetime | None = None) -> DataFrame:
    """Posts that every configured search finds at one run time, as last captured, with their times and authors' names."""
    posts = L.social_posts(spark, data_dir)
    found = P.search_modes(posts, load_modes(spark, data_dir), run_time(posts, until), last=True)
    return P.author_names(found, L.social_users(spark, data_dir)).select("mode", "id", "created_at", "author_id", "text", "name")


def brand_word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that go with the brand belvária, or avoid it, per language tag."""
    return P.word_associations(profiles.last_captures(L.social_posts(spark, data_dir), "text", "lang"))


def mode_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per configured mode and day (window and limit ignored)."""
    return P.mode_hits_by_day(L.social_posts(spark, data_dir), load_modes(spark, data_dir))


def filter_keywords(spark: SparkSession, data_dir: str, terms: tuple[str, ...] = ("belvária", "maquiagem")) -> DataFrame:
    """Distinct posts containing every term as a whole token."""
    return P.search(L.social_posts(spark, data_dir), terms=list(terms)).select(*P.POST_COLUMNS)


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest profile snapshot."""
    return P.latest_profiles(L.social_users(spark, data_dir))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of profile changes per user."""
    return P.profile_history(L.social_users(spark, data_dir))


def posts_missing_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts without author or whose author has no profile."""
    return P.posts_missing_author(L.social_posts(spark, data_dir), L.social_users(spark, data_dir))


def top_authors_by_brand_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty authors (ties kept) by posts mentioning belvária."""
    return P.top_authors(L.social_posts(spark, data_dir), L.social_users(spark, data_dir))


def hashtag_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day and hashtag."""
    return P.hashtag_counts_by_day(L.social_posts(spark, data_dir))


def brand_mentions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning belvária per day and language."""
    return P.brand_mentions_by_day(L.social_posts(spark, data_dir))


def token_frequency_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences and posts per language."""
    return P.token_frequency_by_lang(L.social_posts(spark, data_dir))


def capture_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture latency percentiles per day written."""
    return P.capture_latency_by_day(L.social_posts(spark, data_dir))


def duplicate_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts captured more than once."""
    return P.duplicate_captures(L.social_posts(spark, data_dir))


def latest_n_per_lang(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten latest posts per language tag."""
    return P.latest_n_per_lang(L.social_posts(spark, data_dir), n)


def approx_distinct_authors_by_day(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct authors per day estimated with a mergeable HLL sketch.

    ``hll_sketch_agg`` (Apache DataSketches) keeps small days exact in its
    list/set modes and has a relative standard error of about
    1.04 / sqrt(2^lg_k) beyond them (0.8% at lg_k=14); sketches are built per
    partition and merged, so no day's authors are ever gathered in one place.
    """
    p = L.social_posts(spark, data_dir)
    sketch = p.groupBy(F.to_date("created_at").alias("day")).agg(F.hll_sketch_agg("author_id", lg_k).alias("_s"))
    return sketch.select("day", F.hll_sketch_estimate("_s").cast("double").alias("n_authors_est"))


def posts_with_profile_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with the name and handle its author had when writing it."""
    posts = profiles.last_captures(L.social_posts(spark, data_dir), "author_id", "created_at")
    return profiles.profiles_as_of(posts, L.social_users(spark, data_dir))


def account_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts over who mentions whom."""
    posts = profiles.last_captures(L.social_posts(spark, data_dir), "author_id", "text")
    return profiles.page_rank(profiles.mention_links(posts, L.social_users(spark, data_dir)))


def search_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the posts each configured search should find that its landed replies returned, per day."""
    posts = profiles.last_captures(L.social_posts(spark, data_dir), "text", "lang", "created_at")
    return P.search_coverage(posts, R.returned_ids(L.search_responses(spark, data_dir)), load_modes(spark, data_dir))


def sold_names_in_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that name a brand and a product line sold together, next to the units sold; spelling variants are folded."""
    sold = S.sales_by(trusted_sales(spark, data_dir), "marca", "linha")
    sold = sold.select(brand_key("marca").alias("marca_key"), brand_key("linha").alias("linha_key"), "qtd_venda")
    pairs = materialize(S.sales_by(sold.where("marca_key IS NOT NULL AND linha_key IS NOT NULL"), "marca_key", "linha_key"))
    posts = profiles.last_captures(L.social_posts(spark, data_dir), "author_id", "text").withColumn("text", brand_key("text"))
    return P.posts_naming_pairs(posts, pairs).select("marca_key", "linha_key", "n_posts", "n_authors", "qtd_venda")
