"""Quality rules whose cutoffs come with a guarantee.

Each rule measures one flaw of a text as a share from 0 to 1. A cutoff rejects texts at or
above it. Labelled good texts decide how low a cutoff may go: in every stratum (such as a
language) and for every rule, cutoffs are tried from the highest down, and a cutoff stands
only while the exact binomial test refutes, at its level, that it rejects more than
``false_rejection / rules`` of good texts. The search ends at the first cutoff that fails,
so one test level per rule and stratum suffices; levels are shared among all of them
(Bonferroni). With probability ``1 - error`` no stratum loses more than
``false_rejection`` of its good texts. A stratum with too few labels gets no cutoff.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martflow.llm.sides import send_if_small, unused
from martflow.llm.words import words
from martflow.sources.tables import materialize

#: Flaws that have cutoffs, as shares of the measures.
RULES = {
    "symbols": lambda s: s["n_symbols"] / (s["word_chars"] + 1),
    "capitals": lambda s: s["n_capital_words"] / (s["n_words"] + 1),
    "repeated_lines": lambda s: s["n_dup_lines"] / (s["n_lines"] + 1),
    "repeated_words": lambda s: s["n_repeat_words"] / (s["n_words"] + 1),
}
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 200


def _repeated_words(tokens: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more."""

    def repeated(placed: Column) -> Column:  # windows in order of hash, then place
        def twin(k: Column, window: Column) -> Column:
            return F.get(placed, k)["hash"].eqNullSafe(window["hash"])

        return F.transform(F.filter(placed, lambda w, k: twin(k - 1, w) | twin(k + 1, w)), lambda w: w["place"])

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        count = F.aggregate(
            F.sort_array(F.transform(F.array(placed), repeated)[0]), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return F.when(F.size(tokens) >= 3, F.transform(F.array(hashes), covered)[0]).otherwise(0)


def measure(text: Column) -> Column:
    """Measures of a text as a struct of longs; null counts as empty.

    ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an earlier one;
    ``n_repeat_words``: words in 3-word windows found twice or more;
    ``n_capital_words``: runs of two or more capitals.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))

    def of(parts: Column) -> Column:
        tokens, lines = parts["words"], parts["lines"]
        fields = {
            "n_words": F.size(tokens), "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines), "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(tokens), "n_capital_words": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in fields.items()])

    parts = F.struct(words(text).alias("words"), lines.alias("lines"))
    return F.transform(F.array(parts), of)[0]  # words and lines are made once and used many times


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``, summed in logarithms."""
    odds = math.log(p / (1 - p))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(a["sum"], term), F.least(a["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    first = n * math.log1p(-p)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda a: a["sum"]))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", stratum: str = "lang",
                  good: str = "quality", measures: str = "measures", false_rejection: float = 0.04,
                  error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs): per stratum a map from rule to its lowest safe cutoff, in steps.

    ``labels`` has ``doc_id`` and ``good`` (1 for good texts); an id labelled good once is
    good. All labelled rows of ``measured`` count; ids, strata and labels may be null (a null
    id matches nothing, null strata form one).
    """
    wanted = labels.groupBy(F.col(doc_id).alias("_id")).agg(F.max(good).alias("_good")).where("_good = 1")
    flaws = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.floor(share(F.col(measures)) * STEPS).alias("level")) for rule, share in RULES.items()
    ])).alias("flaw")
    rows = measured.select(F.col(doc_id).alias("_id"), F.col(stratum).alias("stratum"), F.col(measures).alias(measures))
    counts = rows.join(wanted, "_id", "left_semi").select("stratum", flaws).groupBy("stratum", "flaw.rule", "flaw.level").agg(F.count("*").alias("n"))
    # counts are at most rules x steps rows a stratum from here on
    every = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(STEPS + 1).cast("long"))).alias("cutoff")
    groups = counts.groupBy("stratum", "rule").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("at"))
    tests = F.count("*").over(W.partitionBy())
    downwards = W.partitionBy("stratum", "rule").orderBy(F.col("cutoff").desc())
    share = false_rejection / len(RULES)
    tried = (
        groups.withColumn("level_of_test", F.lit(error) / tests).select("*", every)
        .withColumn("lost", F.sum(F.coalesce(F.try_element_at("at", F.col("cutoff")), F.lit(0).cast("long"))).over(downwards))
        # above its expected number the tail is over a half, so no cutoff can stand there
        .withColumn("stands", F.when(F.col("lost") < F.col("total") * share, binomial_tail(F.col("total"), F.col("lost"), share) <= F.col("level_of_test")).otherwise(False))
        .withColumn("stands", F.min("stands").over(downwards))
    )
    lowest = tried.where("stands").groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return lowest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame, *, stratum: str = "lang", measures: str = "measures",
          into: str = "rejected_by") -> DataFrame:
    """``measured`` with the sorted names of the rules that reject each text in column ``into``
    (replaced if there is one); a stratum without cutoffs rejects nothing."""
    name, given = unused(measured, "_stratum"), unused(measured, "_cutoffs")
    side = send_if_small(materialize(cutoffs)).select(F.col("stratum").alias(name), F.col("cutoffs").alias(given))
    joined = measured.join(side, F.col(stratum).eqNullSafe(F.col(name)), "left")
    hit = [F.when(F.floor(share(F.col(measures)) * STEPS) >= F.try_element_at(given, F.lit(rule)), F.lit(rule)) for rule, share in sorted(RULES.items())]
    return joined.withColumn(into, F.array_compact(F.array(*hit))).drop(name, given)
