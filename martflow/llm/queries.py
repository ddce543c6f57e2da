"""The operators applied to the tables of one data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document or page, with
compact columns derived from what the operator finds."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (
    decontamination,
    html_text,
    importance,
    language_model,
    mixing,
    personal_data,
    quality_rules,
    secret_scan,
    similarity_join,
    toxicity,
    vector_codes,
    web_archive,
)
from martflow.llm.sides import send_if_small
from martflow.llm.vectors import finite
from martflow.sources.landing import read_landed
from martflow.sources.tables import materialize


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def _digest(spans: str) -> Column:
    return F.sha2(_listed(F.filter(spans, lambda s: s["plain"])), 256).alias("base_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark's questions and answers."""
    docs, items = read_landed(spark, data_dir, "documents"), read_landed(spark, data_dir, "benchmark")
    leak = decontamination.mark_leaks(docs.select("doc_id", "text"), items)
    ids = F.col("leak.items")
    return leak.select(
        "doc_id", "leak.n_words", "leak.n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    docs = read_landed(spark, data_dir, "documents")
    found = personal_data.mark_personal_data(docs.select("doc_id", "text")).select("doc_id", "personal")
    return found.select("doc_id", *[_count("personal", k) for k in ("email", "ip", "card", "phone")],
                        _digest("personal"), _listed(F.col("personal")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    docs, labels = read_landed(spark, data_dir, "documents"), read_landed(spark, data_dir, "labels")
    measured = materialize(docs.select("doc_id", "lang", quality_rules.measure(F.col("text")).alias("measures")))
    judged = quality_rules.judge(measured, quality_rules.learn_cutoffs(measured, labels))
    failed = (F.col("measures.n_words") < 50) | (100 * F.col("measures.n_repeat_words") > 50 * F.col("measures.n_words"))
    return judged.select(
        "doc_id", *[f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by",
    )


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix at target weights takes."""
    docs = mixing.mix_rates(read_landed(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return docs.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all spans."""
    docs = read_landed(spark, data_dir, "documents")
    found = secret_scan.mark_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    return found.select("doc_id", *[_count("secrets", k) for k in ("assign", "access", "hex")],
                        _digest("secrets"), _listed(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and near-duplicate group of each document."""
    return similarity_join.near_duplicate_groups(read_landed(spark, data_dir, "documents"))


def _held_out(folds: int) -> Column:
    """Whether a document is kept from training, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is kept from training."""
    docs, labels = read_landed(spark, data_dir, "documents").select("doc_id", "text"), read_landed(spark, data_dir, "labels")
    model = toxicity.fit_on(docs, labels.where(~_held_out(4)))
    scored = toxicity.score_toxicity(docs, model, into="score")
    return scored.select("doc_id", _held_out(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is in a sample that resembles those labelled good."""
    docs, labels = read_landed(spark, data_dir, "documents").select("doc_id", "text"), read_landed(spark, data_dir, "labels")
    good = importance.choose_targets(labels.where("quality = 1").select("doc_id")).withColumn("good", F.lit(True))
    sampled = importance.resample(docs.join(good, "doc_id", "left"), F.col("good"))
    return sampled.select("doc_id", "sample.log_weight", "sample.key", "sample.kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as read back from web archives through their index."""
    pages, folder = read_landed(spark, data_dir, "pages").select("page_id", "url", "html"), web_archive.new_folder(spark)
    captures = web_archive.write_archives(web_archive.find_copies(pages), folder)
    directory = web_archive.build_index(captures, folder)
    back = web_archive.read_captures(captures, directory, folder)

    def page(header: str) -> Column:
        return F.expr(f"try_cast(regexp_extract(headers['{header}'], '^<urn:page:(.*)>$', 1) as bigint)")

    response = F.col("headers")["WARC-Type"] == "response"
    digest = F.when(response, F.sha2("payload", 256)).otherwise(F.substring(F.col("headers")["WARC-Payload-Digest"], 8, 64))
    size = F.when(response, F.length("payload")).otherwise(F.col("headers")["X-Payload-Length"])
    return back.select(
        page("WARC-Record-ID").alias("page_id"), size.cast("long").alias("payload_bytes"), digest.alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document; a seventh of the documents is kept from training."""
    scored = language_model.score_texts(read_landed(spark, data_dir, "documents"), ~_held_out(7))
    return scored.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    pages = html_text.extract_text(read_landed(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each vector, with its error and that of all vectors of its label."""
    rows = read_landed(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    rows = rows.select("vec_id", "label", F.col("embedding").alias("vector"))
    books = vector_codes.learn_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(vector_codes.compress(rows, books).select("vec_id", "label", "compressed.*"))
    # a label's rows are spread over 16 keys, so that a common label doesn't land in one task
    spread = F.pmod(F.hash("vec_id"), F.lit(16))
    sums = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    sums = send_if_small(sums.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(15)))))
    joined = coded.withColumn("spread", spread).join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("spread") == F.col("place")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
