"""The text operators on small rows, against plain versions written here.

Card numbers, addresses, keys and insults below are made up for the tests."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.llm import (
    decontamination,
    importance,
    language_model,
    mixing,
    personal_data,
    quality_rules,
    secret_scan,
    similarity_join,
    toxicity,
    web_archive,
)

SCHEMA = "doc_id long, text string, source string, extra string"


def table(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def words(seed, n, vocabulary=5000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = [None, "", "one two", "One  two", "one two three"]
    for group in range(12):
        base = words(group, 40 + 12 * group)
        for copy in range(6):
            changed = list(base)
            for at in random.Random(group * 100 + copy).sample(range(len(base)), copy // 2 + group % 3):
                changed[at] = f"new{group}-{copy}-{at}"
            texts.append(" ".join(changed))
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = similarity_join.near_duplicate_groups(table(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), least[i]) for i, s in enumerate(sets)]


def test_near_duplicates_of_empty_table(spark):
    assert similarity_join.near_duplicate_groups(table(spark, []).limit(0)).count() == 0
    assert similarity_join.drop_near_duplicates(table(spark, ["a b", "a b", None])).count() == 2


def test_components_join_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    for few in (10, 1000):
        assert similarity_join.components(links, few=few).select("root").distinct().count() == 1


def test_leaks_are_found_in_place_and_in_blocks(spark):
    items = spark.createDataFrame([("q1", " ".join(words(1, 15))), ("q2", "Paris"), (None, None)], "item_id string, text string")
    quote = " ".join(words(1, 15)[2:13]).upper().replace(" ", ", ")
    docs = table(spark, [f"é! {quote} end", "in PARIS; yes", "comparison", None, ""])
    for chars in (10, 10_000):
        rows = [r["leak"] for r in decontamination.mark_leaks(docs, items, block_chars=chars).orderBy("doc_id").collect()]
        assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == [(13, 11, ["q1"]), (3, 1, ["q2"]), (1, 0, []), (0, 0, []), (0, 0, [])]
        assert (rows[0]["starts"], rows[0]["ends"]) == ([3], [3 + len(quote)])
    assert decontamination.drop_leaked(docs, items).columns == docs.columns


def test_personal_data_is_confirmed_and_masked(spark):
    docs = table(spark, ["write a@b.co or a@b", "ip 1.2.3.400 and 1.2.3.4", "card 4111 1111 1111 1111 or 4111111111111112",
                         "call +1 (555) 010-9999", "account DE89 3704 0044 0532 0130 00", "account DE88 3704 0044 0532 0130 00", None, ""])
    found = [[s["kind"] for s in r["personal"]] for r in personal_data.mark_personal_data(docs).orderBy("doc_id").collect()]
    assert found == [["email"], ["ip"], ["card"], ["phone"], ["iban"], [], [], []]
    masked = [r["text"] for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert masked[0] == "write [email] or a@b" and masked[3] == "call [phone]" and masked[6:] == [None, ""]


def test_secrets_follow_constants():
    spans = secret_scan.find_in_text('k = "zX9-qL2_vB7!mN4"\nclient_secret: k\nname = "plain words here"')
    assert [(s["kind"], s["start"]) for s in spans if not s["plain"]] == [("literal", 5)]
    assert secret_scan.find_in_text("password=short") == [] == secret_scan.find_in_text(None)


#: Assignments made up for the test: no value is a real credential.
SECRETS = [f'{name} = "{value}"' for name in secret_scan.SENSITIVE for value in ("Xk9$mQ2p", "q7Rt-Zw81_LmPx", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")]
ORDINARY = ['auth = "basic-v2"', 'auth_mode = "oauth2-pkce"', 'author = "Ann B. Smith-Jones 1984"', 'signature = "Kind regards"', "auth: Digest-SHA256",
            'password = "changeme"', 'credential_type = "service"', "Authorization: Basic authentication", 'signature_version = "v4"']


def test_every_sensitive_name_can_report():
    assert [t for t in SECRETS if not secret_scan.find_in_text(t)] == []
    assert [t for t in ORDINARY if any(not s["plain"] for s in secret_scan.find_in_text(t))] == []


@pytest.mark.parametrize("text", [
    "Authorization: Bearer {}", 'curl -H "Authorization: Bearer {}" x', '{{"Authorization": "Bearer {}"}}', 'k = "{}"\nauth = "Bearer " + k', "authorization=basic {}"])
def test_token_after_a_scheme_is_the_value(text):
    token = "eyJhbGc9.x_Y7-qLmZ2w.Kp4"  # made up for the test
    text = text.format(token)
    assert [text[s["start"] : s["end"]] for s in secret_scan.find_in_text(text)] == [token]


def test_long_secrets_and_names_are_read_in_linear_time():
    value = "".join(random.Random(1).choices("ABCDEFabcdef0123456789+/", k=50_000))  # made up for the test
    for name in ("private_key", "a" * 200 + "_credential"):
        assert [(s["start"], s["end"]) for s in secret_scan.find_in_text(f'{name} = "{value}"') if s["kind"] == "literal"] == [(len(name) + 4, len(name) + 50_004)]
    began = time.process_time()
    for part in ("a", "a=", "a = ", 'a="', "a='\"", "a+", "a=b+", "=\"'", " ", "a: "):
        secret_scan.find_in_text("x=" + part * 100_000)
    assert time.process_time() - began < 20


def test_quality_measures_and_binomial_tail(spark):
    text = "a b c a b c\nx # y\nx # y\n\n"
    row = table(spark, [text, None]).select(quality_rules.measure(F.col("text")).alias("m")).collect()
    assert row[0]["m"].asDict() | {"n_words": 12, "word_chars": 12, "n_symbols": 2, "n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 12} == row[0]["m"].asDict()
    assert set(row[1]["m"]) == {0}
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(50).cast("long"), F.lit(3).cast("long"), 0.1)).first()[0]
    assert tail == pytest.approx(sum(math.comb(50, i) * 0.1**i * 0.9 ** (50 - i) for i in range(4)))


def test_cutoffs_spare_good_texts(spark):
    rows = [(i, "en", {"good": 1}) for i in range(3000)]
    docs = spark.createDataFrame([(i, "en", "clean words " * 30 if i % 10 else "## $$ " * 60) for i, *_ in rows], "doc_id long, lang string, text string")
    measured = docs.select("doc_id", "lang", quality_rules.measure(F.col("text")).alias("measures"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    judged = quality_rules.judge(measured, quality_rules.learn_cutoffs(measured, labels))
    kept = judged.groupBy((F.col("doc_id") % 10 != 0).alias("good")).agg(F.avg((F.size("rejected_by") == 0).cast("int"))).collect()
    assert dict(map(tuple, kept))[False] == 0


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000), ("c", 0)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 20 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1.5 * 2010) and max(targets.values()) <= 2000
    docs = table(spark, ["x y", None, "z"] * 5, ["a", None, "b"] * 5)
    assert mixing.mix(docs).columns == docs.columns


def test_toxic_words_are_learned(spark):
    r = random.Random(3)
    texts = [" ".join(["".join(r.choices(["ka", "lo", "mi", "ren", "sut"], k=r.randint(1, 6))) for _ in range(60)] + ["blorgface"] * (i % 5 == 0)) for i in range(400)]
    model = toxicity.fit(texts, [int(i % 5 == 0) for i in range(400)])
    rows = toxicity.score_toxicity(table(spark, ["a blorgface there", "a friend there", "", None]), model).orderBy("doc_id").collect()
    assert rows[0]["toxicity"] > 0.3 > rows[1]["toxicity"] and rows[2]["toxicity"] == rows[3]["toxicity"]


def test_only_near_copies_are_left_out_of_training():
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdefghijklmnop", k=10)) for _ in range(150)]
    texts = [r.sample(vocabulary, 40) for _ in range(300)]  # any two share a quarter of their words at most, or little more
    copies = [[*t[:36], *r.sample(vocabulary, 4)] for t in texts[:50]]
    model = toxicity.fit([" ".join(t) for t in texts + copies], [i % 2 for i in range(350)])
    assert model.texts == (150, 150)


def test_resampling_prefers_the_target(spark):
    docs = table(spark, [" ".join(words(i, 50, 50)) if i % 2 else "junk " * 50 for i in range(100)] + [None])
    rows = importance.resample(docs, F.col("doc_id") % 2 == 1, share=0.5).collect()
    kept = [r["doc_id"] for r in rows if r["sample"]["kept"]]
    assert len(rows) == 101 and len(kept) == 50 and sum(i % 2 for i in kept) > 45


def test_pages_come_back_from_archives(spark):
    html = "<p>é</p>" * 30
    pages = spark.createDataFrame([(3, "http://b.org/x", html), (1, "http://a.b.org/", html), (2, None, None), (2, None, None), (4, "x", "s")], "page_id long, url string, html string")
    folder = web_archive.new_folder(spark)
    captures = web_archive.write_archives(web_archive.find_copies(pages), folder)
    back = web_archive.read_captures(captures, web_archive.build_index(captures, folder), folder).collect()
    got = sorted((r["headers"]["WARC-Record-ID"], r["headers"]["WARC-Type"], bytes(r["payload"]).decode()) for r in back)
    assert got == [("<urn:page:1>", "response", html), ("<urn:page:2>", "response", ""), ("<urn:page:2>", "response", ""),
                   ("<urn:page:3>", "revisit", ""), ("<urn:page:4>", "response", "s")]


def test_language_model_counts_and_probabilities(spark):
    docs = table(spark, ["the cat", "The dog", "the bird", None])
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") < 2).collect()}
    assert (rows[2]["n_tokens"], rows[2]["n_known"], rows[2]["train_tokens"]) == (3, 2, 6)
    assert rows[2]["base_score"] == pytest.approx(math.log10(3 * 1 * 3 / 11**3))
    model = language_model.levels(language_model.byte_windows([b"abab", b"acab"]), np.ones(10, int), range(language_model.CONTEXT + 1))
    before = int(language_model.byte_windows([b"a"])[1]) >> 8 << 8
    assert language_model.chances(model, before + np.arange(256)).sum() == pytest.approx(1)


def test_order_of_words_changes_the_score(spark):
    docs = table(spark, ["the cat sat on the mat"] * 9 + ["the cat sat on the mat", "mat the on sat cat the"])
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") < 9).collect()}
    assert rows[9]["score"] > rows[10]["score"] + 3 and rows[9]["base_score"] == pytest.approx(rows[10]["base_score"])


def plain_chance(texts, window):
    """Prediction by partial matching as written down, for one window of bytes."""
    seen, chance, offered = language_model.byte_windows(texts).tolist(), 1.0, set()
    for k in range(language_model.CONTEXT, -1, -1):
        mask = (1 << 8 * k) - 1
        counts = Counter(w & 255 for w in seen if (w >> 8) & mask == (window >> 8) & mask and w & 255 not in offered)
        if window & 255 in counts:
            return chance * counts[window & 255] / (counts.total() + len(counts))
        if counts:
            chance *= len(counts) / (counts.total() + len(counts))
        offered |= set(counts)
    return chance / (256 - len(offered))


def test_contexts_keep_their_length_and_count_every_use():
    texts = [" ".join(words(i, 30, 40)) for i in range(12)]
    learn, found = np.arange(13) < 12, []
    for groups in (1, 5):
        asked = [language_model.distinct_keys([*texts, "w3 w5 other w7"][g::groups], learn[g::groups]) for g in range(groups)]
        assert sum(n[keys < 0].sum() for keys, n in asked) == 12 * 30
        pairs = sum(np.bincount(keys[keys >= 0] & 0xFFFF, n[keys >= 0], 1 << 16) for keys, n in asked).astype(int)
        values, known = language_model.answer(asked, language_model.short_levels(pairs))
        assert known == len({w for t in texts for w in t.split()})
        found.append({k: v for (keys, _), own in zip(asked, values, strict=True) for k, v in zip(keys.tolist(), own.tolist(), strict=True) if k >= 0})
    assert found[0] == pytest.approx(found[1])
    data = [t.encode() for t in texts]
    assert found[0] == pytest.approx({w: plain_chance(data, w) for w in found[0]})


def test_packed_numbers_come_back():
    for numbers in (np.array([], np.int64), np.arange(-5, 9999), np.array([1.5, 0.25], np.float32)):
        assert (language_model.unpack(language_model.pack(numbers), numbers.dtype) == numbers).all()


def test_parities_rule_out_no_similar_pair():
    rng = np.random.default_rng(5)
    sets = []
    for size in (1, 4, 9, 10, 64, 70, 300, 1000):
        base = rng.integers(0, 2**64, size, dtype=np.uint64)
        for changed in (0, 1, size // 9, size // 5, size // 2):
            own = base.copy()
            own[:changed] = rng.integers(0, 2**64, changed, dtype=np.uint64)
            sets += [np.unique(own), np.unique(own[size // 6 :])]
    similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
               if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
    links = similarity_join.possible_links(np.array([len(s) for s in sets]), [similarity_join.parities(s) for s in sets])
    nodes, roots = similarity_join.forest(*np.array(links).T)
    root = dict(zip(nodes.tolist(), roots.tolist(), strict=True))
    assert len(similar) > 50
    assert all(root[i] == root[j] for i, j in similar)
    assert len(set(roots.tolist())) >= 8  # sets drawn apart stay apart
