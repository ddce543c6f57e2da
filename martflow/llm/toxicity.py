"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled text: one from pieces of words that toxic
documents hold more often than ordinary ones, one from frequent pieces of ordinary text. Each
word of a document is a window. It is compressed with both, and the difference of the lengths
says which text it resembles. The difference from which a window counts as toxic is calibrated
on the training texts, and so is the probability for each number of toxic windows.

Words are short, so two things make single matches visible in the length: letters are written
with two bytes each, and a fixed carrier, which both dictionaries hold, precedes every window.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.hashing import mix

_CARRIER = bytes(range(1, 32))
_WORD = re.compile(r"[^\W\d_]+")
_MOST = 24  # differences are kept within this many bytes
_FACTORS = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)  # one min-hash each
LEVELS = 8  # numbers of toxic windows told apart, the last standing for more


@dataclass(frozen=True)
class Model:
    """Dictionary contents, the bytes saved from which a window counts as toxic, the probability for each
    number of such windows, and how many ordinary and toxic texts trained it, near copies left out."""

    toxic: bytes
    ordinary: bytes
    least: int
    chance: tuple[float, ...]
    texts: tuple[int, int]


def windows_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _written(window: str) -> bytes:
    return window.encode("utf-16-le", "surrogatepass")


@functools.lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=17, search_log=6, min_match=3, target_length=999,
        strategy=zstandard.STRATEGY_BTULTRA, write_content_size=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(content + _CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@functools.lru_cache(maxsize=4)
def _runs(content: bytes) -> frozenset[str]:
    """All runs of four characters of a dictionary."""
    text = content.decode("utf-16-le", "surrogatepass")
    return frozenset(text[i : i + 4] for i in range(len(text) - 3))


def difference(model: Model, window: str) -> int:
    """Bytes that the toxic dictionary saves over the ordinary one, from -_MOST to _MOST. A window
    that shares no four characters in a row with the toxic one saves none and is not compressed."""
    padded, runs = f" {window} ", _runs(model.toxic)
    if not any(padded[i : i + 4] in runs for i in range(len(padded) - 3)):
        return 0
    data = _CARRIER + _written(padded)
    saved = len(_compressor(model.ordinary).compress(data)) - len(_compressor(model.toxic).compress(data))
    return max(-_MOST, min(_MOST, saved))


def _pieces(windows: set[str]) -> set[str]:
    """Whole words of four letters or more, and beginnings of longer ones."""
    return {f" {w} " for w in windows if len(w) > 3} | {f" {w[:n]}" for w in windows for n in (5, 6, 7) if len(w) > n}


def _distinct_texts(texts: Sequence[str | None], labels: Sequence[int]) -> Iterator[tuple[set[str], int]]:
    """Windows of each text, without near copies, whose shared words would pass for typical ones. A near copy
    shares half of all long words with a text before it; min-hashes find the texts to compare."""
    kept, signatures = [], np.empty((len(texts), len(_FACTORS)), np.uint64)
    for text, label in zip(texts, labels, strict=True):
        windows = windows_of(text)
        if not windows:
            continue
        long = {w for w in windows if len(w) > 8} or windows
        hashes = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in long], np.uint64)
        signature = mix(hashes[:, None] * _FACTORS).min(axis=0)
        # at half of the words in common, 32 of 64 agree on average and fewer than 16 almost never
        similar = np.flatnonzero((signatures[: len(kept)] == signature).sum(axis=1) >= len(_FACTORS) // 4)
        if not any(2 * len(long & kept[i]) >= len(long | kept[i]) for i in similar):
            signatures[len(kept)] = signature
            kept.append(long)
            yield windows, label


def fit(texts: Sequence[str | None], labels: Sequence[int], shares: tuple[float, float] | None = None,
        toxic_bytes: int = 16_384, ordinary_pieces: int = 3_000) -> Model:
    """Train on texts labelled 0 or 1. ``shares`` are those of the labels where the model will be
    used, if the sample has others. Without any text that has words, every score is 0."""
    known = list(_distinct_texts(texts, labels))
    if not known:
        return Model(_written(""), _written(""), 1, (0.0,) * LEVELS, (0, 0))
    size, seen = Counter(y for _, y in known), {0: Counter(), 1: Counter()}
    for windows, label in known:
        seen[label].update(_pieces(windows))

    def typical(piece: str) -> float:  # standard errors between the document shares
        a, b = seen[1][piece], seen[0][piece]
        n, m = max(size[1], 1), max(size[0], 1)
        return (a / n - b / m) / math.sqrt((a + b + 1) / (n + m) * (1 / n + 1 / m))

    scored = sorted((-typical(p), p) for p, n in seen[1].items() if n >= 3)
    toxic = [p for z, p in scored if z < -6]
    left = set(toxic)
    frequent = sorted(seen[0].items(), key=lambda x: (-x[1], x[0]))[: ordinary_pieces + len(toxic)]
    # zstandard finds what stands last in a dictionary at the least cost
    content = "".join(reversed(toxic))[-toxic_bytes // 2 :]
    ordinary = "".join(p for p, _ in reversed(frequent) if p not in left)
    model = Model(_written(content), _written(ordinary), 0, (), (size[0], size[1]))

    cached = functools.cache(lambda w: difference(model, w) + _MOST)
    y = np.array([label for _, label in known], int)
    saved = np.array([np.bincount([cached(w) for w in windows], minlength=2 * _MOST + 1) for windows, _ in known]).reshape(len(y), -1)
    shares = shares or (1 - y.mean(), y.mean())
    best: tuple[float, Model] | None = None
    for least in range(1, _MOST):
        marked = np.minimum(saved[:, least + _MOST :].sum(axis=1), LEVELS - 1)
        of = [np.bincount(marked[y == label], minlength=LEVELS) for label in (0, 1)]
        toxic_share, ordinary_share = (shares[k] * (of[k] + shares[k]) / (of[k].sum() + LEVELS * shares[k] + 1e-9) for k in (1, 0))
        chance = np.maximum.accumulate(toxic_share / (toxic_share + ordinary_share + 1e-12))
        loss = -sum(shares[k] * np.log(np.clip(chance if k else 1 - chance, 1e-6, 1)) @ of[k] / max(of[k].sum(), 1) for k in (0, 1))
        if best is None or loss < best[0]:
            best = loss, Model(model.toxic, model.ordinary, least, tuple(chance.tolist()), model.texts)
    return best[1]


def fit_on(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
           sample_rows: int = 2_500) -> Model:
    """Train on labelled documents: at most ``sample_rows`` of each label, chosen by a hash of the id.

    Rows of ``labels`` without an id or a label of 0 or 1 are passed over.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_y"))
    count = {r["_y"]: r["n"] for r in known.groupBy("_y").agg(F.count("*").alias("n")).collect()}
    total = max(1, sum(count.values()))
    picked = [known.where(F.col("_y") == y).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows) for y in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    rows = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "_id").toPandas().sort_values(["_id", "_text"])
    return fit(rows["_text"].tolist(), rows["_y"].tolist(), (count.get(0, 0) / total, count.get(1, 0) / total))


@functools.lru_cache(maxsize=1)
def _marker(model: Model) -> Callable[[str], bool]:
    """Whether a window counts as toxic; answers are kept for the later tasks of the same process."""
    return functools.lru_cache(500_000)(lambda w: difference(model, w) >= model.least)


def score_toxicity(docs: DataFrame, model: Model, *, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in column ``into`` (replaced if
    there is one). A null or empty text gets that of a text without any toxic window."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        counts = _marker(model)
        for texts in batches:
            marked = [sum(map(counts, windows_of(t))) for t in texts.to_pylist()]
            yield pa.array([model.chance[min(n, LEVELS - 1)] for n in marked], pa.float64())

    return docs.withColumn(into, F.arrow_udf(score, "double")(F.col(text)))
