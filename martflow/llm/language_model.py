"""Code length of documents under prediction by partial matching.

Every byte of a text, white space included, and one end are coded after the bytes before them, across
word boundaries. Each context gives its symbols their training counts and escapes with its
number of distinct symbols; shorter contexts exclude the symbols that longer ones have offered.

The pretrained model adapts to each text: a byte with share p, seen n times after the i earlier
uses of its longest context in the same text, has the chance (n + adapt * p) / (i + adapt).

Texts never move. Each task reads its texts in groups and keeps each group, with its distinct windows (a context and its
symbol) and words, as a file in the shared checkpoint folder. Only sorted windows and their counts are sent, packed, to the
tasks that add them up; these send back one probability for each window a group asked for. So contexts keep their
length at every size. The files are deleted at the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.hashing import chunks, mix, word_hashes
from martflow.llm.sides import shared_folder
from martflow.sources.tables import materialize

#: Bytes of the longest context.
CONTEXT = 5
#: Stand before and after each text; UTF-8 has neither.
_BEFORE, _END = b"\xfe" * CONTEXT, b"\xff"
#: Text kept in one file, and text whose windows one task adds up.
_GROUP_BYTES, _OWNED_BYTES = 1 << 25, 1 << 24
_WORD = np.uint64(1 << 63)  # marks word hashes among keys; windows are not negative


def byte_windows(texts: list[bytes]) -> np.ndarray:
    """Each byte of each text, and its end, with the ``CONTEXT`` bytes before it as one number."""
    data = np.frombuffer(b"".join(_BEFORE + t + _END for t in texts), np.uint8)
    windows = np.zeros(max(0, len(data) - CONTEXT), np.int64)
    for i in range(CONTEXT + 1):
        windows <<= 8
        windows |= data[i : i + len(windows)]
    return windows if len(texts) == 1 else windows[data[CONTEXT:] != _BEFORE[0]]


def _word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(texts)
    return (hashes | _WORD).view(np.int64), bounds


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted values differs from the one before."""
    return np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of ``n`` of each."""
    order = np.argsort(keys, kind="stable")
    keys, first = keys[order], np.flatnonzero(_starts(keys[order]))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value among sorted keys, -1 if it is missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class Level:
    """Counts of all windows with contexts of one length, and the sum and number of symbols of each context."""

    windows: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.first = np.flatnonzero(_starts(self.windows >> 8))
        self.contexts = self.windows[self.first] >> 8
        self.totals = np.add.reduceat(self.counts, self.first) if len(self.first) else self.counts
        self.kinds = np.diff(np.append(self.first, len(self.windows)))


def levels(windows: np.ndarray, counts: np.ndarray, lengths: range) -> list[Level]:
    """One level for each length of context."""
    return [Level(*_summed(windows & ((1 << 8 * (k + 1)) - 1), counts)) for k in lengths]


def chances(model: list[Level], wanted: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each window after the others; ``model`` starts at no context."""
    result, left, longer = np.ones(len(wanted)), np.arange(len(wanted)), np.full(len(wanted), -1)
    for k in range(len(model) - 1, -1, -1):
        level, mask = model[k], (1 << 8 * (k + 1)) - 1
        window = wanted[left] & mask
        context, found = _places(level.contexts, window >> 8), _places(level.windows, window)
        known = context >= 0
        at, context, hit = left[known], context[known], found[known]
        total, kinds, before = level.totals[context], level.kinds[context], longer[at]
        if (before >= 0).any():  # leave out what the longer context has offered
            above = model[k + 1]
            offered = np.add.reduceat(level.counts[_places(level.windows, above.windows & mask)], above.first)
            total = np.where(before >= 0, total - offered[before], total)
            kinds = np.where(before >= 0, kinds - above.kinds[before], kinds)
        some = kinds > 0
        result[at[some]] *= np.where(hit >= 0, level.counts[hit], kinds)[some] / (total + kinds)[some]
        longer[at] = context
        left = left[found < 0]
    result[left] /= 256 - len(model[0].windows)
    return result


def adapted(windows: np.ndarray, keys: np.ndarray, chance: np.ndarray, adapt: float) -> float:
    """Log10 probability of one text, given its windows and the pretrained chance of each key."""
    windows = np.sort(windows)
    at, new = np.arange(len(windows)), _starts(windows)
    p = chance[np.searchsorted(keys, windows[new])][np.cumsum(new) - 1]
    seen = at - np.maximum.accumulate(np.where(new, at, 0))
    used = at - np.maximum.accumulate(np.where(_starts(windows >> 8), at, 0))
    return float(np.log10((seen + adapt * p) / (used + adapt)).sum())


def pack(values: np.ndarray) -> bytes:
    """Numbers compressed; first bytes stand together, then second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def distinct_keys(texts: list[str | None], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows and words of some texts in order, with their uses in the texts to learn from."""
    found = []
    for wanted in (True, False):
        for _, run in chunks([t for t, own in zip(texts, learn, strict=True) if own == wanted], 1 << 22):
            for keys in (byte_windows(run), _word_keys(run)[0]):
                keys = np.sort(keys)
                first = np.flatnonzero(_starts(keys))
                found.append((keys[first], np.diff(np.append(first, len(keys))) * wanted))
    return _summed(*map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 2


def owners(keys: np.ndarray, tasks: int) -> np.ndarray:
    """The task that adds up each key: words by themselves, windows with all others that share the last two bytes of context."""
    recent = np.where(keys < 0, keys, (keys >> 8) & 0xFFFF).astype(np.uint64)
    return (mix(recent) % np.uint64(tasks)).astype(np.int64)


def answer(asked: list[tuple[np.ndarray, np.ndarray]], short: list[Level]) -> tuple[list[np.ndarray], int]:
    """For each group's keys and counts: the probability of each window and the count of each word. Also how many words are known."""
    keys, n = _summed(*map(np.concatenate, zip(*asked, strict=True)))
    split = np.searchsorted(keys, 0)  # words are negative
    windows, seen = keys[split:], n[split:] > 0
    model = short + levels(windows[seen], n[split:][seen], range(2, CONTEXT + 1))
    values = np.concatenate((n[:split].astype(np.float32), chances(model, windows).astype(np.float32)))
    return [values[np.searchsorted(keys, own)] for own, _ in asked], int(np.count_nonzero(n[:split]))


def short_levels(counts: np.ndarray) -> list[Level]:
    """Levels without context and with one byte of it, from the uses of all 65,536 pairs of bytes."""
    seen = np.flatnonzero(counts)
    return levels(seen, counts[seen], range(2))


def score_texts(docs: DataFrame, training: Column, *, doc_id: str = "doc_id", text: str = "text", adapt: float = 20.0) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each id.

    ``training`` marks the rows to learn from (null: not). ``score`` is the log10 probability of the
    whole text, byte by byte; ``base_score`` is that of its lower-cased words under single words with one
    added to each count. A null or empty text is its end alone. Rows that repeat an id, null included, are added up.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    size, ends = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learn")).first()
    spark, tasks = docs.sparkSession, max(64, size // _OWNED_BYTES)
    kind = rows.schema["id"].dataType.simpleString()

    with shared_folder(spark, "language-model") as folder:
        rows.mapInArrow(lambda batches: _ask(batches, folder, tasks), _ASKED).write.parquet(f"{folder}/asked")
        asked = spark.read.schema(_ASKED).parquet(f"{folder}/asked")
        pairs = asked.select("keys", "counts").mapInArrow(_pairs, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(1 << 16, np.int64)  # whatever the input
        counts[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
        short = spark.sparkContext.broadcast(short_levels(counts))

        def reply(table: pa.Table) -> pa.Table:
            values, known = answer([(np.cumsum(unpack(k, np.int64)), unpack(c, np.int32).astype(np.int64))
                                    for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist(), strict=True)], short.value)
            first = [known, *[0] * (len(values) - 1)]
            return pa.table({"texts": table["texts"], "owner": table["owner"], "known": pa.array(first, pa.int64()), "answers": pa.array(map(pack, values), pa.binary())})

        # explicit numbers of partitions: each packed row stands for much work
        dealt = asked.repartition(min(tasks, 4096), "owner").groupBy("owner")
        dealt.applyInArrow(reply, "texts string, owner bigint, known bigint, answers binary").write.parquet(f"{folder}/answers")
        answers = spark.read.parquet(f"{folder}/answers")
        tokens = asked.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0] + ends
        distinct = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0] + (ends > 0)

        def score(table: pa.Table) -> pa.Table:
            return _score(table, folder, ends, tokens + distinct + 1, adapt)

        groups = max(1, asked.select("texts").distinct().count())
        scored = answers.repartition(min(groups, 100_000), "texts").groupBy("texts").applyInArrow(
            score, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
        return materialize(scored.groupBy(F.col("id").alias(doc_id)).agg(
            F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"), F.sum("score").alias("score")))


_ASKED = "texts string, owner bigint, keys binary, counts binary, words bigint"


def _ask(batches: Iterator[pa.RecordBatch], folder: str, tasks: int) -> Iterator[pa.RecordBatch]:
    """Keep texts in groups as files; for each group and owner, the group's keys and counts. ``words`` counts uses of words."""
    store, root = fs.FileSystem.from_uri(folder)

    def keep(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table, name = pa.Table.from_batches(held), uuid.uuid4().hex
        keys, n = distinct_keys(table["text"].to_pylist(), table["learn"].to_numpy())
        owner = owners(keys, tasks)
        order = np.argsort(owner, kind="stable")
        keys, n, owner = keys[order], n[order], owner[order]
        first = np.flatnonzero(_starts(owner))
        steps = [np.diff(k, prepend=0) for k in np.split(keys, first[1:])]
        packed = [pack(s) for s in steps]
        with store.open_output_stream(f"{root}/{name}.texts", compression=None) as out:
            pq.write_table(table.select(["id", "text"]), out, compression="zstd", use_dictionary=False)
        with store.open_output_stream(f"{root}/{name}.keys", compression=None) as out:
            pq.write_table(pa.table({"owner": owner[first], "keys": pa.array(packed, pa.binary())}), out, compression="none")
        counts = [c.astype(np.int32) for c in np.split(n, first[1:])]
        words = np.add.reduceat(np.where(keys < 0, n, 0), first) if len(first) else first
        return pa.RecordBatch.from_arrays([pa.array([name] * len(first), pa.string()), pa.array(owner[first]), pa.array(packed, pa.binary()),
                                           pa.array([pack(c) for c in counts], pa.binary()), pa.array(words)], ["texts", "owner", "keys", "counts", "words"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _GROUP_BYTES:
            yield keep(held)
            held, size = [], 0
    if size:
        yield keep(held)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each pair of neighbouring bytes."""
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for packed, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            keys, n = np.cumsum(unpack(packed, np.int64)), unpack(counts, np.int32)
            total += np.bincount(keys[keys >= 0] & 0xFFFF, n[keys >= 0], 1 << 16).astype(np.int64)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["pair", "n"])


def _score(table: pa.Table, folder: str, ends: int, whole: int, adapt: float) -> pa.Table:
    """Scores of one group of texts, given the answers of all owners."""
    store, root = fs.FileSystem.from_uri(folder)
    name = f"{root}/{table['texts'][0].as_py()}"
    asked = pq.read_table(f"{name}.keys", filesystem=store)
    answers = dict(zip(table["owner"].to_pylist(), table["answers"].to_pylist(), strict=True))
    keys = np.concatenate([np.cumsum(unpack(k, np.int64)) for k in asked["keys"].to_pylist()])
    values = np.concatenate([unpack(answers[o], np.float32) for o in asked["owner"].to_pylist()]).astype(float)
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    split = np.searchsorted(keys, 0)
    texts = pq.read_table(f"{name}.texts", filesystem=store)
    n_tokens, n_known, base, scores = [], [], [], []
    for _, run in chunks(texts["text"].to_pylist(), 1 << 22):
        used, bounds = _word_keys(run)
        c = values[np.searchsorted(keys[:split], used)]
        for t, a, b in zip(run, bounds[:-1], bounds[1:], strict=True):
            n_tokens.append(b - a + 1)
            n_known.append(np.count_nonzero(c[a:b]) + (ends > 0))
            base.append(np.log10((np.append(c[a:b], ends) + 1) / whole).sum())
            scores.append(adapted(byte_windows([t]), keys[split:], values[split:], adapt))
    return pa.table({"id": texts["id"], "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                     "base_score": pa.array(base, pa.float64()), "score": pa.array(scores, pa.float64())})
