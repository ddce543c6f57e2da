"""Hard negatives: for each anchor and similar row of its own label, rows of other labels that are nearly as similar.

Vectors are rotated and stored as one-bit codes: the signs of the rotated vector, then those of what the
first code leaves over, and so on, each with its alignment (the length of the code's share). Popcounts of
two vectors' codes estimate their inner product; by Cauchy-Schwarz, what the codes leave over bounds the
error. Only pairs whose interval reaches the best rows found so far are scored, in integers, so results are exact.

The codes are a table in the shared checkpoint folder. Anchors are dealt to tasks, and each task streams that table
past its anchors: nothing but results is shuffled, and a task holds one block of rows and the best
rows of its anchors, whatever the size or skew of the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.sides import shared_folder
from martflow.llm.vectors import as_integers
from martflow.sources.tables import materialize

#: Codes of a stored row and of an anchor.
ROW_CODES, ANCHOR_CODES = 4, 8
#: Anchors that pass over the table together, and pairs compared at once.
ANCHORS, PAIRS = 512, 1 << 18
_FOUND = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def rotation(width: int, seed: int = 7) -> np.ndarray:
    """A random rotation of vectors of ``width`` components, filled up to whole 64-bit words."""
    size = -(-max(width, 1) // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0][:width]


@dataclass
class Codes:
    """Signs of ``n`` rows as (n, codes, words), their alignments (n, codes), lengths of the rows and of what is left over."""

    bits: np.ndarray
    aligned: np.ndarray
    length: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, turn: np.ndarray, codes: int) -> Codes:
        left = vectors @ turn
        length, bits, aligned = np.linalg.norm(left, axis=1), [], []
        for _ in range(codes):
            signs = left >= 0
            bits.append(np.packbits(signs, axis=1).view(np.uint64))
            aligned.append(np.abs(left).mean(axis=1))
            left = left - np.where(signs, 1, -1) * aligned[-1][:, None]
        return cls(np.stack(bits, 1), np.stack(aligned, 1).astype(np.float32), length, np.linalg.norm(left, axis=1))


def intervals(a: Codes, b: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each row of ``a`` with each row of ``b``."""
    size = np.float32(64 * a.bits.shape[2])
    guess = np.zeros((len(a.bits), len(b.bits)), np.float32)
    for k in range(b.bits.shape[1]):
        apart = np.zeros_like(guess)
        for j in range(a.bits.shape[1]):
            differ = np.bitwise_count(a.bits[:, j, None, 0] ^ b.bits[None, :, k, 0])
            for w in range(1, a.bits.shape[2]):
                differ = differ + np.bitwise_count(a.bits[:, j, None, w] ^ b.bits[None, :, k, w]).astype(np.uint32)
            apart += a.aligned[:, j, None] * differ
        guess += b.aligned[None, :, k] * (size * a.aligned.sum(axis=1)[:, None] - 2 * apart)
    # <a, b> - <a', b'> = <a, b - b'> + <a - a', b'>, and b' is at most as long as b and its rest together
    margin = np.outer(a.length, b.left) + np.outer(a.left, b.length + b.left)
    margin = (margin + 1e-5 * np.outer(a.length, b.length) + 1e-3).astype(np.float32)
    return guess - margin, guess + margin


@dataclass
class Best:
    """The ``most`` best (score, id) of each group; higher scores first, ties by smaller id."""

    groups: int
    most: int

    def __post_init__(self):
        self.group = self.score = self.id = np.zeros(0, np.int64)
        self.least = np.full(self.groups, -np.inf)  # what a row must reach to get in

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        order = order[rank < self.most]
        self.rank, self.group, self.score, self.id = rank[rank < self.most], group[rank < self.most], score[order], ids[order]
        full = self.rank == self.most - 1
        self.least[self.group[full]] = self.score[full]


def _scores(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Integer inner products of rows ``i`` of ``a`` with rows ``j`` of ``b``."""
    step = max(1, (1 << 21) // a.shape[1])
    parts = [np.einsum("nd,nd->n", a[i[s : s + step]], b[j[s : s + step]]) for s in range(0, len(i), step)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


@dataclass
class _Block:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes | None


def _search(anchors: _Block, blocks, positives: int, negatives: int, low: int, high: int) -> pa.RecordBatch:
    """Rows of the result for a few anchors; ``blocks()`` goes through all stored rows."""
    n = len(anchors.ids)
    near = Best(n, positives)
    for rows in blocks():
        _, upper = intervals(anchors.codes, rows.codes)
        fits = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids) & (upper >= near.least[:, None])
        i, j = np.nonzero(fits)
        near.add(i, _scores(anchors.vectors, rows.vectors, i, j), rows.ids[j])

    # each positive admits the scores from low % to high % of its own
    pairs = len(near.group)
    floor, ceiling = low * near.score, high * near.score
    slots = [np.flatnonzero(near.rank == p) for p in range(positives)] if pairs else []
    hard = Best(pairs, negatives)
    for rows in blocks() if pairs else ():
        lower, upper = intervals(anchors.codes, rows.codes)
        other = anchors.labels[:, None] != rows.labels
        wanted = np.zeros_like(other)
        for slot in slots:
            at, least = near.group[slot], np.maximum(floor[slot] / 100, hard.least[slot])
            wanted[at] |= (upper[at] >= least[:, None]) & (lower[at] <= ceiling[slot, None] / 100)
        i, j = np.nonzero(wanted & other)
        score = _scores(anchors.vectors, rows.vectors, i, j)
        found = []
        for slot in slots:
            pair = np.full(n, -1)
            pair[near.group[slot]] = slot
            pair = pair[i]
            fits = (pair >= 0) & (floor[pair] <= 100 * score) & (100 * score <= ceiling[pair]) & (score >= hard.least[pair])
            found.append((pair[fits], score[fits], rows.ids[j[fits]]))
        hard.add(*map(np.concatenate, zip(*found, strict=True)))
    pair = hard.group
    rank = hard.rank + 1 if len(pair) else pair
    columns = [anchors.ids[near.group[pair]], near.id[pair], rank.astype(np.int32), hard.id, near.score[pair], hard.score]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])


def mine(rows: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: float = 256.0, vec_id: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` best other rows of its label. For each, the ``negatives`` best rows of
    other labels are returned whose score is from ``low`` to ``high`` percent of the positive's. A score is the inner
    product of floor(``scale`` * x), components held within 2**28; ties go to the smaller id.

    ``rows`` holds finite vectors only (see ``vectors.finite``); shorter ones are filled up with zeros. Rows with a null id
    or label take no part. Rows that share an anchor's id are not its positives. An empty table gives no rows.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("v"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"))
    width = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    turn = spark.sparkContext.broadcast(rotation(width))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_integers(batch["v"], width, scale)
            codes = Codes.of(vectors, turn.value, ROW_CODES)
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (vectors.astype(np.int32), codes.bits, codes.aligned)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["anchor"], *packed, pa.array(codes.length), pa.array(codes.left)],
                                             ["id", "label", "anchor", "vector", "bits", "aligned", "length", "rest"])

    stored = "id bigint, label bigint, anchor boolean, vector binary, bits binary, aligned binary, length double, rest double"
    def unpack(batch: pa.RecordBatch) -> _Block:
        def wide(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(batch.num_rows, -1)

        bits = wide("bits", np.uint64).reshape(batch.num_rows, ROW_CODES, -1)
        codes = Codes(bits, wide("aligned", np.float32), batch["length"].to_numpy(), batch["rest"].to_numpy())
        return _Block(batch["id"].to_numpy(), batch["label"].to_numpy(), wide("vector", np.int32).astype(np.int64), codes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/codes")
        for batch in batches:
            for first in range(0, batch.num_rows, ANCHORS):
                part = batch.slice(first, ANCHORS)
                vectors = np.frombuffer(b"".join(part["vector"].to_pylist()), np.int32).reshape(-1, width).astype(np.int64)
                anchors = _Block(part["id"].to_numpy(), part["label"].to_numpy(), vectors, Codes.of(vectors, turn.value, ANCHOR_CODES))

                def blocks(size: int = max(256, PAIRS // part.num_rows)) -> Iterator[_Block]:
                    table = ds.dataset(root, filesystem=store, format="parquet")
                    for block in table.to_batches(batch_size=size, batch_readahead=2, fragment_readahead=1, use_threads=False):
                        if block.num_rows:
                            yield unpack(block)

                yield _search(anchors, blocks, positives, negatives, low, high)

    with shared_folder(spark, "hard-negatives") as folder:
        rows.mapInArrow(encode, stored).write.parquet(f"{folder}/codes")
        chosen = spark.read.schema(stored).parquet(f"{folder}/codes").where("anchor").select("id", "label", "vector")
        tasks = max(2 * spark.sparkContext.defaultParallelism, -(-chosen.count() // ANCHORS))
        return materialize(chosen.repartition(tasks, "id").mapInArrow(search, _FOUND))
