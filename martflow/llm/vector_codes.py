"""Vectors compressed to one byte per part.

Vectors are cut into equal parts, and each part position has a codebook of up to 256 entries. A part is stored
as the number of its nearest entry. Codebooks are learned by rounds of assigning and averaging, all in integers,
so that every run gives the same codes.

The distinct parts of a block of rows, in lexicographic order, are the leaves of a trie whose levels are the
dimensions. It is walked depth first: a node adds its own dimension to its parent's distances from all
entries, so parts with a common beginning share that work, and a part that many rows hold is compared once.
Rows never move: each task sends its sums of parts for each entry, whose number the codebooks bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.vectors import as_integers

ENTRIES = 256
#: Leaves whose distances are held at once.
LEAVES = 256


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance, ties to the lower entry. ``parts`` are distinct and
    in lexicographic order."""
    width = parts.shape[1]
    reach = 2 * max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.int32 if int(reach) ** 2 * width < 2**31 else np.int64
    parts, columns = parts.astype(kind), np.ascontiguousarray(entries.T.astype(kind))
    differs = parts[1:] != parts[:-1]
    #: The first dimension in which a leaf leaves the path of the one before it.
    forks = np.concatenate(([0], differs.argmax(axis=1))) if len(parts) else np.zeros(0, int)
    best, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    waiting = [(0, len(parts), 0, np.zeros((1, len(entries)), kind))] if len(parts) else []
    while waiting:
        first, end, depth, shared = waiting.pop()
        if end - first > LEAVES:
            children = np.append(first + np.flatnonzero(np.append(True, forks[first + 1 : end] <= depth)), end)
            later, a = [], 0
            while a < len(children) - 1:  # small neighbours go on together, a large child by itself
                b = max(a + 1, np.searchsorted(children, children[a] + LEAVES, "right") - 1)
                below = children[b] - children[a] > LEAVES
                step = (parts[children[a], depth] - columns[depth]) ** 2 if below else 0
                later.append((children[a], children[b], depth + below, shared + step))
                a = b
            waiting += reversed(later)
            continue
        nodes = np.zeros(1, int)  # first leaf of each node of the level above
        for level in range(depth, width):
            own = np.flatnonzero(np.append(True, forks[first + 1 : end] <= level))
            if len(own) > len(nodes):
                shared = shared[np.searchsorted(nodes, own, "right") - 1]
            step = parts[first + own, level][:, None] - columns[level]
            step *= step
            shared, nodes = shared + step, own
        best[first:end] = shared.argmin(axis=1)
        distance[first:end] = shared.min(axis=1)
    return best, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the place of each row among them, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.concatenate(([True], (ordered[1:] != ordered[:-1]).any(axis=1)))[: len(parts)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.diff(np.append(np.flatnonzero(new), len(parts)))


def learn_codebooks(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "vector", parts: int = 4, rounds: int = 4,
                    scale: float = 1024.0) -> np.ndarray:
    """Codebooks as integers of shape (parts, entries, dimensions of a part).

    ``vectors`` holds finite vectors only (see ``vectors.finite``). Components become floor(``scale`` * x), held within
    2**28; shorter vectors are filled up with zeros. The first entries are the parts of the 256 least ids (fewer, if
    there are fewer rows; equal ids by their vectors); an entry nearest to no part stays as it is. An empty table gives no entries.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("v"))
    width = max(1, -(-(rows.agg(F.max(F.size("v"))).first()[0] or 0) // parts))
    first = rows.orderBy("id", "v").limit(ENTRIES).select("v").toArrow()["v"]
    books = as_integers(first, parts * width, scale).reshape(-1, parts, width).transpose(1, 0, 2)

    for _ in range(rounds if len(first) else 0):
        def total(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                block = as_integers(batch["v"], parts * width, scale)
                for p in range(parts):
                    leaves, _, n = _distinct(block[:, p * width : (p + 1) * width])
                    np.add.at(sums[p], nearest(leaves, books[p])[0], np.column_stack((leaves * n[:, None], n)))
            slots = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "n"])

        found = rows.select("v").mapInArrow(total, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        np.put(sums, found["slot"].to_numpy(), found["n"].to_numpy())  # one number per entry and dimension
        n = sums[:, :, -1:]
        books = np.where(n > 0, sums[:, :, :-1] // np.maximum(n, 1), books)
    return books


def compress(vectors: DataFrame, books: np.ndarray, *, vector: str = "vector", scale: float = 1024.0, into: str = "compressed") -> DataFrame:
    """``vectors`` with the struct ``into``: ``code``, two hex digits per part, and ``error``, the squared distance from
    the entries it stands for. ``vectors`` holds finite vectors, at most as long as those that ``books`` were learned from."""
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            block = as_integers(batch, parts * width, scale)
            codes, error = np.zeros((len(block), parts), np.uint8), np.zeros(len(block), np.int64)
            for p in range(parts):
                leaves, place, _ = _distinct(block[:, p * width : (p + 1) * width])
                entry, distance = nearest(leaves, books[p])
                codes[:, p] = entry[place]
                error += distance[place]
            yield pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], ["code", "error"])

    return vectors.withColumn(into, F.arrow_udf(encode, "code string, error bigint")(F.col(vector)))


def decompress(codes: list[str], books: np.ndarray) -> np.ndarray:
    """The integer vectors that the codes stand for."""
    entries = np.array([list(bytes.fromhex(c)) for c in codes], int).reshape(-1, len(books))
    return np.concatenate([book[entries[:, p]] for p, book in enumerate(books)], axis=1)
