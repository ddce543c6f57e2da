"""Exact Jaccard join of word-shingle sets with PartEnum signatures, and its components.

Two sets of sizes a and b with Jaccard similarity of at least 0.8 differ in at most
(a + b) / 9 shingles. Sizes are cut into bands. In a band whose sets have at most r
shingles, similar sets differ in at most k = 2r / 9; so if the shingle domain is cut into
more than k parts, some part holds the same shingles in both. Each non-empty part with its
content is one signature. A set also signs in the next band if a partner there can be
similar, so similar sets always share a signature.

The work then goes in steps, none of which lists all pairs of a group:

1. Shingles that many documents share (license lines, quoted passages) sign nothing; a set
   that has too few other shingles to be sure of a shared part signs with all of them too.
2. Sets that share a signature meet at the least of them with one parity bit for each of about
   as many cells as they have shingles. Parities differ in no more cells than sets do in
   shingles, so most pairs that share a passage only are ruled out there, and no similar pair.
3. The components of what is left are clusters: every similar pair lies inside one.
4. Each cluster's texts are compared exactly. Large clusters are split by set size, then into
   blocks of bounded size, and each pair of blocks is one task's work. It looks up partners by their rarest
   shingles, compares only sets that are not connected yet, and returns a spanning forest.

Equal sets are merged by a 128-bit fingerprint before all this.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martflow.llm.hashing import chunks, mix, shingle_sets
from martflow.llm.sides import unused
from martflow.sources.tables import materialize

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Growth from one size band to the next.
BAND = 1.5
#: Parts per band beyond k, as a share of k: enough that a set of ordinary words fills more than k,
#: and for sets that do not, parts so narrow that nearly every shingle has its own.
SPARE, NARROW = 0.4, 3.0
#: A shingle in at least this share of documents signs nothing.
FREQUENT = 0.002
#: Shingles in one block of a cluster; a task holds two blocks.
BLOCK_SHINGLES = 3_000_000
#: Sets that are compared by parities in one group; a larger group stays together unexamined.
MOST_MET = 4096

_EDGES = [1]
while _EDGES[-1] < 1 << 40:
    _EDGES.append(int(_EDGES[-1] * BAND) + 1)


def _fingerprint(s: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    both = (mix(s ^ np.uint64(1)).sum(dtype=np.uint64), mix(s ^ np.uint64(2)).sum(dtype=np.uint64))
    return tuple(int(x) for x in np.array(both, np.uint64).view(np.int64))


def parities(s: np.ndarray) -> bytes:
    """Whether each cell holds an odd number of shingles; cells are a power of two, at least the set's size."""
    cells = max(64, 1 << (len(s) - 1).bit_length()) if len(s) else 64
    return np.packbits(np.bincount((s & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).tobytes()


@functools.cache
def _cuts(parts: int) -> np.ndarray:
    return np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)


def _sign(s: np.ndarray, size: int, kind: int, spare: float = SPARE) -> tuple[list[np.ndarray], list[int]]:
    """Signatures by the shingles ``s`` of a set with ``size`` of them; bands where too few parts are filled."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(s), dtype=np.uint64)))
    own, signatures, short = int(np.searchsorted(_EDGES, size, "right")) - 1, [], []
    for band in (own, own + 1):
        most = 2 * (_EDGES[band + 1] - 1) * (100 - PERCENT) // (100 + PERCENT)
        if not most or (band > own and 100 * size // PERCENT < _EDGES[band]):
            continue  # only equal sets are similar, or no partner in the next band is
        parts = most + 2 + int(most * spare)
        at = np.concatenate(([0], np.searchsorted(s, _cuts(parts)), [len(s)]))
        filled = np.diff(at) > 0
        place = np.arange(parts, dtype=np.uint64) + np.uint64((band * 4 + kind) << 40)
        signatures.append(mix(mix(np.diff(sums[at])) + place)[filled])
        if filled.sum() <= most:
            short.append(band)
    return signatures, short


def signatures(s: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """All signatures of a set; ``frequent`` are the sorted shingles that sign nothing by themselves."""
    if not len(s):
        return s
    rare = s
    if len(frequent):
        rare = s[frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] != s]
    found, short = _sign(rare, len(s), 0)
    for kind, spare in ((1, SPARE), (2, NARROW)):
        if short:
            more, short = _sign(s, len(s), kind, spare)
            found += more
    found.append(np.array(short, np.uint64))  # sets with too few filled parts even so meet by band
    return np.concatenate(found) if found else s[:0]


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, run in chunks(texts.to_pylist()):
        yield from shingle_sets(run, words)


def describe(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, f1, f2, odd, common): size, fingerprint and parities of each set. One row per batch also lists
    the shingles that many documents of the batch share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch["text"], words))
            if not sets:
                continue
            value, count = np.unique(np.concatenate(sets), return_counts=True)
            often = count >= max(8, len(sets) * FREQUENT)
            common = [list(zip(value[often].view(np.int64).tolist(), count[often].tolist(), strict=True))] + [None] * (len(sets) - 1)
            prints = [_fingerprint(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                pa.array([p[1] for p in prints], pa.int64()), pa.array([parities(s) for s in sets], pa.binary()),
                pa.array(common, pa.list_(pa.struct([("h", pa.int64()), ("c", pa.int64())]))),
            ], ["doc_id", "n", "f1", "f2", "odd", "common"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n bigint, f1 bigint, f2 bigint, odd binary, common array<struct<h:bigint,c:bigint>>")


def candidate_links(docs: DataFrame, words: int, frequent: np.ndarray) -> DataFrame:
    """(a, b): each set's fingerprint with the least one among those that share a signature with it."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for _, texts in chunks(batch["text"].to_pylist(), 1 << 22):
                signs, owners = [], []
                for s in shingle_sets(texts, words):
                    f = _fingerprint(s)[0]
                    if f not in seen:
                        seen.add(f)
                        signs.append(signatures(s, shared.value).view(np.int64))
                        owners.append(np.full(len(signs[-1]), f))
                if signs:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signs)), pa.array(np.concatenate(owners))], ["s", "f"])

    rows = docs.select("text").mapInArrow(run, "s bigint, f bigint")
    return rows.withColumn("b", F.min("f").over(W.partitionBy("s"))).where("f != b").select(F.col("f").alias("a"), "b").distinct()


def possible_links(sizes: np.ndarray, odd: list[bytes]) -> list[tuple[int, int]]:
    """Links (places of two sets) that connect all pairs which can be similar by size and parities."""
    root, links, widths = np.arange(len(odd)), [], np.array([len(o) for o in odd])
    for width in np.unique(widths):
        wide = np.flatnonzero(widths >= width)
        # folding halves onto each other gives the parities of fewer cells
        cells = np.array([np.bitwise_xor.reduce(np.frombuffer(odd[i], np.uint64).reshape(-1, width // 8), axis=0) for i in wide])
        for at in np.flatnonzero(widths[wide] == width):
            i = wide[at]
            left = np.flatnonzero(root[wide] != root[i])
            if not len(left):
                continue
            apart, others = np.bitwise_count(cells[left] ^ cells[at]).sum(axis=1, dtype=np.int64), wide[left]
            near = apart * (100 + PERCENT) <= (sizes[i] + sizes[others]) * (100 - PERCENT)
            near &= 100 * np.minimum(sizes[i], sizes[others]) >= PERCENT * np.maximum(sizes[i], sizes[others])
            joined, first = np.unique(root[others[near]], return_index=True)
            links += [(int(i), int(o)) for o in others[near][first]]
            root[np.isin(root, joined)] = root[i]
    return links


def sift(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) among the sets that meet at one ``b`` of ``links``, without most pairs that are not
    similar. ``sets`` has the columns f1, n and odd."""

    def links_of(group: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        met = list(itertools.islice(group, MOST_MET))
        more = next(group, None)
        if more:
            yield from ((row[1], met[0][1]) for row in itertools.chain(met[1:], [more], group))
        elif len(met) > 1:
            yield from ((met[i][1], met[j][1]) for i, j in possible_links(np.array([m[2] for m in met]), [m[3] for m in met]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        groups = (group for _, group in itertools.groupby(rows, key=lambda row: row[0]))
        found = itertools.chain.from_iterable(map(links_of, groups))
        while part := list(itertools.islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*part, strict=True)], ["a", "b"])

    met = links.select("b", F.explode(F.array("a", "b")).alias("f")).distinct()
    met = met.join(sets, met["f"] == sets["f1"]).select("b", "f", "n", "odd")
    return met.repartition("b").sortWithinPartitions("b").mapInArrow(run, "a bigint, b bigint")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a, b) and the least node of each one's component."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    one, two, root = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while (root[one] != root[two]).any():
        least = np.minimum(root[one], root[two])
        for end in (one, two):
            np.minimum.at(root, root[end], least)
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def components(links: DataFrame, few: int = 500_000) -> DataFrame:
    """(node, root) for every node of the undirected links (a, b); roots are nodes.

    Each round every node joins its least neighbour in an order mixed anew, and links are drawn
    between the joined ones, so rounds grow with the logarithm of the graph. Once at most
    ``few`` links are left, one task joins the rest.
    """
    links = materialize(links.where("a != b"))
    kind, moves = links.schema["a"].dataType.simpleString(), []

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.concat([*batches, pd.DataFrame({"a": [], "b": []}, dtype=np.int64)])
        yield pd.DataFrame(dict(zip(("v", "to"), forest(rest["a"].to_numpy(), rest["b"].to_numpy()), strict=True)))

    while links.limit(few + 1).count() > few:

        def order(c: str):
            return F.struct(F.xxhash64(F.col(c), F.lit(len(moves))).alias("h"), F.col(c).alias("v"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves.append(materialize(both.groupBy("a").agg(F.min(order("b")).alias("least")).select(
            F.col("a").alias("v"), F.least(order("a"), F.col("least"))["v"].alias("to"))))
        first, second = (moves[-1].select(F.col("v").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = links.join(first, "a").join(second, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = materialize(moved.where("a != b").distinct())
    roots = links.coalesce(1).mapInPandas(finish, f"v {kind}, to {kind}")
    for move in reversed(moves):
        later = roots.select(F.col("v").alias("to"), F.col("to").alias("root"))
        roots = materialize(move.join(later, "to", "left").select("v", F.coalesce("root", "to").alias("to")))
    return roots.select(F.col("v").alias("node"), F.col("to").alias("root"))


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (places of two sets) that connect what similar pairs connect, by exact comparison."""
    place = np.argsort([len(s) for s in sets], kind="stable")  # partners of a set follow it within a range
    sizes = np.array([len(sets[p]) for p in place])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    _, term, df = np.unique(np.concatenate([sets[p] for p in place]), return_inverse=True, return_counts=True)
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(df, kind="stable")] = np.arange(len(df))  # rarest first
    term = rank[term]
    # similar sets share one of their first n - ceil(0.8 n) + 1 terms in this order
    heads = [np.sort(term[a:b])[: b - a - -(-PERCENT * (b - a) // 100) + 1] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    owner, head = np.repeat(np.arange(len(place)), [len(h) for h in heads]), np.concatenate(heads)
    by_term = np.argsort(head, kind="stable")
    owner, begin = owner[by_term], np.searchsorted(head[by_term], np.arange(len(df) + 1))
    last = np.searchsorted(sizes, 100 * sizes // PERCENT, "right")
    root, links, marked = np.arange(len(place)), [], np.zeros(len(df), bool)
    for i, rarest in enumerate(heads):
        near = np.zeros(last[i] - i, bool)  # of the sets i, i + 1, ...
        for t in rarest:
            found = owner[begin[t] : begin[t + 1]]
            if len(found) > 1:
                near[found[(found > i) & (found < last[i])] - i] = True
        marked[term[offsets[i] : offsets[i + 1]]] = True
        for most in (8, len(near)):  # a link to a few partners often settles the others
            near &= root[i : last[i]] != root[i]
            others = i + np.flatnonzero(near)[:most]
            if len(others):
                ends = np.cumsum(sizes[others])
                theirs = term[np.arange(ends[-1]) + np.repeat(offsets[others] - ends + sizes[others], sizes[others])]
                common = np.add.reduceat(marked[theirs], ends - sizes[others], dtype=np.int64)
                near[others - i] = False
                similar = others[100 * common >= PERCENT * (sizes[i] + sizes[others] - common)]
                joined, first = np.unique(root[similar], return_index=True)
                links += [(int(place[i]), int(place[o])) for o in similar[first]]
                root[np.isin(root, joined)] = root[i]
        marked[term[offsets[i] : offsets[i + 1]]] = False
    return links


def _likely(docs: DataFrame, members: DataFrame, slots: int = 1 << 20) -> DataFrame:
    """``docs`` without most of those that are no members, so that fewer texts are shuffled. Ids are
    hashed to ``slots`` places, which bounds what is sent to every task."""

    def slot(c: str):
        return F.pmod(F.xxhash64(c), F.lit(slots)).alias("slot")

    taken = F.broadcast(members.select(slot("first")).distinct())
    return docs.select("*", slot("doc_id")).join(taken, "slot", "left_semi").drop("slot")


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per document.

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity of 0.8
    or more; ``component_id`` is the least id reachable by links, itself included. A text of
    fewer words is one shingle; a null text or one without words has none and links with
    nothing. Ids should be unique: rows that repeat an id are one document if their texts are
    equal, and connect their groups if not. A null id stays alone, with a null component.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = materialize(describe(docs, words))
    total = described.count()
    common = described.select(F.explode("common").alias("x")).groupBy("x.h").agg(F.sum("x.c").alias("c"))
    # at most the mean set size / FREQUENT values, whatever the number of documents
    frequent = common.where(F.col("c") >= max(8, total * FREQUENT)).select("h").toPandas()["h"].to_numpy(np.int64)
    equal = materialize(described.where("n > 0 and doc_id is not null").groupBy("f1", "f2").agg(
        F.min("doc_id").alias("first"), F.min("n").alias("n"), F.min("odd").alias("odd")))
    clusters = components(sift(candidate_links(docs, words, np.sort(frequent.view(np.uint64))), equal))

    members = materialize(equal.join(clusters, equal["f1"] == clusters["node"]).select("first", "n", F.col("root").alias("cluster")))
    large = members.groupBy("cluster").agg((F.sum("n") > BLOCK_SHINGLES).alias("large"))
    sizes = F.sequence(F.floor(F.log2("n")), F.floor(F.log2(F.col("n") * 100 / PERCENT)))
    members = materialize(members.join(large, "cluster").select(
        "first", "n", "cluster", F.explode(F.when(F.col("large"), sizes).otherwise(F.array(F.lit(0).cast("long")))).alias("size"))
    )
    blocks = members.groupBy("cluster", "size").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("m"))
    placed = members.join(blocks.where("m > 1"), ["cluster", "size"]).withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("first", "cluster", "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("first")
        ids, sets = group["first"].to_numpy(), list(_sets(pa.array(group["text"]), words))
        pairs = spanning_links(sets)
        return pd.DataFrame({"a": ids[[i for i, _ in pairs]], "b": ids[[j for _, j in pairs]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = _likely(docs, members)
    texts = placed.join(wanted, placed["first"] == wanted["doc_id"]).select("first", "cluster", "size", "i", "j", "text")
    links = texts.groupBy("cluster", "size", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")
    joined = components(links)
    least = joined.groupBy("root").agg(F.min("node").alias("least"))
    groups = joined.join(least, "root").select(F.col("node").alias("first"), "least")
    named = equal.join(groups, "first", "left").select("f1", "f2", F.coalesce("least", "first").alias("component_id"))
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.join(named, ["f1", "f2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group, that of the least id; rows without an id stay."""
    groups = near_duplicate_groups(docs, doc_id=doc_id, **options)
    other = unused(docs, "_other")
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias(other))
    return docs.join(others, F.col(doc_id) == F.col(other), "left_anti")
