"""Benchmark decontamination: find documents that quote test questions or answers.

Items and documents are normalised alike: A-Z lower-cased, and words are maximal runs
of digits, letters and non-ASCII characters. Every window of ``window`` consecutive
item words (the whole item, when it is shorter) becomes one pattern of an Aho-Corasick
automaton; each document is scanned once, and hits are mapped back to code-point
offsets of the original text.

The automaton is shipped to the tasks, so its size is bounded: items are taken in
blocks of at most ``block_chars`` characters, and a larger benchmark is scanned block
by block, each pass adding to what the earlier ones found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.sources.tables import checkpoint_dir

LEAK_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>,starts:array<int>,ends:array<int>>"

_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
])
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Byte table: A-Z to a-z, every other ASCII character that is not a digit or letter to a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def item_windows(items: list[tuple[str | None, str | None]], window: int) -> dict[bytes, tuple[int, set[str]]]:
    """Distinct windows, each with its number of words and the ids of its items."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            ids = found.setdefault(b" ".join(part), (len(part), set()))[1]
            if item_id is not None:
                ids.add(item_id)
    return found


def _scanner(windows: Broadcast) -> Column:
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for key, (n, ids) in windows.value.items():
            # bytes travel as latin-1, one character each; the spaces keep matches on whole words
            automaton.add_word(f" {key.decode('latin-1')} ", (n, ids))
        automaton.make_automaton()

        def leaks(text: str | None, before: dict | None) -> dict:
            words = words_of(text)
            before = before or {"starts": [], "ends": [], "items": []}
            line = b" " + b" ".join(words) + b" "
            hits = list(automaton.iter(line.decode("latin-1"))) if words and len(automaton) else []
            if not hits:
                return before | {"n_words": len(words), "n_hit": before.get("n_hit", 0)}
            gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
            ends = np.searchsorted(gaps, [end for end, _ in hits])
            step = np.zeros(len(words) + 1, np.int64)  # +1 where a hit begins, -1 after its end
            np.add.at(step, ends - [n for _, (n, _) in hits], 1)
            np.add.at(step, ends, -1)
            hit = np.cumsum(step[:-1]) > 0
            spans = np.array([m.span() for m in _WORD.finditer(text)])
            for start, end in zip(before["starts"], before["ends"], strict=True):
                hit |= (spans[:, 0] >= start) & (spans[:, 1] <= end)
            edge = np.diff(np.concatenate(([0], hit.view(np.int8), [0])))
            items = set(before["items"]).union(*(ids for _, (_, ids) in hits))
            return {
                "n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(items),
                "starts": spans[np.flatnonzero(edge == 1), 0].tolist(),
                "ends": spans[np.flatnonzero(edge == -1) - 1, 1].tolist(),
            }

        for texts, before in batches:
            yield pa.array(map(leaks, texts.to_pylist(), before.to_pylist()), _ARROW_TYPE)

    return F.arrow_udf(scan, LEAK_TYPE)


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text or "") > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    yield block


def mark_leaks(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 10, block_chars: int = 4_000_000, into: str = "leak") -> DataFrame:
    """``docs`` with a struct column ``into`` that says what each text shares with ``items``.

    Fields: ``n_words`` and ``n_hit`` (words, and those inside any occurrence of an item
    window), ``items`` (sorted ids of the items found, as text) and ``starts``/``ends``
    (maximal runs of hit words as code-point spans of the original text). A null or empty
    text has no words. A null item text is skipped; an item without an id marks words but
    is not listed. An existing column named ``into`` is replaced; repeated rows are judged
    alike, each on its own.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id).cast("string"), F.col(item_text))
    out, before = docs, F.lit(None).cast(LEAK_TYPE)
    for n, block in enumerate(_blocks(wanted, block_chars)):
        if n:  # one automaton at a time in a worker's memory
            checkpoint_dir(spark)
            out, before = out.checkpoint(), F.col(into)
        windows = spark.sparkContext.broadcast(item_windows(block, window))
        out = out.withColumn(into, _scanner(windows)(F.col(text), before))
    return out


def drop_leaked(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without those that share a window with an item; columns stay as they are."""
    mark = "_leak_of_item"
    return mark_leaks(docs, items, into=mark, **options).where(F.col(f"{mark}.n_hit") == 0).drop(mark)
