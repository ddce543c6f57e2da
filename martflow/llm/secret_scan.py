"""Secret scans that read assignments.

Two finders run over each text:

* plain patterns for keyword assignments, access key ids and long hexadecimal runs;
* a lexer for source and configuration syntax. It reads name-value pairs (``name = "x"``,
  ``name: x``, ``"name": "x"``, ``export NAME=x``), keeps the constants it has seen, and
  resolves values that are names of constants or sums of literals and constants. Each
  value is scored by how sensitive its target name is and how random the literal looks;
  after an authentication scheme (``Authorization: Bearer x``) the value is what follows it;
  values at or above ``threshold`` are reported, at the place where the literal stands.

Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,plain:boolean,score:double>>"
_ARROW_TYPE = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_()), ("score", pa.float64()),
]))

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"((?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: One name-value pair: an optionally quoted name, an assignment sign, then a quoted literal
#: or a bare value, each maybe followed by more terms joined with "+". Of any length: possessive
#: repeats keep the scan linear.
_TERM = r"(?:\"[^\"\n]*+\"|'[^'\n]*+'|[A-Za-z0-9_$./@!%^&*-]++)"
#: Authentication schemes that a single token follows, not a list of parameters.
_SCHEME = r"(?i:Bearer|Basic|Token|ApiKey|Negotiate|OAuth|DPoP|SSWS)[ \t]+"
_TOKEN = r"(?![A-Za-z_]+=[\"'][^\"'\s])[A-Za-z0-9._~+/-]+=*"
_PAIR = re.compile(
    r"(?<![A-Za-z0-9_.-])[\"']?([A-Za-z_][A-Za-z0-9_.-]*+)[\"']?[ \t]*+(?::=|=>|[:=])[ \t]*+"
    rf"(?:{_SCHEME}({_TOKEN})|({_TERM}(?:[ \t]*+\+[ \t]*+{_TERM})*+))"
)
_TERMS = re.compile(_TERM)
_SCHEMED = re.compile(_SCHEME)

#: Parts of target names and how much each says that the value is a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "api_key": 1.0, "access_key": 0.9, "private_key": 1.0, "credential": 0.9, "auth": 0.5, "signature": 0.5,
}
#: Literals of one constant that its uses are scored by.
PIECES = 64
_AUTHOR = re.compile(r"author(?!i[sz])")  # authors and authorities, not authorization
#: Values that stand for a secret without being one.
PLACEHOLDERS = re.compile(r"(?i)^(?:changeme|example|placeholder|none|null|true|false|todo|x+|\*+|<.*>|\$\{.*\}|your.*)$")


def name_weight(name: str) -> float:
    """How sensitive a target name is, from 0 to 1."""
    folded = re.sub(r"[-.]", "_", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)).lower()
    folded = _AUTHOR.sub("", folded)
    return max((w for part, w in SENSITIVE.items() if part in folded), default=0.0)


def randomness(value: str) -> float:
    """Entropy of the characters against that of 24 different ones, from 0 to 1; plain words score low."""
    if len(value) < 8:
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(k, value)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / math.log2(24)) * (0.5 if kinds < 2 else 1.0)


def secrecy(name: str, value: str) -> float:
    """How likely the value of a name is a secret, from 0 to 1. The less the name says, the more
    often the value has to change between kinds of characters, as random ones do."""
    weight = name_weight(name)
    if not weight or PLACEHOLDERS.match(value):
        return 0.0
    runs = len(re.findall(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", value))
    return randomness(value) * (weight + (1 - weight) * (runs - 1) / max(1, len(value) - 1))


def assigned_literals(text: str) -> Iterator[tuple[str, tuple[tuple[int, int], ...], int, int]]:
    """(name, pieces, start, end) of each assignment whose value is known. Constants are propagated as the places of
    their literals, each once, so that sums of sums don't grow; a sum passes on its first ``PIECES`` literals, and its whole extent."""
    constants: dict[str, tuple[tuple[tuple[int, int], ...], int, int]] = {}
    for m in _PAIR.finditer(text):
        pieces, first, last = ({m.span(2): None}, *m.span(2)) if m[2] else ({}, None, None)
        for term in _TERMS.finditer(m[3] or ""):
            word, start, end = term[0], term.start() + m.start(3), term.end() + m.start(3)
            found: tuple[tuple[int, int], ...] = ((start, end),)
            if word[0] in "\"'":
                word, start, end = word[1:-1], start + 1, end - 1
                if not pieces and (scheme := _SCHEMED.match(word)):
                    start += scheme.end()
                    if start == end:
                        continue
                found = ((start, end),)
            elif word.lstrip("$") in constants:
                found, start, end = constants[word.lstrip("$")]
            pieces |= dict.fromkeys(found)
            first, last = (start, end) if first is None else (first, end if end > first else last)
        if first is not None:
            constants[m[1]] = tuple(itertools.islice(pieces, PIECES)), first, last
            yield m[1], tuple(pieces), first, last


def find_in_text(text: str | None, threshold: float = 0.55) -> list[dict]:
    """All spans of one text, ordered by start, then kind."""
    if not text:
        return []
    found = [("assign", *m.span(), True, name_weight(m[1])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span(), True, 1.0) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), True, 0.5) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        plain = sorted(f[1:3] for f in found)
        reach = list(itertools.accumulate((end for _, end in plain), max))  # the furthest end so far
        for name, pieces, start, end in assigned_literals(text):
            before = bisect.bisect_left(plain, (end,))
            if before and reach[before - 1] > start or not name_weight(name):
                continue
            score = secrecy(name, "".join(text[a:b] for a, b in pieces))
            if score >= threshold:
                found.append(("literal", start, end, False, score))
    order = {k: i for i, k in enumerate(KINDS)}
    unique = {f[:3]: f for f in found}.values()
    return [dict(zip(("kind", "start", "end", "plain", "score"), f, strict=True))
            for f in sorted(unique, key=lambda f: (f[1], order[f[0]], f[2]))]


def mark_secrets(docs: DataFrame, *, text: str = "text", threshold: float = 0.55, into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of (kind, start, end, plain, score).

    ``plain`` tells matches of the fixed patterns from literals that the lexer found. A
    null or empty text has none. A column named ``into`` is replaced; every row is read on
    its own, so repeated rows get equal results.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([find_in_text(t, threshold) for t in texts.to_pylist()], _ARROW_TYPE)

    return docs.withColumn(into, F.arrow_udf(scan, SPANS_TYPE)(F.col(text)))
