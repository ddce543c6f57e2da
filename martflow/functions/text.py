"""Column expressions over post texts and brand names.

A token is a maximal run of Unicode letters, marks, digits and ``_`` in the
lower-cased text. Accents are significant and no Unicode normalisation is
applied, so ``belvária`` matches ``#Belvária`` and ``BELVÁRIA?`` but not
``belvaria``, ``Belvárias`` or a decomposed spelling. Everything here runs
in the JVM except :func:`brand_key`, which needs Unicode NFC.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Characters a token is made of (Java and RE2 regex class syntax).
TOKEN_CHARS = r"\p{L}\p{M}\p{N}_"
TOKEN_PATTERN = f"[{TOKEN_CHARS}]+"
HASHTAG_PATTERN = f"#([{TOKEN_CHARS}]+)"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of the tokens of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def hashtags(text: str | Column) -> Column:
    """Array of the lower-cased hashtags of a text, without the ``#``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(HASHTAG_PATTERN), 1)


def has_token(text: str | Column, term: str) -> Column:
    """True when ``term`` (lower-cased) equals a token of the lower-cased text.

    Written as one regular expression with token-character look-arounds, so it
    is evaluated row by row in generated code without building token arrays.
    A term that is not itself a single token can never match. Null text gives
    false.
    """
    t = term.lower()
    if not _TOKEN_RE.fullmatch(t):
        return F.lit(False)
    pattern = f"(?<![{TOKEN_CHARS}])\\Q{t}\\E(?![{TOKEN_CHARS}])"
    return F.coalesce(F.lower(_col(text)).rlike(pattern), F.lit(False))


def has_all_tokens(text: str | Column, terms: list[str]) -> Column:
    """True when every term is a token of the text; order and repeats don't matter."""
    if not terms:
        raise ValueError("terms must not be empty")
    cond = None
    for term in dict.fromkeys(t.lower() for t in terms):
        c = has_token(text, term)
        cond = c if cond is None else cond & c
    return cond


_fold_udf = None


def _fold_brand(c: Column) -> Column:
    global _fold_udf
    if _fold_udf is None:
        # Defined inside this function so it is shipped to executors by
        # value: they need pandas, not this package.
        def fold_names(names: pd.Series) -> pd.Series:
            folded = names.str.strip().str.normalize("NFC").str.lower()
            return folded.where(folded.str.len() > 0, None)

        _fold_udf = pandas_udf(fold_names, "string")
    return _fold_udf(c)


def brand_key(name: str | Column) -> Column:
    """Brand name folded for grouping spelling variants.

    Outer white space removed, Unicode NFC applied, letters lower-cased;
    blank or null gives null. NFC has no JVM built-in, so this is an
    Arrow-batched pandas UDF: apply it after aggregating to distinct names
    wherever possible.
    """
    return _fold_brand(_col(name))
