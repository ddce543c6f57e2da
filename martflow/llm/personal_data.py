"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Everything is built from column functions, so texts never leave the JVM.

* ``email``, ``ip``, ``card`` and ``phone`` follow fixed patterns; card numbers of 16 to 19
  digits must pass the Luhn check. These spans are always reported.
* Weaker proposals are reported if their score reaches ``threshold``: bank account numbers
  (``iban``) that pass the mod-97 check, card numbers of 13 to 15 digits that pass Luhn, and
  phone numbers without a country prefix. The last two need a word such as "card" or
  "phone" shortly before them.

Patterns are written so that a run of characters is tried once, not from each of its
characters: ``\\G`` or a look-behind marks where a match may begin, and repeats are
possessive. They match what their plain forms in the comments match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.sides import unused

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,plain:boolean,score:double>>"

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")

# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# [0-9]([ -]?[0-9])+, at least 13 digits
DIGITS = r"[0-9](?:[\x20-]?[0-9]){12,}+"
# \+[0-9][ ().0-9-]+[0-9]
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9A-Za-z+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Words that, shortly before a span, make its kind likelier.
CONTEXT = {
    "email": "mail|contact|correo|courriel",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|amex|mastercard|credit|tarjeta|karte|carte",
    "phone": "phone|tel|call|mobile|fax|telefon|móvil",
    "iban": "iban|account|bank|konto|cuenta|compte",
}
CONTEXT_CHARS = 40
#: Items that are numbered together.
RUN = 200


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, advance, give, kind: str) -> Column:
    """``give(at, item)`` for each item as an array of ``kind``, leaving nulls out; ``at`` starts at 0 and moves on to ``advance(at, item)``.

    Items are taken in runs, since each appended one copies the array so far: first the place at which every run begins, then the runs.
    """

    def by_runs(all_items: Column) -> Column:
        firsts = F.when(F.size(all_items) > 0, F.sequence(F.lit(1), F.size(all_items), F.lit(RUN)))

        def skip(so_far: Column, first: Column) -> Column:
            end = F.aggregate(F.slice(all_items, first, RUN), so_far["at"], advance)
            return F.struct(end.alias("at"), F.array_append(so_far["runs"], F.struct(first.alias("first"), so_far["at"].alias("at"))).alias("runs"))

        def step(so_far: Column, item: Column) -> Column:
            new = give(so_far["at"], item)
            out = F.when(new.isNull(), so_far["out"]).otherwise(F.array_append(so_far["out"], new))
            return F.struct(advance(so_far["at"], item).alias("at"), out.alias("out"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,at:int>>").alias("runs"))
        runs = F.aggregate(firsts, none, skip, lambda s: s["runs"])
        found = F.transform(runs, lambda r: F.aggregate(
            F.slice(all_items, r["first"], RUN), F.struct(r["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out")), step, lambda s: s["out"]))
        return F.coalesce(F.flatten(found), F.array().cast(f"array<{kind}>"))

    return _bound(items, by_runs)


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, value, before>>, in code points. ``before`` is the end of
    the text between the last match and this one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")))

    def advance(at: Column, part: Column) -> Column:
        return at + part["gap"] + F.coalesce(part["size"], F.lit(0))

    def give(at: Column, part: Column) -> Column:
        start = at + part["gap"]
        return F.when(part["value"].isNotNull(), F.struct(start.alias("start"), (start + part["size"]).alias("end"), part["value"].alias("value"), part["before"].alias("before")))

    kind = "struct<start:int,end:int,value:string,before:string>"
    return F.when(F.regexp_instr(text, F.lit(pattern)) > 0, running(parts, advance, give, kind)).otherwise(F.array().cast(f"array<{kind}>"))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn check of a text of digits."""

    def add(total: Column, place: Column) -> Column:  # place 1 is the last digit
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Mod-97 check of a bank account number of capital letters and digits."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def add(rest: Column, sign: Column) -> Column:  # A is 10, B is 11, ...
        code = F.ascii(sign)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, s: F.when(s == "", r).otherwise(add(r, s))) == 1


def _spans(text: Column, kind: str, pattern: str, needs: str | None, keep, plain: bool, base: float, threshold: float) -> Column:
    """Confirmed spans of one pattern. ``needs``: a character without which nothing matches."""
    hits = F.filter(located(text, pattern), lambda m: keep(m["value"]))
    if needs:
        hits = F.when(F.contains(text, F.lit(needs)), hits)

    def scored(m: Column) -> Column:
        score = F.lit(base) + F.when(F.regexp_like(F.lower(m["before"]), F.lit(rf"\b(?:{CONTEXT[kind]})")), 0.2).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                        F.lit(plain).alias("plain"), score.alias("score"))

    spans = F.transform(hits, scored)
    if not plain:
        spans = F.filter(spans, lambda s: s["score"] >= threshold)
    return F.coalesce(spans, F.array()).cast(SPANS_TYPE)


def find_personal_data(text: Column, threshold: float = 0.7) -> Column:
    """All spans of a text as array<struct<kind, start, end, plain, score>>, by kind, then start.

    ``plain`` marks those of the fixed patterns. An added span that overlaps a plain one is left out.
    """
    text = F.coalesce(text, F.lit(""))

    def count(value: Column) -> Column:
        return F.length(digits_of(value))

    ip = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
    plain = F.concat(
        _spans(text, "email", EMAIL, "@", lambda v: F.lit(True), True, 0.8, threshold),
        _spans(text, "ip", IP, ".", lambda v: F.regexp_like(v, F.lit(ip)), True, 0.6, threshold),
        _spans(text, "card", DIGITS, None, lambda v: count(v).between(16, 19) & passes_luhn(digits_of(v)), True, 0.8, threshold),
        _spans(text, "phone", PHONE, "+", lambda v: count(v).between(8, 15), True, 0.7, threshold),
    )
    added = F.concat(
        _spans(text, "card", DIGITS, None, lambda v: count(v).between(13, 15) & passes_luhn(digits_of(v)), False, 0.5, threshold),
        _spans(text, "phone", LOCAL_PHONE, None, lambda v: F.lit(True), False, 0.5, threshold),
        _spans(text, "iban", IBAN, None, lambda v: passes_mod97(F.replace(v, F.lit(" "), F.lit(""))), False, 0.8, threshold),
    )

    def apart(both: Column) -> Column:
        new = F.filter(both["added"], lambda a: ~F.exists(both["plain"], lambda p: (p["start"] < a["end"]) & (a["start"] < p["end"])))
        place = F.array(*[F.lit(k) for k in KINDS])
        keyed = F.transform(F.concat(both["plain"], new), lambda s: F.struct(F.array_position(place, s["kind"]).alias("place"), s["start"].alias("start"), s.alias("s")))
        return F.transform(F.array_sort(keyed), lambda k: k["s"])

    both = F.array(F.struct(plain.alias("plain"), added.alias("added")))
    return F.transform(both, apart)[0]


def mark_personal_data(docs: DataFrame, *, text: str = "text", threshold: float = 0.7, into: str = "personal") -> DataFrame:
    """``docs`` with the spans of each text in column ``into`` (replaced if there is one).

    A null or empty text has no spans. Each row is read on its own, so repeated rows agree.
    """
    return docs.withColumn(into, find_personal_data(F.col(text), threshold))


def redact(docs: DataFrame, *, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Overlapping spans become one, named after the first. Texts without spans, null ones
    included, stay as they are.
    """
    spans = unused(docs, "_personal")
    marked = mark_personal_data(docs, text=text, threshold=threshold, into=spans)
    by_start = F.array_sort(F.transform(F.col(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def give(at: Column, s: Column) -> Column:
        return F.when(s["start"] >= at, F.concat(F.substring(F.col(text), at + 1, s["start"] - at), F.lit("["), s["kind"], F.lit("]")))

    parts = running(by_start, lambda at, s: F.greatest(at, s["end"]), give, "string")
    rest = F.substring(F.col(text), F.array_max(F.transform(F.col(spans), lambda s: s["end"])) + 1, F.length(F.col(text)))
    return marked.withColumn(text, F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col(text))).drop(spans)
