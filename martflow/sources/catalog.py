"""Tables published under a catalog name in any format that Spark writes.

``publish`` writes a new folder and points the name at it; whoever reads ``spark.table(name)`` gives no
path, format or column types. A published copy is replaced only once the new one is complete.

Text formats cannot tell an empty text from null, and trim or split some others. There, texts are stored in an encoding
that leaves only plain characters, one record per line, and the name is a view that decodes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.sources.tables import default_root

#: Formats without types or nulls of their own.
TEXT_FORMATS = {"csv"}
#: Characters that separate, quote, escape or end fields and lines, or are trimmed.
_SPECIAL = ['"', "'", "\\", "\n", "\r", "\t", " ", "\x0b", "\x0c", "\x85", "\u2028", "\u2029", "\x00", "#"]


def _codes(options: dict[str, str]) -> list[tuple[str, str]]:
    """Each special character with its code; the per cent sign of the codes comes first."""
    own = "".join(str(options.get(o, "")) for o in ("sep", "delimiter", "quote", "escape", "comment")) or ","
    return [("%", "%0025"), *((c, f"%{ord(c):04x}") for c in dict.fromkeys([*_SPECIAL, ",", *own]) if c not in "%0123456789abcdef")]


def _encoded(text: Column, codes: list[tuple[str, str]]) -> Column:
    encoded = text
    for character, code in codes:
        encoded = F.replace(encoded, F.lit(character), F.lit(code))
    return F.when(text == "", "%").otherwise(encoded)  # asking the encoded text would encode it twice


def publish(df: DataFrame, name: str, format: str = "parquet", options: dict[str, str] | None = None, root: str | None = None) -> None:
    """Store ``df`` under the catalog name ``database.table``, replacing an earlier copy.

    ``options`` go to Spark's writer and reader of ``format``. Files lie in a new folder under ``root``. Rows come back unchanged in every format.
    """
    spark, options = df.sparkSession, {k: str(v) for k, v in (options or {}).items()}
    folder = f"{(root or default_root(spark)).rstrip('/')}/{name}/{format}-{uuid.uuid4().hex}"
    database, _, table = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    texts = [f.name for f in df.schema if format in TEXT_FORMATS and isinstance(f.dataType, T.StringType)]
    codes = _codes(options)
    stored = df.select(*[(_encoded(F.col(f"`{c}`"), codes) if c in texts else F.col(f"`{c}`")).alias(c) for c in df.columns])
    stored.write.format(format).options(**options).save(folder)

    prefix = f"`{database}`." if database else ""
    files = f"{prefix}`{table}_{uuid.uuid4().hex[:12]}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    given = ", ".join(f"{_quoted(k)} {_quoted(v)}" for k, v in options.items())
    spark.sql(f"CREATE TABLE {files} ({columns}) USING {format}{f' OPTIONS ({given})' if given else ''} LOCATION {_quoted(folder)}")
    old = _files_of(spark, name)
    chosen = ", ".join(f"{_sql(c, codes)} AS `{c}`" if c in texts else f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {prefix}`{table}` AS SELECT {chosen} FROM {files}")
    spark.sql(f"ALTER VIEW {prefix}`{table}` SET TBLPROPERTIES ('files' = {_quoted(files)})")
    if old:
        spark.sql(f"DROP TABLE IF EXISTS {old}")  # forgets the name; an external table keeps its files


def _files_of(spark: SparkSession, name: str) -> str | None:
    """The table behind a published name."""
    if not spark.catalog.tableExists(name):
        return None
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == "files"), None)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql(column: str, codes: list[tuple[str, str]]) -> str:
    """SQL that turns an encoded column back into its texts."""
    out = f"`{column}`"
    for character, code in reversed(codes):
        out = f"replace({out}, '{code}', chr({ord(character)}))" if ord(character) < 256 else f"replace({out}, '{code}', '{character}')"
    return f"CASE WHEN `{column}` = '%' THEN '' ELSE {out} END"
