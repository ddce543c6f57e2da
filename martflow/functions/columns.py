"""Column-name and shape helpers: lower-casing names, stacking by name,
flattening nested records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values are untouched.

    ``toDF`` renames positionally, so dotted names need no quoting. Two
    names that become equal are an error.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for orig, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {orig!r} collide after lower-casing")
        seen[low] = orig
    return df.toDF(*lowered)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail early when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}; have {df.columns}")


def _widen(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    nums = ints + (T.FloatType, T.DoubleType)
    if isinstance(a, ints) and isinstance(b, ints):
        return T.LongType()
    if isinstance(a, nums) and isinstance(b, nums):
        return T.DoubleType()
    if {type(a), type(b)} <= {T.TimestampNTZType, T.DateType}:
        return T.TimestampNTZType()
    return T.StringType()


def align_columns(df: DataFrame, columns: Sequence[str], types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Select ``columns`` from ``df`` matching names ignoring case.

    A column absent from ``df`` becomes a typed null; ``types`` casts the
    result (text to numbers and dates with ``try_cast``, so bad cells are
    null rather than errors).
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for name in columns:
        src = by_lower.get(name.lower())
        want = (types or {}).get(name)
        if src is None:
            out.append(F.lit(None).cast(want or T.StringType()).alias(name))
        elif want is not None and df.schema[src].dataType != want:
            out.append(F.col(f"`{src}`").try_cast(want).alias(name))
        else:
            out.append(F.col(f"`{src}`").alias(name))
    return df.select(*out)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, ignoring case; repeats kept, absent columns null.

    Types are widened first: integers with integers to bigint, numbers to
    double, anything else in conflict to string.
    """
    if not frames:
        raise ValueError("nothing to stack")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for f in frames:
        for field in f.schema.fields:
            key = next((o for o in order if o.lower() == field.name.lower()), None)
            if key is None:
                order.append(field.name)
                types[field.name] = field.dataType
            else:
                types[key] = _widen(types[key], field.dataType)
    aligned = [align_columns(f, order, types) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def flatten_struct(df: DataFrame, sep: str = "_", keep: Iterable[str] = ()) -> DataFrame:
    """Expand nested struct columns into top-level columns named ``a<sep>b``.

    Arrays stay arrays. Columns in ``keep`` are left as they are.
    """
    keep = set(keep)

    def expand(prefix: str, col: Column, dtype: T.DataType) -> list[Column]:
        if isinstance(dtype, T.StructType):
            cols: list[Column] = []
            for f in dtype.fields:
                cols.extend(expand(f"{prefix}{sep}{f.name}", col.getField(f.name), f.dataType))
            return cols
        return [col.alias(prefix)]

    out: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in keep or not isinstance(field.dataType, T.StructType):
            out.append(c)
        else:
            for f in field.dataType.fields:
                out.extend(expand(f.name, c.getField(f.name), f.dataType))
    return df.select(*out)


def flatten_records(df: DataFrame, array_col: str, keep: Iterable[str] = (), sep: str = "_") -> DataFrame:
    """One row per element of the array column ``array_col`` (a dotted path
    is allowed), nested objects becoming ``a<sep>b`` columns, ``keep`` columns
    carried along."""
    keep = list(keep)
    exploded = df.select(*keep, F.explode(F.col(array_col)).alias("_element"))
    return flatten_struct(exploded.select(*keep, "_element.*"), sep=sep, keep=keep)
