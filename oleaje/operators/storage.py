"""Storage types: narrowing for compact storage, reduction for export.

Both decisions need whole-table statistics (minimum, maximum, whether every
value is whole). They are computed in one global aggregation over all columns at
once: it aggregates partially in every task, so only one small row per task is
shuffled, and the driver receives a single row. Casting then happens in one
``select``; no ``withColumn`` chains on wide tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Valid (non-missing) ranges of Stata's integer storage types, in narrowing order.
STATA_INTEGER_RANGES = (
    ("tinyint", -127, 100),
    ("smallint", -32767, 32740),
    ("int", -2147483647, 2147483620),
)
# Export keeps integers in Stata's 32-bit long when they fit, else double while
# exact (2^53), else text.
EXPORT_INT_RANGE = (-2147483647, 2147483620)
EXACT_DOUBLE_LIMIT = 2 ** 53

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)
_WIDTH = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}


def _is_integer(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGER_TYPES)


def _is_fractional(dt: T.DataType) -> bool:
    return isinstance(dt, (*_FRACTIONAL_TYPES, T.DecimalType))


def _no_nan(name: str, dt: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dt, _FRACTIONAL_TYPES):
        return F.when(~F.isnan(c), c)
    return c


def _stats(df: DataFrame, fields: list[T.StructField]) -> dict:
    aggs = []
    for i, f in enumerate(fields):
        v = _no_nan(f.name, f.dataType)
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    if not aggs:
        return {}
    return df.agg(*aggs).collect()[0].asDict()


def _plan(fields: list[T.StructField], stats: dict) -> list[tuple[str, str, str]]:
    rows = []
    for i, f in enumerate(fields):
        own = f.dataType.simpleString()
        lo, hi, n = stats[f"mn{i}"], stats[f"mx{i}"], stats[f"n{i}"]
        if n == 0:
            rows.append((f.name, own, "tinyint"))
            continue
        whole = True if _is_integer(f.dataType) else bool(stats.get(f"w{i}"))
        target = own
        if whole:
            own_width = _WIDTH.get(own, 99)
            for name, low, high in STATA_INTEGER_RANGES:
                if _WIDTH[name] <= own_width and low <= lo and hi <= high:
                    target = name
                    break
        rows.append((f.name, own, target))
    return rows


def _numeric_fields(df: DataFrame, exclude=()) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in exclude
            and (_is_integer(f.dataType) or _is_fractional(f.dataType))]


def _stat_aggs(fields: list[T.StructField]) -> list[Column]:
    aggs = []
    for i, f in enumerate(fields):
        v = _no_nan(f.name, f.dataType)
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.count(v).alias(f"n{i}")]
        if _is_fractional(f.dataType):
            aggs.append(F.bool_and(v == F.floor(v)).alias(f"w{i}"))
    return aggs


PLAN_SCHEMA = "column string, from_type string, to_type string"


def compact_types(df: DataFrame) -> DataFrame:
    """``column, from_type, to_type`` for every numeric column of ``df``.

    A column whose non-null values are all whole takes the first Stata integer
    type (tinyint, smallint, int) whose range holds its minimum and maximum,
    never a type wider than its own; otherwise it keeps its type. An all-NULL
    numeric column becomes tinyint. NaN counts as NULL.
    """
    fields = _numeric_fields(df)
    stats = df.agg(*_stat_aggs(fields)).collect()[0].asDict() if fields else {}
    return df.sparkSession.createDataFrame(_plan(fields, stats), PLAN_SCHEMA)


def compact_types_by(df: DataFrame, key: str) -> dict:
    """Compaction plan and row count of each ``key`` group, in one aggregation.

    Returns ``{key_value: (plan_rows, n_rows)}`` where ``plan_rows`` are
    ``(column, from_type, to_type)`` as :func:`compact_types` gives them for the
    group's rows (the key column is left out).
    """
    fields = _numeric_fields(df, exclude=(key,))
    rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *_stat_aggs(fields)).collect()
    return {r[key]: (_plan(fields, r.asDict()), r["_rows"]) for r in rows}


def apply_compaction(df: DataFrame, plan: DataFrame | list) -> DataFrame:
    """Cast ``df``'s columns to the ``to_type`` of a :func:`compact_types` plan."""
    rows = plan.collect() if isinstance(plan, DataFrame) else plan
    target = {r[0]: r[2] for r in rows}
    cols = []
    for f in df.schema.fields:
        to = target.get(f.name)
        if to is None or to == f.dataType.simpleString():
            cols.append(F.col(f.name))
        else:
            cols.append(_no_nan(f.name, f.dataType).cast(to).alias(f.name))
    return df.select(*cols)


def to_export_types(df: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Reduce every column to integer, double or text for export.

    Integer columns stay ``int`` when all values fit Stata's long, become
    ``double`` while exact (|v| <= 2^53), else text. Floats become double with
    NaN as NULL. Timestamps become ``yyyy-MM-dd HH:mm:ss`` text; anything else
    becomes text. ``stats_from`` may give a DataFrame with the same integer
    columns and values (e.g. before removing duplicates) to take the ranges from,
    which saves recomputing ``df`` for the statistics.
    """
    ints = [f for f in df.schema.fields if _is_integer(f.dataType)]
    stats = _stats(stats_from if stats_from is not None else df, ints)
    index = {f.name: i for i, f in enumerate(ints)}
    cols = []
    for f in df.schema.fields:
        c, dt = F.col(f.name), f.dataType
        if _is_integer(dt):
            i = index[f.name]
            lo, hi = stats[f"mn{i}"], stats[f"mx{i}"]
            if lo is None or (EXPORT_INT_RANGE[0] <= lo and hi <= EXPORT_INT_RANGE[1]):
                out = c.cast("int")
            elif -EXACT_DOUBLE_LIMIT <= lo and hi <= EXACT_DOUBLE_LIMIT:
                out = c.cast("double")
            else:
                out = c.cast("string")
        elif _is_fractional(dt):
            out = _no_nan(f.name, dt).cast("double")
        elif isinstance(dt, T.StringType):
            out = c
        elif isinstance(dt, T.TimestampNTZType):
            out = F.substring(c.cast("string"), 1, 19)  # has no zone, so none may shift it
        elif isinstance(dt, T.TimestampType):
            out = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            out = c.cast("string")
        cols.append(out.alias(f.name))
    return df.select(*cols)
