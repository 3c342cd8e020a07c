"""Projection and reshaping: payload paths onto schemas, records out of
envelopes, parallel arrays, wide-to-long, dynamic keys, name/value lists.

All of these are narrow: each output row depends on one input row, so they
run inside a single stage and never shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def path_column(path: str) -> Column:
    """Column for a payload path such as ``a.b`` or ``a[0].b`` (missing parts give NULL)."""
    col: Column | None = None
    for part in path.split("."):
        m = re.fullmatch(r"([^\[\]]+)((?:\[\d+\])*)", part)
        if not m:
            raise ValueError(f"bad path segment {part!r} in {path!r}")
        name, idx = m.group(1), m.group(2)
        col = F.col(name) if col is None else col.getField(name)
        for i in re.findall(r"\[(\d+)\]", idx):
            col = F.get(col, int(i))
    return col


def conform(df: DataFrame, mapping: Mapping[str, str | Column], schema: str | None = None) -> DataFrame:
    """One ``select`` mapping source paths (or expressions) onto output columns.

    ``schema`` (DDL) casts every output column leniently with ``try_cast``;
    paths that are absent from ``df``'s schema are rejected by the analyser,
    so declare optional fields in the read schema to get NULLs.
    """
    cols = [(path_column(src) if isinstance(src, str) else src).alias(name)
            for name, src in mapping.items()]
    out = df.select(*cols)
    if schema:
        from pyspark.sql.types import StructType
        types = {f.name: f.dataType for f in StructType.fromDDL(schema).fields}
        out = out.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                           for c in out.columns])
    return out


def explode_records(df: DataFrame, path: str, carry: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per element of an array of structs, with ``carry`` parent columns repeated."""
    arr = path_column(path)
    if position:
        exploded = df.select(*carry, F.posexplode(arr).alias(position, "__rec"))
        return exploded.select(*carry, position, "__rec.*")
    return df.select(*carry, F.inline(arr))


def zip_series(df: DataFrame, arrays: Sequence[str], names: Sequence[str] | None = None,
               carry: Sequence[str] = ()) -> DataFrame:
    """Parallel arrays to one row per position; shorter arrays pad with NULL."""
    names = list(names or [a.split(".")[-1] for a in arrays])
    zipped = F.arrays_zip(*[path_column(a).alias(n) for a, n in zip(arrays, names)])
    return df.select(*carry, F.inline(zipped))


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "keyword",
         value: str = "value", skip: Sequence[str] = ("isPartial",)) -> DataFrame:
    """Wide value columns to (var, value) rows; skips flag columns and NULL values."""
    keep = [v for v in values if v not in skip]
    long = df.unpivot(list(ids), keep, var, value)
    return long.where(F.col(value).isNotNull())


def map_to_records(df: DataFrame, col: str, key_name: str = "segment", value_name: str = "value",
                   carry: Sequence[str] = (), exclude: Sequence[str] = (),
                   empty_key: str = "unknown_time") -> DataFrame:
    """An object with varying keys (a map) to one row per key and value.

    The empty key becomes ``empty_key``; keys in ``exclude`` are dropped.
    """
    m = F.col(col)
    if exclude:
        m = F.map_filter(m, lambda k, v: ~k.isin(*exclude))
    entries = F.map_entries(m)
    out = df.select(*carry, F.inline(entries))
    return out.select(*carry, F.when(F.col("key") == "", F.lit(empty_key)).otherwise(F.col("key"))
                      .alias(key_name), F.col("value").alias(value_name))


def is_object(value: Column) -> Column:
    """Whether a ``VARIANT`` is an object; false for NULL."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def object_records(df: DataFrame, col: str, carry: Sequence[str] = ()) -> DataFrame:
    """``carry``, ``key`` and ``value`` for every key of the ``VARIANT`` object in ``col``.

    Keys needn't be known and values may be of any kind.  What isn't an
    object, an empty list for instance, gives no rows.
    """
    entries = F.map_entries(F.try_variant_get(F.when(is_object(F.col(col)), F.col(col)), "$", "map<string,variant>"))
    return df.select(*carry, F.inline(entries))


def pick(arr: Column, key_field: str, key: str, value_field: str, last: bool = False) -> Column:
    """Value of the first (or last) element of a name/value list whose name equals ``key``."""
    hits = F.filter(arr, lambda x: x[key_field] == F.lit(key))
    chosen = F.try_element_at(hits, F.lit(-1)) if last else F.get(hits, 0)
    return chosen[value_field]


def pluck(arr: Column, field: str, sep: str | None = None) -> Column:
    """A field of every record in a list: an array (NULL when empty) or text joined by ``sep``."""
    values = F.filter(F.transform(arr, lambda x: x[field]), lambda v: v.isNotNull())
    if sep is not None:
        return F.array_join(values, sep)
    return F.when(F.size(values) > 0, values)


def one_or_many(json_text: Column, element_schema: str) -> Column:
    """A JSON value that is either one object or a list of them, as a list."""
    return F.when(F.regexp_like(json_text, F.lit(r"^\s*\[")),
                  F.from_json(json_text, f"array<{element_schema}>")) \
        .otherwise(F.array(F.from_json(json_text, element_schema)))


def overflow_json(df: DataFrame, promoted: Sequence[str], col: str = "extra") -> DataFrame:
    """Keeps the promoted columns and folds every other column into one JSON text
    column (NULL when there is nothing else)."""
    rest = [c for c in df.columns if c not in promoted]
    if not rest:
        return df.select(*promoted, F.lit(None).cast("string").alias(col))
    packed = F.to_json(F.struct(*[F.col(c) for c in rest]))
    return df.select(*promoted, F.when(packed != "{}", packed).alias(col))


def unnest(df: DataFrame, col: str, sep: str | None = None, out: str | None = None) -> DataFrame:
    """Array (or ``sep``-delimited text) to one row per trimmed element; empty lists give no row."""
    values = F.split(F.col(col), re.escape(sep)) if sep is not None else F.col(col)
    name = out or col
    exploded = df.withColumn(name, F.explode(values))
    if sep is not None:
        exploded = exploded.withColumn(name, F.trim(F.col(name)))
    return exploded


def row_total(cols: Sequence[str]) -> Column:
    """Sum of several numeric-text columns, NULL and bad values read as 0."""
    parts = [F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total
