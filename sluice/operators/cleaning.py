"""Cleaning and enrichment: lenient typing, recency filters, validation,
dedupe, code decoding, banding, rule-based classes, keys and stamps.

Everything here is a column expression or a narrow projection, except
``dedupe`` and ``audit``, which aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sluice.operators.windows import latest


def recent(df: DataFrame, col: str, span: str, as_of: dt.date | dt.datetime, days: int = 7) -> DataFrame:
    """Rows of ``col`` in a span ending at ``as_of``: ``today``, ``yesterday``,
    ``this_month``, ``last_days`` (the ``days`` before, up to ``as_of``) or
    ``last_year``.  Always a range filter on a literal, so it pushes down to
    the scan and prunes date partitions."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    c = F.to_date(F.col(col))
    if span == "today":
        return df.where(c == F.lit(day))
    if span == "yesterday":
        return df.where(c == F.lit(day - dt.timedelta(days=1)))
    if span == "this_month":
        return df.where((c >= F.lit(day.replace(day=1))) & (c <= F.lit(day)))
    if span == "last_days":
        return df.where((c > F.lit(day - dt.timedelta(days=days))) & (c <= F.lit(day)))
    if span == "last_year":
        return df.where((c > F.lit(day - dt.timedelta(days=365))) & (c <= F.lit(day)))
    raise ValueError(f"unknown span {span!r}")


def coerce(df: DataFrame, types: Mapping[str, DataType | str], sentinels: Sequence[str] = (".",),
           keys: Sequence[str] = (), drop_empty_rows: bool = True) -> DataFrame:
    """Lenient typing: sentinel text (such as ``.``) and values that do not parse
    become NULL; rows without keys and rows with every column NULL are dropped."""
    out = df
    for name, kind in types.items():
        c = F.col(name)
        cleaned = F.when(~F.trim(c.cast("string")).isin(*sentinels), c) if sentinels else c
        out = out.withColumn(name, cleaned.try_cast(kind))
    for k in keys:
        out = out.where(F.col(k).isNotNull())
    if drop_empty_rows:
        out = out.where(F.greatest(*[F.col(c).isNotNull() for c in out.columns]))
    return out


def validate(df: DataFrame, required: Sequence[str], zero_is_missing: bool = True,
             numeric: Sequence[str] = (), dates: Mapping[str, str] | None = None,
             json_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejects); rejects carry ``error`` naming the first
    failed rule.  Rules run in order: required fields (missing means NULL or
    empty text, and 0 too unless ``zero_is_missing`` is False), numeric text,
    date text in the given format, JSON text.  The two outputs are disjoint and
    together hold every input row."""
    checks: list[Column] = []

    def missing(c: str) -> Column:
        col = F.col(c)
        kind = df.schema[c].dataType.simpleString()
        cond = col.isNull()
        if kind == "string":
            cond = cond | (F.trim(col) == "")
        elif zero_is_missing and kind in ("int", "bigint", "double", "float", "smallint", "tinyint"):
            cond = cond | (col == 0)
        return cond

    names = F.filter(F.array(*[F.when(missing(c), F.lit(c)) for c in required]),
                     lambda x: x.isNotNull())
    checks.append(F.when(F.size(names) > 0,
                         F.concat(F.lit("Missing required fields: "), F.array_join(names, ", "))))
    for c in numeric:
        checks.append(F.when(F.col(c).isNotNull() & F.col(c).cast("string").try_cast("double").isNull(),
                             F.lit(f"Invalid numeric value in {c}")))
    for c, fmt in (dates or {}).items():
        checks.append(F.when(F.col(c).isNotNull()
                             & F.try_to_timestamp(F.col(c).cast("string"), F.lit(fmt)).isNull(),
                             F.lit(f"Invalid date in {c}")))
    for c in json_cols:
        checks.append(F.when(F.col(c).isNotNull() & F.try_parse_json(F.col(c)).isNull(),
                             F.lit(f"Invalid JSON in {c}")))
    tagged = df.withColumn("error", F.coalesce(*checks))
    return (tagged.where(F.col("error").isNull()).drop("error"),
            tagged.where(F.col("error").isNotNull()))


def audit(df: DataFrame, expected: Sequence[str], input_rows: DataFrame | None = None) -> DataFrame:
    """One row: missing and extra columns against ``expected``, rows with a NULL
    ``*_id`` column, emptiness and (given the input) rows that were skipped."""
    missing_cols = [c for c in expected if c not in df.columns]
    extra = [c for c in df.columns if c not in expected]
    ids = [c for c in df.columns if c.endswith("_id")]
    null_ids = (F.count_if(F.greatest(*[F.col(c).isNull() for c in ids])) if ids
                else F.lit(0).cast("bigint"))
    stats = df.agg(F.count(F.lit(1)).alias("output_rows"), null_ids.alias("null_id_rows"))
    if input_rows is not None:
        stats = stats.crossJoin(input_rows.agg(F.count(F.lit(1)).alias("input_rows")))
    else:
        stats = stats.withColumn("input_rows", F.lit(None).cast("bigint"))
    return stats.select(
        F.array(*[F.lit(c) for c in missing_cols]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
        "null_id_rows", "output_rows", (F.col("output_rows") == 0).alias("is_empty"),
        "input_rows", (F.col("input_rows") - F.col("output_rows")).alias("skipped_rows"))


def dedupe(df: DataFrame, keys: Sequence[str] | None = None, order: str | None = None) -> DataFrame:
    """``SELECT DISTINCT`` without keys; with keys, one row per key (the greatest
    ``order`` when given, else any)."""
    if not keys:
        return df.distinct()
    if order:
        return latest(df, list(keys), order)
    return df.dropDuplicates(list(keys))


def decode(code: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Label of a code from a fixed code list (a map literal); ``default`` for
    unknown codes and NULL."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    label = F.try_element_at(lookup, code.cast("string"))
    return label if default is None else F.coalesce(label, F.lit(default))


def decode_list(codes: Column, mapping: Mapping[str, str]) -> Column:
    """Labels of a list of codes, order kept, unknown codes dropped."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.filter(F.transform(codes, lambda c: F.try_element_at(lookup, c.cast("string"))),
                    lambda x: x.isNotNull())


def band(value: Column, edges: Sequence[float], labels: Sequence[str], upper_inclusive: bool = False) -> Column:
    """Label of the interval a value falls in; ``len(labels) == len(edges) + 1``.

    With ``upper_inclusive`` the intervals are (a, b], else [a, b).  NULL stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = value <= edge if upper_inclusive else value < edge
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(value.isNotNull(), F.lit(labels[-1])) if expr is not None else \
        F.when(value.isNotNull(), F.lit(labels[-1]))
    return expr


def classify(text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str,
             empty: str | None = None) -> Column:
    """Label of the first rule with a case-insensitive substring hit; ``default``
    otherwise, and ``empty`` (when given) for NULL or blank text."""
    t = F.lower(F.coalesce(text, F.lit("")))
    expr = None
    for label, needles in rules:
        cond = F.greatest(*[F.contains(t, F.lit(n.lower())) for n in needles]) if len(needles) > 1 \
            else F.contains(t, F.lit(needles[0].lower()))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    out = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    if empty is not None:
        out = F.when(F.trim(F.coalesce(text, F.lit(""))) == "", F.lit(empty)).otherwise(out)
    return out


def resolve_key(candidates: Sequence[Column], strip: str = "-", length: int | None = None) -> Column:
    """First non-empty identifier among ``candidates`` with ``strip`` characters
    removed; NULL when none qualifies (or none has ``length`` characters)."""
    cleaned = [F.nullif(F.trim(F.translate(c, strip, "")), F.lit("")) for c in candidates]
    if length is not None:
        cleaned = [F.when(F.length(c) == length, c) for c in cleaned]
    return F.coalesce(*cleaned)


def stamp(df: DataFrame, source: str, loaded_at: dt.datetime, id_cols: Sequence[str] = (),
          prefix: str = "") -> DataFrame:
    """Adds the source, the load time and a deterministic record id (a hash of
    the source and the id columns, or of the whole row), so a rerun stamps the
    same ids."""
    parts = [F.col(c).cast("string") for c in (id_cols or df.columns)]
    rid = F.sha2(F.concat_ws("\u0001", F.lit(source), *[F.coalesce(p, F.lit("\u0000")) for p in parts]), 256)
    return (df.withColumn("source", F.lit(source)).withColumn("loaded_at", F.lit(loaded_at))
            .withColumn("record_id", F.concat(F.lit(prefix), rid) if prefix else rid))


def schema_diff(df: DataFrame, schema: StructType) -> dict[str, list[str]]:
    """Columns missing from ``df`` and columns ``df`` has beyond ``schema``."""
    want = [f.name for f in schema.fields]
    return {"missing": [c for c in want if c not in df.columns],
            "extra": [c for c in df.columns if c not in want]}
