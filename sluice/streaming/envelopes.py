"""Broker envelopes: base64 JSON payloads decoded and classified.

The expressions are plain columns, so the same decoding serves a batch read
of landed deliveries and a ``readStream`` over the delivery folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard (RFC 4648) base64 alphabet with at most two trailing pad characters;
# together with a length that is a multiple of four this is exactly the padded
# standard form.  A single character class keeps the regex linear on long payloads.
BASE64_CHARS = r"^[A-Za-z0-9+/]*={0,2}$"


def is_standard_base64(data: Column) -> Column:
    """Whether text is padded standard base64."""
    return data.rlike(BASE64_CHARS) & (F.length(data) % 4 == 0)


def payload_text(data: Column) -> Column:
    """The UTF-8 text inside a base64 payload, or NULL when it is not base64 or not UTF-8."""
    ok64 = is_standard_base64(data)
    raw = F.when(ok64, F.unbase64(data))
    return F.when(F.is_valid_utf8(raw.cast("string")), raw.cast("string"))


def is_json(text: Column) -> Column:
    """Whether text is one JSON value and nothing else; false for NULL.

    The parser stops behind the first value, so the text is wrapped in a list,
    which must then be complete and hold one element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(F.try_parse_json(wrapped).isNotNull() & (F.json_array_length(wrapped) == 1), F.lit(False))


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Deliveries with ``status``, decoded ``payload`` text (ok rows only) and ``items``.

    status is ``no_data``, ``bad_base64``, ``bad_json`` or ``ok``; items is the
    length of a top-level JSON list, 1 for an object, else NULL.  Each step is
    its own projection over the previous one's columns, so the payload is
    decoded and parsed once per row.  Deliveries that are decoded already come
    back as they are.
    """
    if {"status", "payload", "items"} <= set(messages.columns):
        return messages
    # a repeated key is valid JSON; its last value counts
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    data = F.col("data")
    staged = (messages
              .withColumn("__b64", is_standard_base64(data))
              .withColumn("__text", payload_text(data))
              .withColumn("__json", is_json(F.col("__text"))))
    status = (F.when(data.isNull() | (data == ""), F.lit("no_data"))
              .when(~F.col("__b64"), F.lit("bad_base64"))
              .when(~F.col("__json"), F.lit("bad_json"))
              .otherwise(F.lit("ok")))
    with_status = staged.withColumn("status", status)
    ok = F.col("status") == "ok"
    first = F.regexp_extract(F.col("__text"), r"^\s*(\S)", 1)
    items = (F.when(~ok, F.lit(None).cast("int"))
             .when(first == "[", F.json_array_length(F.col("__text")))
             .when(first == "{", F.lit(1)))
    return (with_status.withColumn("payload", F.when(ok, F.col("__text")))
            .withColumn("items", items.cast("int"))
            .drop("__b64", "__text", "__json"))
