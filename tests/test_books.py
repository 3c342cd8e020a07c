"""Book-catalogue jobs against reference SQL and hand-built deliveries."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os

import pytest

from compare import assert_same, duck_connection
from sluice.plans import books, books_sql
from sluice.sources.tables import feed_schema
from sluice.streaming.envelopes import decode_envelopes

FEEDS = ["book_messages"]

CASES = [
    (books.decode_book_messages, books_sql.DECODE_BOOK_MESSAGES_SQL),
    (books.upsert_bestsellers, books_sql.BESTSELLERS_SQL),
    (books.upsert_volumes, books_sql.VOLUMES_SQL),
    (books.upsert_editions, books_sql.EDITIONS_SQL),
    (books.catalogue_isbn_spine, books_sql.CATALOGUE_ISBN_SPINE_SQL),
    (books.book_availability, books_sql.BOOK_AVAILABILITY_SQL),
    (books.genre_books, books_sql.GENRE_BOOKS_SQL),
    (books.pending_book_isbns, books_sql.PENDING_BOOK_ISBNS_SQL),
    (books.volume_price_gaps, books_sql.VOLUME_PRICE_GAPS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connection(sf001, FEEDS)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck_connection(odd, FEEDS)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd, odd_con, job, sql):
    assert_same(job(spark, odd), odd_con, sql)


def _b64(obj) -> str:
    return base64.b64encode(json.dumps(obj).encode("utf-8")).decode("ascii")


def test_envelope_classes(spark):
    t = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
    attrs = ("nyt", "2025-01-05")
    # Made-up deliveries for the test, one per class of defect.
    rows = [
        ("m1", t, "nyt-bestsellers", attrs, None),
        ("m2", t, "nyt-bestsellers", attrs, ""),
        ("m3", t, "nyt-bestsellers", attrs, "not base64!"),
        ("m4", t, "nyt-bestsellers", attrs, "abc"),
        ("m5", t, "nyt-bestsellers", attrs, base64.b64encode(b'[{"rank": 1').decode()),
        ("m6", t, "nyt-bestsellers", attrs, base64.b64encode(b"\xff\xfe[]").decode()),
        ("m7", t, "nyt-bestsellers", attrs, _b64([{"rank": 1}, {"rank": 2}])),
        ("m8", t, "nyt-bestsellers", attrs, _b64({"error": "quota"})),
        ("m9", t, "nyt-bestsellers", attrs, _b64(5)),
        ("m10", t, "nyt-bestsellers", attrs, base64.b64encode(b'[{"a": 1}] x').decode()),
        ("m11", t, "nyt-bestsellers", attrs, base64.b64encode(b'[1, 2], [3]').decode()),
        ("m12", t, "nyt-bestsellers", attrs, base64.b64encode(b' {"a": 1, "a": 2} ').decode()),
    ]
    df = spark.createDataFrame(rows, feed_schema("book_messages"))
    got = {r.message_id: (r.status, r.items) for r in decode_envelopes(df).collect()}
    assert got == {"m1": ("no_data", None), "m2": ("no_data", None), "m3": ("bad_base64", None),
                   "m4": ("bad_base64", None), "m5": ("bad_json", None), "m6": ("bad_json", None),
                   "m7": ("ok", 2), "m8": ("ok", 1), "m9": ("ok", None),
                   "m10": ("bad_json", None), "m11": ("bad_json", None), "m12": ("ok", 1)}


def test_redelivery_changes_nothing(spark):
    t1 = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    attrs = ("nyt", "2025-01-05")
    item = {"rank": 1, "title": "A", "primary_isbn13": "978-0-00-000000-1",
            "_bestseller_date": "2025-01-05", "_list_name_from_api": "Fiction"}
    newer = dict(item, title="B")
    rows = [("a", t1, "nyt-bestsellers", attrs, _b64([item])),
            ("b", t2, "nyt-bestsellers", attrs, _b64([newer]))]
    once = spark.createDataFrame(rows, feed_schema("book_messages"))
    twice = spark.createDataFrame(rows + rows, feed_schema("book_messages"))
    a = [tuple(r) for r in books.bestsellers_table(once).collect()]
    b = [tuple(r) for r in books.bestsellers_table(twice).collect()]
    assert a == b and len(a) == 1 and a[0][0] == "9780000000001" and a[0][7] == "B"


def test_quarantine_holds_what_is_not_loaded(spark):
    t = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
    attrs = ("nyt", "2025-01-05")
    good = {"rank": 1, "primary_isbn13": "9780000000001"}
    rows = [("m1", t, "nyt-bestsellers", attrs, _b64([good, 5, {"rank": 2}, "x", None, good | {"rank": "odd"}])),
            ("m2", t, "nyt-bestsellers", attrs, _b64(good)), ("m3", t, "elsewhere", attrs, _b64([good])),
            ("m4", t, "google-books", attrs, "!"), ("m5", t, None, attrs, _b64([])),
            ("m6", t, "open-library", attrs, _b64([])),
            ("m7", t, "google-books", attrs, _b64([{"volumeInfo": {"industryIdentifiers": [
                {"type": "ISBN_13", "identifier": "978"}]}}])),
            ("m8", t, "open-library", attrs, _b64([{"isbn_13": ["", "978-0000000002"]}, {"isbn_13": []}]))]
    df = spark.createDataFrame(rows, feed_schema("book_messages"))
    got = {(r.message_id, r.item_index, r.error) for r in books.quarantined(df).collect()}
    assert got == {("m1", 1, "not_object"), ("m1", 2, "no_isbn13"), ("m1", 3, "not_object"), ("m1", 4, "not_object"),
                   ("m2", None, "not_list"), ("m3", None, "unknown_subscription"), ("m4", None, "bad_base64"),
                   ("m5", None, "unknown_subscription"), ("m7", 0, "no_isbn13"), ("m8", 1, "no_isbn13")}
    assert books.bestseller_candidates(df).count() == 2 and books.edition_candidates(df).count() == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_field_inventory_equals_plain_reading(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found: dict[tuple, list] = {}
    for row in spark.read.parquet(os.path.join(tables, "book_messages.parquet")).collect():
        try:
            items = json.loads(base64.b64decode(row.data or "", validate=True).decode())
        except ValueError:
            continue
        try:
            day = dt.date.fromisoformat(row.attributes.ingest_date)
        except (AttributeError, TypeError, ValueError):
            day = None
        for item in items if isinstance(items, list) else []:
            if isinstance(item, dict):
                fields = dict(item) | {f"{k}_{i}": v for k, inner in item.items() if isinstance(inner, dict)
                                       for i, v in inner.items()}
                for name, value in fields.items():
                    found.setdefault((row.subscription, name), []).append((value is None, day))
    want = {(*key, len(seen), sum(empty for empty, _ in seen), min((d for _, d in seen if d), default=None),
             max((d for _, d in seen if d), default=None)) for key, seen in found.items()}
    assert want and {tuple(row) for row in books.catalogue_field_inventory(spark, tables).collect()} == want
