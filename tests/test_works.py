"""Items joined through groups, and editions of one work, against plain union-find."""

from __future__ import annotations

import itertools
import random

from compare import smallest_reachable
from sluice.operators.graphs import joined_groups
from sluice.plans import books
from sluice.sources.tables import read_table


def test_long_chains_and_large_groups(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 700)
    pairs = [*itertools.pairwise(names[:300]), *itertools.pairwise(sorted(names[300:400])),
             *((names[400], other) for other in names[401:600]), *(rng.sample(names[600:], 2) for _ in range(60))]
    rows = [(item, str(k)) for k, pair in enumerate(pairs) for item in pair]
    members = spark.createDataFrame([*rows, *rows[:9], (None, "0"), (20_000, None)], "item long, place string")
    got = joined_groups(members, "item", "place").collect()
    assert len(got) == len({item for item, _ in rows})
    assert {r.item: r.root for r in got} == smallest_reachable(pairs)


def test_no_rows(spark):
    assert joined_groups(spark.createDataFrame([], "item long, place string"), "item", "place").isEmpty()


def test_works_of_small_catalogues(spark):
    records = [("4", "Dune ", ["F. Herbert", None]), ("3", "dune", ["x", "f. herbert"]), ("2", "DUNE", ["X"]),
               ("2", "Other", ["y"]), ("1", "other", ["Z", "Y "]), ("5", "Dune", None), ("6", " ", ["X"]), ("7", None, ["X"]),
               ("8", "dune", [" "]), ("9", "dune", [""])]
    rows = books.works(spark.createDataFrame(records, "isbn13 string, title string, names array<string>")).collect()
    assert {r.isbn13: (r.work_id, r.work_isbns) for r in rows} == {
        **dict.fromkeys("1234", ("1", 4)), **{alone: (alone, 1) for alone in "56789"}}


def test_works_of_the_feeds(spark, odd):
    messages = read_table(spark, odd, "book_messages")
    records = [(r.isbn13, r.title, r.names) for found, names in (
        (books.bestseller_candidates(messages), "array(author)"), (books.volume_candidates(messages), "authors"),
        (books.edition_candidates(messages), "author_names"))
        for r in found.selectExpr("isbn13", "title", f"{names} as names").collect()]
    first: dict[tuple, str] = {}
    links = [(isbn, first.setdefault((title.strip().lower(), name.strip().lower()), isbn)) for isbn, title, names in records
             for name in names or [] if title and title.strip() and name and name.strip()]
    root = smallest_reachable(links)
    assert {r.isbn13: r.work_id for r in books.catalogue_works(spark, odd).collect()} == {
        isbn: root.get(isbn, isbn) for isbn, _, _ in records}
