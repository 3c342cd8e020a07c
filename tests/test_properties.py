"""Property tests: merges are idempotent and order-free, rewritten joins equal
their naive forms, and validation partitions its input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from sluice.operators import cleaning, joins

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]),
                          st.integers(0, 50), st.text(alphabet="xyz", max_size=3)), max_size=25)


words = st.text(alphabet="abcde ", min_size=0, max_size=12)


@SETTINGS
@given(texts=st.lists(words, max_size=15), patterns=st.lists(words, min_size=1, max_size=6))
def test_substring_join_equals_naive(spark, texts, patterns):
    t = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    p = spark.createDataFrame([(x,) for x in dict.fromkeys(patterns)], "p string")
    want = sorted((i, x) for i, s in enumerate(texts) for x in dict.fromkeys(patterns) if x in s)
    for chars in (5, 1_000_000):
        got = sorted(spark_rows(joins.contains_join(t, "t", p, "p", chars_at_once=chars).select("id", "p")))
        assert got == want


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["x", "", None, " "]), st.sampled_from(["1", "a", None])),
                       max_size=20))
def test_validation_partitions_its_input(spark, values):
    df = spark.createDataFrame(values, "name string, amount string")
    valid, rejects = cleaning.validate(df, ["name"], numeric=["amount"])
    assert valid.count() + rejects.count() == len(values)
    assert valid.join(rejects.drop("error"), ["name", "amount"], "left_semi").where(
        F.col("name").isNotNull() & F.col("amount").isNotNull()).count() == 0
