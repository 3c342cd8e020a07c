"""Streaming loads equal their batch jobs, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from sluice.plans import books, sports, transit
from sluice.sources.changes import compact_changes, read_merged, write_changes
from sluice.sources.tables import feed_schema, read_table
from sluice.streaming import board, comments
from sluice.streaming import books as book_stream
from sluice.streaming import transit as transit_stream


def _land(df, folder: str, parts: int) -> None:
    """Land a feed as ``parts`` files in ``folder`` (appending)."""
    df.repartition(parts).write.mode("append").parquet(folder)


def _same(a, b) -> None:
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_transit_load_resumes_without_loss_or_repeats(spark, odd, scratch_dir):
    feeds = {f: read_table(spark, odd, f) for f in transit_stream.FEEDS}
    landing = {f: os.path.join(scratch_dir, "landing", f) for f in feeds}
    first = {f: df.where(F.hour("recorded_at") < 12) for f, df in feeds.items()}
    second = {f: df.where(~(F.hour("recorded_at") < 12)) for f, df in feeds.items()}
    for f in feeds:
        _land(first[f], landing[f], 2)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    transit_stream.start_transit_load(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    for f in feeds:
        _land(second[f], landing[f], 3)
    transit_stream.start_transit_load(spark, landing, table, ck).awaitTermination()
    # A third start finds nothing new and must not repeat anything.
    transit_stream.start_transit_load(spark, landing, table, ck).awaitTermination()
    expected = transit.conform_transit(feeds["stop_predictions"], feeds["platform_minutes"],
                                       feeds["train_positions"])
    _same(transit_stream.read_integrated(spark, table), expected)


def test_transit_load_adds_new_optional_columns(spark, odd, scratch_dir):
    feeds = {f: read_table(spark, odd, f) for f in transit_stream.FEEDS}
    landing = {f: os.path.join(scratch_dir, "landing", f) for f in feeds}
    for f, df in feeds.items():
        _land(df.where(F.dayofmonth("recorded_at") <= 15), landing[f], 1)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    transit_stream.start_transit_load(spark, landing, table, ck).awaitTermination()
    later = feeds["train_positions"].where(F.dayofmonth("recorded_at") > 15) \
        .withColumn("speed", F.lit(12.5))
    _land(later, landing["train_positions"], 1)
    for f in ("stop_predictions", "platform_minutes"):
        _land(feeds[f].where(F.dayofmonth("recorded_at") > 15), landing[f], 1)
    transit_stream.start_transit_load(spark, landing, table, ck,
                                      extra_fields={"train_positions": "speed double"}).awaitTermination()
    out = transit_stream.read_integrated(spark, table)
    assert "speed" in out.columns
    total = sum(df.count() for df in feeds.values()) - feeds["platform_minutes"].where(
        F.col("source") != "wmata").count() - feeds["stop_predictions"].where(
        (F.col("source") == "mbta") & F.col("prediction_id").isNull()).count()
    assert out.count() == total
    speeds = out.where(F.col("data_type") == "position").groupBy(F.col("speed").isNull()).count().collect()
    assert len(speeds) == 2


def test_board_stream_equals_batch_keys(spark, odd, scratch_dir):
    raw = read_table(spark, odd, "platform_minutes")
    landing = os.path.join(scratch_dir, "landing")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    late = F.col("recorded_at") < F.expr("timestamp '2025-03-20'")
    for part in (raw.where(~late), raw.where(late), raw.limit(50)):  # the oldest rows land last, some again
        _land(part, landing, 1)
        board.start_board_dedupe(spark, landing, table, ck).awaitTermination()
    out = board.read_board(spark, table)
    keys = raw.select("station_code", "train_line", "destination_name",
                      F.date_trunc("minute", "recorded_at").alias("recorded_minute")).distinct()
    _same(out.select(*board.BOARD_KEY), keys)


def test_board_state_is_bounded_and_late_rows_count_once(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, name) for name in ("landing", "table", "ck"))
    start, schema = dt.datetime(2025, 3, 1), feed_schema("platform_minutes")

    def land(minutes) -> dict:
        rows = [("wmata", f"p{m}", "A01", None, None, "End", None, "3", start + dt.timedelta(minutes=m)) for m in minutes]
        _land(spark.createDataFrame(rows, schema), landing, 1)
        query = board.start_board_dedupe(spark, landing, table, ck, remember_minutes=30)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    land(range(0, 600, 2))
    land([*range(590, 620), 1, 1, 4])  # repeats, a late minute twice, and a late repeat
    state = land([1, 3, 5000])
    assert state["numRowsTotal"] < 50
    minutes = sorted((r.recorded_minute - start).total_seconds() / 60 for r in board.read_board(spark, table).collect())
    assert minutes == sorted({*range(0, 600, 2), *range(590, 620), 1, 3, 5000})


@pytest.mark.parametrize("order", ["published_at", "published_at desc", "comment_id"])
def test_comments_count_whenever_they_land(spark, odd, scratch_dir, order):
    raw = read_table(spark, odd, "video_comments")
    landing = os.path.join(scratch_dir, "landing")
    cpath, totals, ck = (os.path.join(scratch_dir, name) for name in ("comments", "totals", "ck"))
    rows = raw.withColumn("third", F.ntile(3).over(Window.orderBy(F.expr(order.split()[0]).desc() if " " in order
                                                                  else F.col(order))))
    for third in (1, 2, 3, 2):  # the last landing repeats one
        _land(rows.where(F.col("third") == third).drop("third"), landing, 1)
        comments.start_comment_totals(spark, landing, cpath, totals, ck).awaitTermination()
    scored = sports.comments_table(raw)
    want = scored.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("sentiment_score").alias("mean_sentiment"),
        F.max("published_at").alias("last_comment_at"))
    _same(comments.read_video_sentiment(spark, totals), want)
    assert spark.read.parquet(cpath).count() == scored.count()


def test_catalogue_stream_equals_batch_and_redelivery_is_harmless(spark, odd, scratch_dir):
    raw = read_table(spark, odd, "book_messages")
    landing = os.path.join(scratch_dir, "landing")
    _land(raw, landing, 3)
    root, ck = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "ck")
    book_stream.start_catalogue_merge(spark, landing, root, ck, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert os.path.exists(os.path.join(root, "volumes", "merged", "v000001", "_SUCCESS"))
    _land(raw.limit(40), landing, 1)  # redelivered messages
    book_stream.start_catalogue_merge(spark, landing, root, ck).awaitTermination()
    _same(book_stream.read_catalogue(spark, root, "bestsellers"), books.bestsellers_table(raw))
    _same(book_stream.read_catalogue(spark, root, "volumes"), books.volumes_table(raw))
    _same(book_stream.read_catalogue(spark, root, "editions"), books.editions_table(raw))


def test_changes_merge_in_any_order_and_once_compacted(spark, scratch_dir):
    root, keys, order = os.path.join(scratch_dir, "t"), ("k", "day"), ("at",)
    schema = spark.createDataFrame([], "k string, day date, at long, v string").schema
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    batches = [[("a", day, 5, "new"), ("b", None, 1, "b")], [("a", day, 3, "old"), (None, day, 1, "n"), (None, day, 2, "n2")],
               [("a", other, 1, "x"), ("b", None, 2, "b2")], []]
    want = {("a", day): "new", ("b", None): "b2", (None, day): "n2", ("a", other): "x"}
    read = lambda through=None: {(r.k, r.day): r.v for r in read_merged(spark, root, schema, keys, order, through).collect()}
    write = lambda k: write_changes(spark.createDataFrame(batches[k], schema), root, k, keys, order, ["day"])
    assert read() == {}
    for k in range(4):
        write(k)
    assert read() == want and read(0) == {("a", day): "new", ("b", None): "b"}
    files = {f for f in spark.read.parquet(f"{root}/changes").inputFiles()}
    compact_changes(spark, root, schema, keys, order, 1, ["day"])
    write(1)  # a replay of what is merged
    assert read() == want
    compact_changes(spark, root, schema, keys, order, 3, ["day"])
    assert read() == want and {r.v for r in spark.read.parquet(f"{root}/merged/v000003").collect()} == set(want.values())
    kept = set(spark.read.parquet(f"{root}/changes").inputFiles())
    assert {f for f in files if "load_batch=1/" not in f} <= kept  # others' rows were not written again


def test_generic_incremental_ingest_processes_each_file_once(spark, odd, scratch_dir):
    from sluice.streaming.incremental import batch_partition_sink, ingest_incremental

    raw = read_table(spark, odd, "video_stats")
    landing = os.path.join(scratch_dir, "landing")
    _land(raw, landing, 2)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    schema = raw.schema

    def keep_counted(df):
        return df.where(F.col("view_count").isNotNull())

    ingest_incremental(spark, landing, schema, keep_counted, batch_partition_sink(table), ck).awaitTermination()
    _land(raw, landing, 1)
    ingest_incremental(spark, landing, schema, keep_counted, batch_partition_sink(table), ck).awaitTermination()
    ingest_incremental(spark, landing, schema, keep_counted, batch_partition_sink(table), ck).awaitTermination()
    assert spark.read.parquet(table).count() == 2 * keep_counted(raw).count()
