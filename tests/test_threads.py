"""Reply depths against following every chain of parents."""

from __future__ import annotations

import random

import pytest

from compare import assert_same, duck_connection
from sluice.plans.sports_sql import CHANNEL_AUDIENCE_OVERLAP_SQL
from sluice.plans.threads import channel_audience_overlap, comment_reply_depth, reply_depths
from sluice.sources.tables import read_table

NO_END = None


def depth_of(parents: dict, comment: str) -> int | None:
    seen, depth = set(), 0
    while comment in parents:
        if comment in seen:
            return NO_END
        seen.add(comment)
        if parents[comment] is None:
            return depth
        comment, depth = parents[comment], depth + 1
    return depth


def test_depths_of_long_broken_and_endless_chains(spark):
    rng = random.Random(1)
    parents = {f"c{k}": f"c{k - 1}" if k else None for k in range(40)}
    parents |= {"lost": "gone", "below": "lost", "": None, "empty": "", "self": "self", "x": "y", "y": "z", "z": "x",
                "under": "x"}
    parents |= {f"r{k}": rng.choice([None, "c7", "gone", *(f"r{j}" for j in range(60))]) for k in range(60)}
    comments = spark.createDataFrame([(i, "v", p) for i, p in parents.items()],
                                     "comment_id string, video_id string, parent_id string")
    got = {r.comment_id: r.depth for r in reply_depths(comments).collect()}
    assert got == {i: depth_of(parents, i) for i in parents}


def test_every_comment_counts_once(spark, odd):
    rows = comment_reply_depth(spark, odd).collect()
    comments = read_table(spark, odd, "video_comments").select("comment_id").distinct().count()
    assert sum(r.comments for r in rows) == comments
    assert all(0 <= r.reply_share <= 1 for r in rows)
    assert len({(r.video_id, r.depth) for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shared_audiences_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(channel_audience_overlap(spark, tables), duck_connection(tables, ["videos", "video_comments"]),
                CHANNEL_AUDIENCE_OVERLAP_SQL)
