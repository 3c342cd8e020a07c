"""Route one stream of messages to several sinks, one filter per route.

Each micro-batch is persisted once and every route writes its slice, so a
message type feeding three tables is read once; routes must be idempotent
per batch (write by batch id), because ``foreachBatch`` may replay a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

Route = tuple[Column, Callable[[DataFrame, int], None]]


def route_batch(batch: DataFrame, batch_id: int, routes: Mapping[str, Route]) -> None:
    """Write every route's slice of one micro-batch."""
    batch.persist()
    try:
        for _, (condition, sink) in routes.items():
            sink(batch.where(condition), batch_id)
    finally:
        batch.unpersist()


def router(routes: Mapping[str, Route]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying ``routes``."""
    return lambda batch, batch_id: route_batch(batch, batch_id, routes)
