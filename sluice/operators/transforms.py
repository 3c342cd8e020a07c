"""User-supplied row scorers applied by name.

A scorer is a function from a pandas DataFrame (a batch of rows) to a pandas
DataFrame; it may drop rows.  ``apply_transform`` runs it with
``mapInPandas``, so rows travel to Python in Arrow batches and the work is
spread over the partitions of the input.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Scorer:
    fn: Callable[[pd.DataFrame], pd.DataFrame]
    schema: str
    columns: tuple[str, ...] | None = None


_SCORERS: dict[str, Scorer] = {}


def register_scorer(name: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                    columns: tuple[str, ...] | None = None) -> None:
    """Register ``fn`` under ``name``; ``schema`` is the DDL of the rows it returns and
    ``columns`` the input columns it needs (all when None).

    The scorer's module is pickled by value, so executors do not need it
    installed; whatever it imports must be installed there.
    """
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
    _SCORERS[name] = Scorer(fn, schema, columns)


def registered_scorers() -> list[str]:
    return sorted(_SCORERS)


def apply_transform(df: DataFrame, name: str) -> DataFrame:
    """Apply the scorer registered as ``name`` to every row; keep the rows it returns."""
    scorer = _SCORERS[name]
    source = df.select(*scorer.columns) if scorer.columns else df
    fn = scorer.fn

    def run(batches):
        for batch in batches:
            out = fn(batch)
            if out is not None and len(out):
                yield out

    return source.mapInPandas(run, scorer.schema)
