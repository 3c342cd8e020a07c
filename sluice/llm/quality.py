"""Text quality from how well examples of each label help to compress a text.

One zstandard dictionary is built from accepted texts and one from rejected
ones.  A text that resembles the accepted ones is smaller with their
dictionary.  The difference of the two compressed sizes, divided by the text's
own size, is turned into a probability by a logistic curve that is fitted on
labelled texts outside the dictionaries.

Texts are compressed in short pieces that know the dictionary alone.  In one
piece, a long text would soon find its matches in itself, and all but its
beginning would count for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.staging import stage

DICTIONARY_BYTES = 256 << 10
LEVEL = 3
#: Bytes of one dictionary example, and how many a single text gives at most.
PART_BYTES = 512
PARTS_PER_TEXT = 24
#: Bytes of a text that are compressed at a time.
PIECE_BYTES = 4 << 10


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of rejected and accepted texts, and the logistic curve."""

    rejected: bytes
    accepted: bytes
    slope: float = 0.0
    intercept: float = 0.0


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(content)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(text: Column, model: QualityModel) -> Column:
    """Compressed size of all pieces with the rejected texts' dictionary less
    that with the accepted ones', over the size of the text; 0 for null and
    empty texts."""
    if not (model.rejected and model.accepted):
        return F.lit(0.0)

    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        rejected, accepted = _compressor(model.rejected), _compressor(model.accepted)
        out = np.zeros(len(texts))
        for i, value in enumerate(texts):
            if value.is_valid and (data := memoryview(value.as_buffer())).nbytes:
                pieces = (data[k:k + PIECE_BYTES] for k in range(0, data.nbytes, PIECE_BYTES))
                out[i] = sum(len(rejected.compress(p)) - len(accepted.compress(p)) for p in pieces) / data.nbytes
        return pa.array(out)

    return difference(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that ``text`` is of the accepted kind."""
    return F.lit(1.0) / (1 + F.exp(-(size_difference(text, model) * model.slope + model.intercept)))


def _example_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts that are spread evenly over each whole text."""
    for batch in batches:
        labels, parts = [], []
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            data = (text or "").encode()
            starts = range(0, len(data), PART_BYTES)
            for k in range(0, len(starts), max(1, -(-len(starts) // PARTS_PER_TEXT))):
                labels.append(label)
                parts.append(data[starts[k]:starts[k] + PART_BYTES])
        yield pa.record_batch({"label": pa.array(labels, pa.int32()), "part": pa.array(parts, pa.binary())})


def _dictionary(parts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too few examples: they are the dictionary
        return b"".join(parts)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a slight pull to zero."""
    scale = float(x.std()) or 1.0
    design, beta = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * beta
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, samples: int = 3000,
                id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit on at most ``samples`` rows of each label.

    ``labels`` holds an id and 1 for accepted or 0 for rejected; other values,
    null ids and repeats are ignored.  The rows with the smallest hashes of
    their ids are the sample, in equal parts for the dictionaries and for the
    curve; the curve is weighted to the shares of the labels in the whole
    table.  Without both labels every text scores near the one there is, or one half.
    """
    marked = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").distinct())
    counts = {row.label: row["count"] for row in marked.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(b"", b"", 0.0, {(0,): -5.0, (): 0.0, (1,): 5.0}[tuple(counts)])
    order = F.xxhash64("id")
    picked = marked.where("label = 0").orderBy(order, "id").limit(samples).union(
        marked.where("label = 1").orderBy(order, "id").limit(samples))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = stage(texts.join(F.broadcast(picked), "id").select(  # at most two samples of rows
        "label", "text", (F.xxhash64("id", F.lit(1)) % 2 == 0).alias("for_curve")), "quality-examples")

    parts = (examples.where("not for_curve").select("label", "text")
             .mapInArrow(_example_parts, "label int, part binary").orderBy(F.xxhash64("part"), "part").collect())
    model = QualityModel(*(_dictionary([bytes(p.part) for p in parts if p.label == label]) for label in (0, 1)))
    rows = examples.where("for_curve").select("label", size_difference(F.col("text"), model).alias("x")).collect()
    if not rows:
        return model
    y = np.array([row.label for row in rows], float)
    share = np.array([counts[0], counts[1]]) / sum(counts.values())
    weight = share[y.astype(int)] / np.maximum(1, np.bincount(y.astype(int), minlength=2))[y.astype(int)] * len(y)
    slope, intercept = _logistic(np.array([row.x for row in rows]), y, weight)
    return QualityModel(model.rejected, model.accepted, slope, intercept)
