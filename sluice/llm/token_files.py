"""Token ids on disk as directly addressable codes.

An id is cut into chunks of eight bits, lowest first.  Level 0 holds the first
chunk of every id; a bitmap marks the ids that go on, and their next chunks
form the next level.  A directory counts the marks before every block of 512,
so the position of an id's next chunk is one directory entry and a few
popcounts away: any token is read without decoding those around it.

A file is a run of segments in ascending document order.  A segment is::

    magic, documents, tokens, levels        4 x uint64
    null flag, document id, end of document 3 columns over the documents
    size of each level                      uint64 each
    chunks, bitmap, directory               per level

all little-endian, followed by a line feed.
"""

from __future__ import annotations

import mmap
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.binary_files import write_records
from sluice.llm.pieces import byte_slices, piece_table
from sluice.llm.staging import stage

MAGIC = 0x31534C4556454C44
#: Ids between two entries of the rank directory.
BLOCK = 512
#: Bytes of text that go into one segment, if a text isn't longer.
SEGMENT_BYTES = 8 << 20


def pack_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, continuation bitmap and rank directory of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        marks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint64)
        ranks = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u8")
        levels.append((rest.astype(np.uint8), np.packbits(more, bitorder="little"), ranks))
        rest = rest[more] >> 8
    return levels


def pack_segment(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a segment that holds these documents' ids in turn."""
    levels = pack_levels(ids)
    columns = [doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8),
               doc_ids.fill_null(0).to_numpy().astype("<i8"), np.cumsum(lengths).astype("<u8")]
    head = np.array([MAGIC, len(doc_ids), len(ids), len(levels)], "<u8")
    sizes = np.array([len(chunks) for chunks, _, _ in levels], "<u8")
    return b"".join(part.tobytes() for part in (head, *columns, sizes, *sum(levels, ())))


class Segment:
    """A view of one segment within a buffer, from ``start``."""

    def __init__(self, buffer, start: int = 0):
        self.end = start
        self._buffer = buffer
        magic, docs, self.tokens, levels = map(int, self._take("<u8", 4))
        if magic != MAGIC:
            raise ValueError("not a token segment")
        self.null_ids = self._take("u1", docs).astype(bool)
        self.doc_ids = self._take("<i8", docs)
        self.doc_ends = self._take("<u8", docs).astype(np.int64)
        sizes = [int(n) for n in self._take("<u8", levels)]
        self.levels = [(self._take("u1", n), self._take("u1", -(-n // 8)),
                        self._take("<u8", -(-n // BLOCK))) for n in sizes]

    def _take(self, kind: str, count: int) -> np.ndarray:
        out = np.frombuffer(self._buffer, kind, count, self.end)
        self.end += out.nbytes
        return out

    def token(self, position: int) -> int:
        """The id at ``position``, read from its own chunks alone."""
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[position]) << 8 * depth
            if not bitmap[position >> 3] >> (position & 7) & 1:
                break
            block = position // BLOCK
            before = np.unpackbits(bitmap[block * BLOCK // 8:(position >> 3) + 1], bitorder="little")
            position = int(ranks[block]) + int(before[:position - block * BLOCK].sum())
        return value

    def ids(self) -> np.ndarray:
        """All ids, level by level."""
        values = np.empty(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            level = chunks.astype(np.uint32)
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            level[more] |= values << 8
            values = level
        return values


def segments(buffer) -> Iterator[Segment]:
    """The segments of a file's bytes in turn."""
    start = 0
    while start < len(buffer):
        segment = Segment(buffer, start)
        yield segment
        start = segment.end + 1


def open_segments(path: str) -> list[Segment]:
    """The segments of a local file, mapped into memory and not read."""
    with open(path, "rb") as file:
        return list(segments(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int,
                      partitions: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts and write their ids below ``path``.

    Documents go to the files in ascending id order, null ids first, and each
    is followed by ``end_id``; null and empty texts hold that id only.  Rows
    with equal ids stay next to each other.  Only the two named columns are
    read.  ``partitions`` is the number of files, by default that of shuffle
    partitions; a file should stay below 2 GB.
    """
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_slices(batch["text"], SEGMENT_BYTES):
                ids, lengths = piece_table(tokenizer).encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
                packed = pack_segment(batch["id"].slice(start, len(texts)), lengths + 1, ids)
                start += len(texts)
                yield pa.record_batch({"segment": pa.array([packed], pa.binary())})

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange(count, "id").sortWithinPartitions("id"))
    write_records(ordered.mapInArrow(pack, "segment binary"), "segment", path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files below ``path``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id; ``ids_crc32`` is the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                before = 0
                for segment in segments(content.as_buffer()):
                    ids, ends = segment.ids(), segment.doc_ends
                    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.record_batch({
                        "file": pa.array([name.as_py()] * len(ends), pa.string()),
                        "doc_id": pa.array(segment.doc_ids, mask=segment.null_ids),
                        "file_start": pa.array(starts + before), "n_tokens": pa.array(ends - starts),
                        "ids_crc32": pa.array(sums, pa.int64())})
                    before += segment.tokens

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = stage(files.mapInArrow(
        unpack, "file string, doc_id long, file_start long, n_tokens long, ids_crc32 long"), "token-index")
    # one row per file: the files follow each other in document order
    order = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.min(F.struct(F.col("doc_id"))).getField("doc_id").alias("first"),
                                      F.sum("n_tokens").alias("total"))
             .select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before")))
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")
