"""Packs tokenized documents into training windows of a fixed length.

Each task keeps a fixed number of windows open.  A document goes where it
leaves the least room; when it fits nowhere, the fullest window is topped up
with the start of the document, closed and replaced.  The windows still open at
the end of the tasks are merged by laying their documents end to end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import Scratch
from notesift.llm.tokens import ID_BYTES, read_tokenizer, word_encoder

WINDOW = 4096
OPEN_WINDOWS = 64
SMALLEST_CUT = 32
END_ID = 2
ROWS_AT_ONCE = 500
#: Words whose ids a task keeps, so that it leaves memory to the windows.
KEPT_WORDS = 250_000
#: Leftover windows that one merging task lays end to end.
MERGED_PER_TASK = 4_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "closed boolean, ids binary")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("closed", pa.bool_()), ("ids", pa.binary())])


class _Windows:
    """The open windows of one task, and the pieces ready to be written."""

    def __init__(self, first: int, size: int, most: int):
        self.next, self.size, self.most = first, size, most
        self.open: list[tuple[int, int]] = []  # (room, sequence), least room first
        self.held: dict[int, list[tuple]] = {}
        self.ready: list[tuple] = []

    def _put(self, room: int, seq: int, doc, start: int, ids: bytes, total: int) -> int:
        n = len(ids) // ID_BYTES
        self.held.setdefault(seq, []).append((doc, start, n, total, seq, self.size - room, True, ids))
        return room - n

    def _close(self, seq: int, closed: bool = True) -> None:
        self.ready += [(*p[:6], closed, p[7]) for p in self.held.pop(seq)]

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // ID_BYTES, 0
        while total - start >= self.size:
            self._put(self.size, seq := self._new(), doc, start, ids[start * ID_BYTES:(start + self.size) * ID_BYTES], total)
            self._close(seq)
            start += self.size
        if start == total:
            return
        rest = ids[start * ID_BYTES:]
        at = bisect_left(self.open, (total - start, -1))
        if at == len(self.open) and len(self.open) == self.most:
            room, seq = self.open.pop(0)
            if room >= SMALLEST_CUT:
                self._put(room, seq, doc, start, rest[:room * ID_BYTES], total)
                start, rest = start + room, rest[room * ID_BYTES:]
            self._close(seq)
            at = bisect_left(self.open, (total - start, -1))
        room, seq = self.open.pop(at) if at < len(self.open) else (self.size, self._new())
        if room := self._put(room, seq, doc, start, rest, total):
            insort(self.open, (room, seq))
        else:
            self._close(seq)

    def finish(self) -> None:
        for _, seq in self.open:
            self._close(seq, closed=False)
        self.open = []

    def take(self) -> pa.RecordBatch:
        rows, self.ready = self.ready, []
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), _SCHEMA, strict=True)],
                                          schema=_SCHEMA)


def _pack(tokenizer_json: str, window: int, open_windows: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_json, KEPT_WORDS), end_id.to_bytes(ID_BYTES, "little")
        windows = _Windows(TaskContext.get().partitionId() << 33, window, open_windows)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                windows.add(doc.as_py(), encode(text.as_py()) + end)
                if len(windows.ready) >= ROWS_AT_ONCE:
                    yield windows.take()
            del batch
            pa.default_memory_pool().release_unused()
        windows.finish()
        if windows.ready:
            yield windows.take()

    return run


def _merge(window: int):
    """Lay pieces end to end; cut them where a window is full."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq, at = (TaskContext.get().partitionId() << 33) + (1 << 32), 0
        for batch in batches:
            rows = []
            for p in batch.to_pylist():
                ids, start = p["ids"], p["start"]
                while ids:
                    part, ids = ids[:(window - at) * ID_BYTES], ids[(window - at) * ID_BYTES:]
                    n = len(part) // ID_BYTES
                    rows.append((p["doc_id"], start, n, p["doc_tokens"], seq, at, True, part))
                    start, at = start + n, at + n
                    if at == window:
                        seq, at = seq + 1, 0
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into windows.

    Returns one row per piece of a document: doc_id, start (ids of the document
    before the piece), length, doc_tokens (with the end id), sequence_id,
    offset (in the sequence, gapless from 0) and ids (little-endian 32-bit).
    A null or empty text is its end id alone; repeated rows are packed each.
    Sequences shorter than ``window`` are to be padded; there are few.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pack = _pack(read_tokenizer(tokenizer), window, open_windows, end_id)
    pieces = scratch.table(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES),
                           "pieces")
    left = pieces.where("not closed")
    tasks = 1 + (left.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] // (window * MERGED_PER_TASK))
    merged = (left.withColumn("task", F.pmod(F.xxhash64("sequence_id"), F.lit(tasks))).repartition(tasks, "task")
              .drop("task").sortWithinPartitions("sequence_id", "offset").mapInArrow(_merge(window), PIECES))
    return pieces.where("closed").union(merged).drop("closed")
