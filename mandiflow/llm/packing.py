"""Packing documents into training sequences of equal length and similar cost.

Attention makes a long document dearer than several short ones of the same
total length.  Each piece is given an estimated cost with a linear and a
quadratic part; pieces are then placed from long to short, each in the cheapest
sequence that still has room for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.bpe import load_bpe


def cost(tokens: int, width: int = 1024) -> float:
    """Work of a transformer layer of the given width on one document, in tokens of its linear part."""
    return tokens + tokens * tokens / (6 * width)


def balance(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given sizes: (document, start, length, sequence, offset) of every piece.

    Whole sequences are cut from longer documents first.  A rest that fits
    nowhere is cut to fill the roomiest sequences, so all but the last tokens of
    padding of the group are used.
    """
    pieces, used = [], 0
    for i, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            pieces.append((i, start, capacity, used, 0))
            used += 1
    rests = sorted(((size % capacity, i) for i, size in enumerate(sizes) if size % capacity), key=lambda r: (-r[0], r[1]))
    room = np.full(-(-sum(n for n, _ in rests) // capacity), capacity)
    load = np.zeros(len(room))
    for n, i in rests:
        start = sizes[i] - n
        while n:
            fits = room >= n
            at = int(np.where(fits, load, np.inf).argmin()) if fits.any() else int(room.argmax())
            length = min(n, int(room[at]))
            pieces.append((i, start, length, used + at, capacity - int(room[at])))
            room[at] -= length
            load[at] += cost(length)
            start, n = start + length, n - length
    return pieces


def pack_documents(docs: DataFrame, path: str, end_id: int, capacity: int = 4096, group: int = 256,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences of ``capacity`` tokens.

    Returns a row per piece: the id, ``start`` in its document, ``length``,
    ``ids`` (four little-endian bytes a token), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence.  Each task packs its documents as they come,
    about ``group`` sequences at a time, so nothing is shuffled and a task holds
    no more than one group and the document that ends it; only the last sequence
    of a group is padded.  Null and empty texts consist of ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")
    kind = docs.schema[id].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, first = load_bpe(path), TaskContext.get().partitionId() << 32
        ids: list = []
        tokens: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            pieces = balance([len(t) // 4 for t in tokens], capacity)
            doc, start, length, sequence, offset = zip(*pieces)
            out = pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in doc], id_type), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                pa.array([tokens[i][4 * a:4 * (a + n)] for i, a, n, _, _ in pieces], pa.binary()),
                pa.array([len(tokens[i]) // 4 for i in doc], pa.int64()),
                pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
            ], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += max(sequence) + 1
            ids.clear()
            tokens.clear()
            return out

        for batch in batches:
            id_type = batch.column(0).type
            for key, value in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                tokens.append(bpe.encode(value.as_py()) + end)
                held += len(tokens[-1]) // 4
                if held >= group * capacity:
                    yield flush()
                    held = 0
        if tokens:
            yield flush()

    schema = (f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(packed, schema).withColumnRenamed("id", id)
