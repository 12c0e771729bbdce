"""Packing of tokenised documents into training sequences by Karmarkar-Karp differencing.

Documents are cut into full sequences and a rest, and the rests into pieces of falling
sizes. Each task packs its own pieces, some hundreds at a time, so no token is shuffled. Within such a batch, every piece starts as a partial
partition of itself and empty windows; the two partitions of the widest imbalance
are merged, fullest window with emptiest, until one is left. Its windows are nearly
equal. If one exceeds the sequence length, the batch gets one window more.
"""

from __future__ import annotations

import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import byte_level_tokenizer

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def spread(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, such that the sums of the windows are nearly equal."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    # A partition: its sums, falling, less the smallest. Leaves come first, then merges in order.
    sums = {i: np.concatenate([[size], np.zeros(windows - 1, np.int64)]) for i, size in enumerate(sizes.tolist())}
    heap = [(-size, i) for i, size in enumerate(sizes.tolist())]
    heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heappop(heap)[1], heappop(heap)[1]
        joined = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-joined, kind="stable")
        joined = joined[order] - joined[order[-1]]
        node = len(sizes) + len(merges)
        merges.append((a, b, order.astype(np.int32)))
        sums[node] = joined
        heappush(heap, (-int(joined[0]), node))
    places = {len(sizes) + len(merges) - 1: np.arange(windows)}
    for node in range(len(merges) - 1, -1, -1):
        a, b, order = merges[node]
        window = np.empty(windows, np.int64)
        window[order] = places.pop(len(sizes) + node)
        places[a], places[b] = window, window[::-1]
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size; no window holds more than ``capacity``, which no size may exceed."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = spread(sizes, windows)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += 1


def cuts(tokens: int, capacity: int, least: int = 16) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full sequences, then falling powers of two.

    Pieces of many sizes balance best: the small ones level what the large ones leave.
    None but a document's last is shorter than ``least``, and that only in a short rest.
    """
    pieces = [(start, capacity) for start in range(0, tokens - capacity + 1, capacity)]
    start, size = len(pieces) * capacity, 1 << max(0, capacity.bit_length() - 2)
    while start < tokens:
        rest = tokens - start
        while size > least and size != rest and size + least > rest:
            size //= 2
        length = size if size >= least and size + least <= rest else rest
        pieces.append((start, length))
        start += length
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    batch: int = 400,
) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, start (tokens of the document before it), length,
    doc_tokens (with the closing ``end_id``), sequence_id, offset (in the sequence,
    without gaps), and ids as little-endian unsigned 32-bit integers. A null or empty
    text is the end id alone. Repeated rows are packed once each, and null ids are
    kept. ``tokenizer_file`` is a tokenizers JSON file that executors can read, by
    default byte_bpe_50k.json in the folder that TOKENIZER_DIR names. ``batch`` is
    the number of pieces that are balanced together.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        tokenizer = byte_level_tokenizer(model.value)
        sequence = TaskContext.get().partitionId() << 40
        waiting = []

        def placed():
            nonlocal sequence
            window = pack(np.array([len(piece[4]) for piece in waiting]), capacity)
            ends = dict.fromkeys(window.tolist(), 0)
            rows = []
            for (key, start, length, total, ids), w in zip(waiting, window.tolist(), strict=True):
                rows.append((key, start, length, total, sequence + w, ends[w], ids.tobytes()))
                ends[w] += length
            sequence += int(window.max()) + 1
            waiting.clear()
            return _batch(rows)

        for part in batches:
            full = []
            for key, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                ids = np.array([*tokenizer.ids(text.as_py()), end_id], "<u4")
                for start, length in cuts(len(ids), capacity):
                    piece = ids[start : start + length]
                    if length == capacity:
                        full.append((key, start, length, len(ids), sequence, 0, piece.tobytes()))
                        sequence += 1
                    else:
                        waiting.append((key, start, length, len(ids), piece))
                if len(full) >= batch:
                    yield _batch(full)
                    full = []
                if len(waiting) >= batch:
                    yield placed()
            if full:
                yield _batch(full)
        if waiting:
            yield placed()

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(run, _SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)
