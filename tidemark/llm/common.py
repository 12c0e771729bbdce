"""Helpers shared by the corpus operators: saved steps, text columns and word hashes."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for saved steps.

    It is the cluster's ``spark.checkpoint.dir``. A local session without that
    setting gets a temporary folder; a cluster without it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not folder:
            if not re.match(r"local(\[|$)", sc.master):
                raise RuntimeError("spark.checkpoint.dir is not set; a cluster needs a shared folder")
            folder = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(folder)
    return (folder or sc.getCheckpointDir()).rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, so later steps neither repeat nor lose it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def utf8(text: str) -> Column:
    """The text column as UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def by_size(items: Iterable, size, limit: int) -> Iterator[list]:
    """Cut ``items`` into lists whose sizes add up to about ``limit``."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += size(item)
        if total >= limit:
            yield group
            group, total = [], 0
    if group:
        yield group


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = len(hashes) - width + 1
    mixed = np.full(runs, width, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + runs]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed differences of 64 bits."""
    return pa.compress(np.diff(numbers, prepend=0).astype("<i8").tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``packed`` was given."""
    return np.cumsum(np.frombuffer(pa.decompress(data, 8 * size, "zstd"), "<i8"))


def shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[int, list[pa.Array]]]:
    """The columns of a task's rows, about ``size`` bytes at a time.

    Each shard has a number that leaves 28 bits free, so that number + i is unique for the things in a shard.
    """
    number, waiting, total = TaskContext.get().partitionId() << 42, [], 0

    def joined():
        return [pa.concat_arrays(columns) for columns in zip(*(batch.columns for batch in waiting), strict=True)]

    for rows in (batch.slice(start, 500) for batch in batches for start in range(0, batch.num_rows, 500)):
        waiting.append(rows)
        total += rows.nbytes
        if total >= size:
            yield number, joined()
            number, waiting, total = number + (1 << 28), [], 0
    if waiting:
        yield number, joined()


def one_list(values: pa.Array) -> pa.Array:
    """An array of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
