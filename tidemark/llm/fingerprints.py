"""Order-independent document fingerprints that paragraphs can be added to and taken from.

Each paragraph is hashed to a wide vector of 16-bit numbers, and a document's
fingerprint is their sum modulo 2**16. Equal multisets of paragraphs have equal
fingerprints; adding or subtracting a paragraph's vector updates one. The first
lanes are a plain hash of the paragraph. The others count its word pairs with
random signs, so that the angle between two sums shows how much the texts share.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import word_hashes

PLAIN, PAIRS = 32, 256
_FIRST = -(2**63)


def fingerprint(text: str) -> np.ndarray:
    """The sum of the vectors of the text's paragraphs; blank ones count as nothing."""
    words, first, plain = [], [], []
    for paragraph in text.encode().split(b"\n"):
        if own := paragraph.split():
            first.append(len(words))
            words += own
            plain += [xxhash.xxh3_128_digest(paragraph, seed) for seed in range(PLAIN // 8)]
    if not words:
        return np.zeros(PLAIN + PAIRS, np.uint16)
    hashes = word_hashes(words)
    before = np.roll(hashes, 1)
    before[first] = 0
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) + hashes) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
    signs = (pairs >> np.uint64(16) & np.uint64(1)).astype(np.float64) * 2 - 1
    sums = np.bincount((pairs % np.uint64(PAIRS)).astype(np.int64), weights=signs, minlength=PAIRS).astype(np.int64)
    top = np.frombuffer(b"".join(plain), "<u2").reshape(-1, PLAIN).sum(axis=0, dtype=np.uint16)
    return np.concatenate([top, sums.astype(np.uint16)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the cosine of the word-pair lanes, and 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[PLAIN:].view(np.int16).astype(np.float64) for v in (a, b))
    length = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / length))) if length else 0.0


def as_text(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u2").tobytes()).decode()


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, text, visiting) such that each partition holds a run of falling ids.

    The last row of each partition is ``visiting``: the document that follows the run,
    after the very last the first. Null ids are the smallest; rows that repeat an id
    are ordered by text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(_FIRST)).alias("place"),
    )
    shares = [i / parts for i in range(1, parts)]
    bounds = np.unique(np.array(rows.stat.approxQuantile("place", shares, 0.2 / parts), np.float64).astype(np.int64))

    @F.pandas_udf("int")
    def run_of(place: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, place.to_numpy()), dtype="int32")

    heads = rows.select("place", run_of("place").alias("run")).groupBy("run").agg(F.max("place")).collect()
    heads = sorted((run, place) for run, place in heads)
    visits = [(place, heads[i - 1][0]) for i, (_, place) in enumerate(heads)]
    visits = spark.createDataFrame(visits, "place long, visited int")
    places = F.array(
        F.struct(run_of("place").alias("run"), F.lit(False).alias("visiting")),
        F.struct(F.col("visited").alias("run"), F.lit(True).alias("visiting")),
    )
    return (
        rows.join(F.broadcast(visits), "place", "left")
        .select("doc_id", "text", "place", F.explode(places).alias("at"))
        .where("at.run is not null")
        .repartitionById(len(bounds) + 1, F.col("at.run"))
        .sortWithinPartitions("at.visiting", F.desc("place"), "text")
        .select("doc_id", "text", "at.visiting")
    )


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: fingerprints of each text and of an edited copy, and their likeness.

    The edited copy has its last half (rounded down, in code points) replaced by as
    many first code points of the next document in falling order of ids, or all of
    them; after the last document comes the first. Columns: doc_id, n_chars,
    edited (the text), fingerprint, edited_fingerprint, near_edited, near_next.
    Null texts are empty ones; an empty table gives an empty result.
    """

    def run(batches):
        last = None
        for batch in batches:
            out = []
            for key, text, visiting in zip(*(batch.column(i) for i in range(3)), strict=True):
                if visiting.as_py() and last is None:
                    break
                text = text.as_py()
                vector = fingerprint(text)
                if last is not None:
                    out.append((*last[:1], *_compared(*last[1:], text, vector)))
                last = None if visiting.as_py() else (key.as_py(), text, vector)
            if out:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next(docs, doc_id, text).mapInArrow(
        run,
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def _compared(text: str, vector: np.ndarray, following: str, next_vector: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = fingerprint(edited)
    return len(text), edited, as_text(vector), as_text(changed), likeness(vector, changed), likeness(vector, next_vector)
