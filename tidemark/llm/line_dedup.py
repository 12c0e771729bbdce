"""Repeated lines across a corpus, also those that differ in up to a fifth of their words.

Equal lines are settled by a count per line. Near ones are found by their runs of three
words. An edit of a word changes at most three runs, so two near lines share a run even
when each keeps only its rarest ones, three for each edit allowed and one more. A line with
more runs of its own than edits can explain has no near one. What is left is compared whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_size, saved, shingle_hashes, utf8, word_hashes

_NO_ID = 2**63 - 1
#: Words in a run, and about how many runs are counted at a time.
RUN, COUNTED = 3, 1 << 21


def edits_allowed(size: int | np.ndarray) -> int | np.ndarray:
    """How many words may be replaced, added or removed in a line of ``size`` words: a fifth, at least one."""
    return np.maximum(1, size // 5)


def edits(a: list[bytes], b: list[bytes]) -> int:
    """The least number of words to replace, add or remove to turn ``a`` into ``b``.

    The differences down a column of the usual table are kept as bits (Myers 1999).
    """
    if not a:
        return len(b)
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    more, less, total = full, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        down = same | less
        across = ((same & more) + more ^ more) | same
        rises, falls = less | full & ~(across | more), more & across
        total += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 | 1, falls << 1
        more, less = (falls | ~(down | rises)) & full, rises & down & full
    return total


def are_near(a: list[bytes], b: list[bytes]) -> bool:
    """Whether the edits between two lines are no more than the shorter one allows."""
    most = edits_allowed(min(len(a), len(b)))
    return abs(len(a) - len(b)) <= most and len(set(a) - set(b)) <= most and edits(a, b) <= most


def _lines(source: DataFrame) -> DataFrame:
    """Rows (doc_id, line, name, size) for each line with words; a line's name is a hash of its words."""

    def run(batches):
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                lines, names, sizes = [], [], []
                for i, line in enumerate(text.as_py().split(b"\n")):
                    if words := line.split():
                        lines.append(i)
                        names.append(xxhash.xxh3_128_digest(b" ".join(words)))
                        sizes.append(len(words))
                columns = [[batch.column(0)[at].as_py()] * len(lines), lines, names, sizes]
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["doc_id", "line", "name", "size"]
                )

    return source.mapInArrow(run, "doc_id long, line int, name binary, size int")


def _blocks(first: DataFrame, source: DataFrame) -> DataFrame:
    """The lines of ``first`` in blocks of some megabytes: block, names, doc_ids, lines, n_bytes and words (compressed)."""

    def found(batches):
        for batch in batches:
            for doc_id, text, wanted in zip(*(batch.column(i) for i in range(3)), strict=True):
                lines = text.as_py().split(b"\n")
                for want in wanted.as_py():
                    if want["line"] < len(lines):
                        words = b" ".join(lines[want["line"]].split())
                        if xxhash.xxh3_128_digest(words) == want["name"]:
                            yield want["name"], doc_id.as_py(), want["line"], words

    def run(batches):
        for group in by_size(found(batches), lambda line: len(line[3]), 4 << 20):
            names, ids, lines, words = zip(*group, strict=True)
            words = b"\n".join(words)
            columns = [
                pa.array([names], pa.list_(pa.binary())),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([lines], pa.list_(pa.int32())),
                pa.array([len(words)], pa.int64()),
                pa.array([pa.compress(words, "zstd", asbytes=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["names", "doc_ids", "lines", "n_bytes", "words"])

    of_document = first.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("name", "first.line")).alias("wanted")
    )
    return (
        source.join(of_document, "doc_id")
        .select("doc_id", "text", "wanted")
        .mapInArrow(run, "names array<binary>, doc_ids array<long>, lines array<int>, n_bytes long, words binary")
        .withColumn("block", F.monotonically_increasing_id())
    )


def runs_of(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of words of all lines, and how many words each has. Blanks around a line count as words."""
    sizes = np.array([line.count(b" ") + 1 for line in lines])
    padded = np.zeros(sizes.sum() + (RUN - 1) * (len(lines) + 1), np.uint64)
    place = np.arange(sizes.sum()) + (RUN - 1) * np.repeat(np.arange(1, len(lines) + 1), sizes)
    padded[place] = word_hashes(b" ".join(lines).split(b" "))
    return shingle_hashes(padded, RUN), sizes


def _in_parts(runs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``runs`` by their leading bits, and where each part begins and ends in it."""
    part = (runs >> np.uint64(64 - bits)).astype(np.uint32 if bits > 16 else np.uint16)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << bits))])


def rarest_runs(runs: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of lines and the runs to look up for each, given how often each run occurs in all lines."""
    line = np.repeat(np.arange(len(sizes)), sizes + RUN - 1)
    most = RUN * edits_allowed(sizes)
    likely = (np.bincount(line[counts == 1], minlength=len(sizes)) <= most)[line]
    runs, line, counts = runs[likely], line[likely], counts[likely]
    order = np.lexsort((runs, counts, line))
    runs, line, counts = runs[order], line[order], counts[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])
    runs, line, counts = runs[new], line[new], counts[new]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    chosen = (rank <= most[line]) & (counts > 1)
    return line[chosen], runs[chosen]


def _with_keys(blocks: DataFrame, bits: int) -> DataFrame:
    """Rows (name, doc_id, line, size, words, keys) for the lines that may have a near one."""

    def text_of(batch, i):
        size = batch.column("n_bytes")[i].as_py()
        return pa.decompress(batch.column("words")[i].as_buffer(), size, "zstd", asbytes=True).split(b"\n")

    def cut(batches):
        for batch in batches:
            for i in range(len(batch)):
                runs, _ = runs_of(text_of(batch, i))
                order, bounds = _in_parts(runs, bits)
                codes = runs.astype(np.uint32)[order]
                parts = np.flatnonzero(np.diff(bounds))
                columns = [
                    pa.array(parts, pa.int32()),
                    pa.repeat(batch.column("block")[i], len(parts)),
                    pa.array([codes[bounds[p] : bounds[p + 1]].tobytes() for p in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "codes"])

    def count(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(c.as_buffer(), np.uint32) for c in table["codes"]]
        _, place, n = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        counts = np.split(np.minimum(n, 255).astype(np.uint8)[place], np.cumsum([len(c) for c in codes])[:-1])
        packed = [pa.compress(c.tobytes(), "zstd", asbytes=True) for c in counts]
        return pa.table([table["part"], table["block"], pa.array(packed, pa.binary())], ["part", "block", "counts"])

    def keys(batches):
        for batch in batches:
            for i in range(len(batch)):
                lines = text_of(batch, i)
                runs, sizes = runs_of(lines)
                order, bounds = _in_parts(runs, bits)
                counts = np.empty(len(runs), np.uint8)
                for part in batch.column("parts")[i].as_py():
                    own = order[bounds[part["part"]] : bounds[part["part"] + 1]]
                    counts[own] = np.frombuffer(pa.decompress(part["counts"], len(own), "zstd"), np.uint8)
                line, found = rarest_runs(runs, sizes, counts)
                likely, starts = np.unique(line, return_index=True)
                columns = [batch.column(name)[i].values.take(pa.array(likely)) for name in ("names", "doc_ids", "lines")]
                columns += [
                    pa.array(sizes[likely], pa.int32()),
                    pa.array([lines[j] for j in likely], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([*starts, len(line)], pa.int32()), pa.array(found.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "line", "size", "words", "keys"])

    counts = (
        blocks.select("block", "n_bytes", "words")
        .mapInArrow(cut, "part int, block long, codes binary")
        .groupBy("part")
        .applyInArrow(count, "part int, block long, counts binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("part", "counts")).alias("parts"))
    )
    return blocks.join(counts, "block").mapInArrow(
        keys, "name binary, doc_id long, line int, size int, words binary, keys array<long>"
    )


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids of the lines in ``pairs`` (id, other) that are near the other."""

    def run(batches):
        for batch in batches:
            near = [are_near(a.as_py().split(), b.as_py().split()) for a, b in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["id"]).filter(pa.array(near, pa.bool_()))

    others = lines.select(F.col("id").alias("other"), F.col("words").alias("other_words"))
    return (
        pairs.join(lines.select("id", "words"), "id")
        .join(others, "other")
        .select("id", "words", "other_words")
        .mapInArrow(run, "id long")
        .distinct()
    )


def _near_earlier(first: DataFrame, source: DataFrame) -> DataFrame:
    """Names of lines that have an earlier near one.

    ``first`` has name, size and first (doc_id and line of the first occurrence). Lines are
    compared with the earliest of those that share a run. Only if it is not near, they are
    compared with the earliest of each of some groups, and only then with all earlier ones.
    """
    total = first.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bits = max(4, math.ceil(math.log2(max(1, total / COUNTED))))
    lines = _with_keys(saved(_blocks(first, source)), bits).dropDuplicates(["name"]).orderBy("doc_id", "line", "name")
    lines = saved(lines.select(F.monotonically_increasing_id().alias("id"), "name", "size", "words", "keys"))
    keyed = lines.select("id", "size", F.explode("keys").alias("key"))
    left, found = keyed, []
    for groups in (1, 32, None):
        others = keyed.select("key", F.struct("id", "size").alias("other"))
        if groups:
            others = others.groupBy("key", F.pmod(F.hash("other.id"), F.lit(groups))).agg(F.min("other").alias("other"))
        size = F.col("other.size")
        apart = F.abs(F.col("size") - size) <= F.greatest(F.lit(1), F.floor(F.least("size", size) / 5))
        pairs = left.join(others.select("key", "other"), "key").where((F.col("other.id") < F.col("id")) & apart)
        found.append(saved(_verified(pairs.select("id", F.col("other.id").alias("other")).distinct(), lines)))
        left = left.join(found[-1], "id", "left_anti")
    near = found[0].union(found[1]).union(found[2])
    return lines.join(near, "id").select("name")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", near_words: int = 8) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, removed (numbers of the lines to remove, from 0).

    A line is removed when an earlier one (by id, then line) has the same words, or,
    for lines of ``near_words`` words (two at least) or more, when edits of up to a fifth
    of the words turn it into an earlier one. Blank lines are neither counted nor removed. Null ids come last and
    share one row; rows that repeat an id are one document. Null texts have no lines.
    """
    source = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), utf8(text).alias("text"))
    lines = saved(_lines(source))
    first = saved(lines.groupBy("name").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("size").alias("size")))
    near = _near_earlier(first.where(F.col("size") >= max(2, near_words)), source).withColumn("near", F.lit(True))
    known = first.select("name", "first").join(near, "name", "left")
    removed = F.col("near").isNotNull() | (F.struct("doc_id", "line") != F.col("first"))
    found = (
        lines.select("doc_id", "line", "name")
        .join(known, "name")
        .select("doc_id", F.struct("line", removed.alias("removed")).alias("line"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )
    numbers = F.array_sort(F.transform(F.filter("lines", lambda x: x["removed"]), lambda x: x["line"]))
    return (
        source.select("doc_id").distinct()
        .join(found, "doc_id", "left")
        .select(
            F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(numbers, F.array().cast("array<int>")).alias("removed"),
        )
        .withColumn("n_removed", F.size("removed").cast("long"))
    )


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", near_words: int = 8) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts; all rows and columns stay."""
    found = repeated_lines(docs, doc_id, text, near_words).select(F.col("doc_id").alias("found_id"), "removed")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("own_id")).join(
        found, F.col("own_id").eqNullSafe(F.col("found_id")), "left"
    )
    lines = F.split(F.col("doc")[text], "\n", -1)
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("removed", i)), "\n")
    return rows.select(*[(left if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])
