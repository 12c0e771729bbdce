"""Near-duplicate groups by a multi-index Hamming join of MinHash signatures.

A signature holds 72 MinHash values of 16 bits, cut into 12 chunks of 6. Two
signatures that differ in at most 23 values have, by the pigeonhole principle, a
chunk with at most one difference. So each chunk is indexed six times, each time
without one of its values, and such a pair always shares a key. Two texts at a
similarity of 0.8 differ in 14 values on average and miss every key with a
probability of 3 in a million. Candidates are confirmed on the full word sets.

Keys are never expanded into all pairs. First each text is compared with one
text that shares a key with it, which settles large groups of copies. Then only
texts of one key that are still in different groups are compared.

Where more than ``CROWD`` texts share a key, most are variants of one text that
differ in wording of their own. The text with the fewest shingles that at most
``RARE`` of these texts have is the likeliest source of the variants, so it is
compared with all others first. A text that is still apart then has much wording
that few others share. Each text's shingles are put in order, the rarest first. Two
similar texts have so much in common that the first shingle they share stands near
the start of both orders; how near follows from their sizes. So only texts that
share such a shingle are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved, shingle_hashes, utf8, word_hashes, words_of
from tidemark.llm.components import components

CHUNKS, CHUNK = 12, 6
CROWD, RARE = 32, 16
_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(2**32, size=(CHUNKS * CHUNK, 1), dtype=np.uint32)
_TIMES = _RANDOM.integers(2**32, size=(CHUNKS * CHUNK, 1), dtype=np.uint32) | np.uint32(1)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(words_of(text)), width))


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of each MinHash value."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(CHUNKS * CHUNK, 2**32 - 1, np.uint32)
    for i in range(0, len(values), 4096):
        np.minimum(least, ((values[i : i + 4096] ^ _FLIP) * _TIMES).min(axis=1), out=least)
    return least.astype("<u2").tobytes()


def index_keys(signatures: list[bytes]) -> np.ndarray:
    """For each signature the 72 keys of its chunks with one value left out."""
    values = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = np.empty(values.shape, np.uint64)
    for gap in range(CHUNK):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(gap + 1)
        for i in range(CHUNK):
            if i != gap:
                key = key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i]
        key ^= key >> np.uint64(31)
        keys[:, :, gap] = key * np.uint64(0xD6E8FEB86659FD93)
    return keys.reshape(len(signatures), -1).view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sizes, names, signatures = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(signature(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_name", "signature"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_name binary, signature binary")


def _with_keys(nodes: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                keys = index_keys(batch.column(2).to_pylist())
                lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["node", "size", "keys"])

    keyed = nodes.select("node", "size", "signature").mapInArrow(run, "node long, size long, keys array<long>")
    return keyed.select(F.explode("keys").alias("key"), "node", "size")


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _may_link(size: str, common: str, other: str, percent: int) -> Column:
    """Whether a text that shares at most ``common`` shingles can be similar to one of size ``other``."""
    return (100 + percent) * F.col(common) >= percent * (F.col(size) + F.col(other))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""

    def run(batches):
        last, last_set = None, None
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one = one.as_py()
                if one != last:
                    last, last_set = one, shingle_set(one, width)
                own = shingle_set(other.as_py(), width)
                common = len(np.intersect1d(last_set, own, assume_unique=True))
                keep.append(100 * common >= percent * (len(last_set) + len(own) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Texts are linked when ``100 * common >= percent * united`` holds for their sets
    of ``words``-word shingles (A-Z in lower case; a shorter text is one shingle).
    ``component_id`` is the smallest id reachable over links and ``kept`` marks its
    row. Texts without words have no links. Rows that repeat an id count as one
    document with several texts. A row without an id is linked with nothing: its
    component is null and it is kept.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text"))
    sketches = saved(_sketches(source, words))
    nodes = saved(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_name")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"))
    )
    keyed = _with_keys(nodes)
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    entries = saved(keyed.join(shared.select("key", "first"), "key"))

    links = _links(entries, source, words, percent)
    found = components(links)
    of_set = nodes.select("set_name", "node").join(found, "node", "left")
    return (
        sketches.select("doc_id", "n_shingles", "set_name")
        .join(of_set, "set_name", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """A row for each shingle of each text, with the text's number of shingles and a hash of its set."""
    names = ["shingle", "node", "size", "set_hash"]

    def run(batches):
        for batch in batches:
            for node, text in zip(batch.column(0), batch.column(1), strict=True):
                found = shingle_set(text.as_py(), width)
                set_hash = np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)
                of_text = [pa.repeat(pa.scalar(int(v), pa.int64()), len(found)) for v in (node.as_py(), len(found), set_hash)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *of_text], names)

    return texts.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _sharing_rare_wording(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of texts in different groups that may be similar, by their rarest shingles.

    ``members`` has a row (node, component, outside) for each text. One text of a pair
    is ``outside``, that is, not in the largest group of some key.
    """
    shingles = _shingles(texts.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), width)
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("size").alias("least"))
    rarest_first = Window.partitionBy("node", "set_hash").orderBy("texts", "shingle")
    leading = saved(
        shingles.join(spread, "shingle")
        .withColumn("rest", F.col("size") - F.dense_rank().over(rarest_first) + 1)
        .where("texts > 1")
        .where(_may_link("size", "rest", "least", percent) & (100 * F.col("rest") >= percent * F.col("size")))
        .select("shingle", "node", "size", "rest")
        .join(members, "node")
    )
    outside = leading.where("outside").select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "size", "rest", "component")))
    return (
        outside.join(leading, "shingle")
        .where("component <> component_a and (not outside or node_a < node)")
        .where(_sizes_allow("size", "size_a", percent))
        .where(_may_link("size", "rest", "size_a", percent) & _may_link("size_a", "rest_a", "size", percent))
        .select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b"))
    )


def _mixed(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of keys whose texts are in several groups, with the key's largest group."""
    grouped = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = (
        grouped.groupBy("key", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("key")
        .agg(
            F.max(F.struct("members", "component")).alias("main"),
            F.sum("members").alias("members"),
            F.count("*").alias("groups"),
        )
        .where("groups > 1")
        .select("key", F.col("main.component").alias("main"), "members")
    )
    return saved(grouped.join(main, "key"))


def _links(entries: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect what all links between texts sharing a key connect."""
    members = entries.select(F.col("node").alias("doc_id")).distinct()
    texts = saved(source.join(members, "doc_id", "left_semi"))

    stars = entries.where("first < node").groupBy(F.col("node").alias("b")).agg(F.min("first").alias("a")).select("a", "b")
    near = saved(_confirmed(stars, texts, words, percent))
    mixed = _mixed(entries.drop("first"), components(near))

    crowd = mixed.where(F.col("members") > CROWD).select(F.col("node").alias("doc_id")).distinct()
    shingles = _shingles(texts.join(crowd, "doc_id", "left_semi"), words)
    rare = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where(F.col("texts") <= RARE)
    repeated = texts.groupBy(F.col("doc_id").alias("node")).count().where("count > 1")
    known = shingles.join(rare, "shingle").groupBy("node").agg(F.count("*").alias("rare")).join(repeated, "node", "left_anti")
    common = F.when(F.col("members") > CROWD, F.col("size") - F.coalesce("rare", F.lit(0))).otherwise(F.col("size"))
    entries = saved(mixed.join(known, "node", "left").select("key", "node", "size", "members", common.alias("common")))

    centres = (
        entries.where(F.col("members") > CROWD)
        .groupBy("key")
        .agg(F.max(F.struct(F.col("common") / F.col("size"), "size", "node")).alias("centre"))
    )
    spokes = (
        entries.join(centres, "key")
        .where(_may_link("size", "common", "centre.size", percent))
        .groupBy("node")
        .agg(F.max("centre").alias("centre"))
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .where("a < b")
        .distinct()
    )
    near = saved(near.unionByName(_confirmed(spokes, texts, words, percent)))
    groups = components(near)

    mixed = _mixed(entries.select("key", "node", "size"), groups)
    few = mixed.where(F.col("members") <= CROWD)
    outside = few.where("component <> main").select("key", *(F.col(c).alias(f"{c}_a") for c in ("node", "size", "component")))
    by_key = (
        outside.join(few, "key")
        .where("component <> component_a and (component = main or node_a < node)")
        .where(_sizes_allow("size", "size_a", percent))
        .select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b"))
    )
    many = mixed.where(F.col("members") > CROWD).groupBy("node", "component").agg(F.max(F.expr("component <> main")).alias("outside"))
    by_shingle = _sharing_rare_wording(many, texts, words, percent)
    pairs = by_key.unionByName(by_shingle).distinct()
    return groups.toDF("b", "a").unionByName(_confirmed(pairs, texts, words, percent))


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id."""
    found = near_duplicates(docs, doc_id, text, words, percent)
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs[doc_id] == F.col("dropped_id"), "left_anti")
