"""Which tokens of two tokenizers stand for the same text, and how common each pair is.

A text is cut wherever a token of both tokenizers ends. A common end near the middle
is found by bisection, then each half is cut in the same way; what has no common end
inside is a group, and each token of one side is linked with each of the other.

Both tokenizers start a token at a space between visible characters, so a task aligns
the text between such spaces once and remembers it.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import one_list, packed, saved, shards, unpacked
from tidemark.llm.tokens import byte_level_tokenizer, chunks

_DOC = "struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>"
_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_SHARD = (
    f"shard long, docs array<{_DOC}>, row_ends array<long>, columns binary, times binary, "
    "pairs array<struct<a: long, b: long, docs: long>>"
)


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` of all offsets that are also in ``b``, both rising and with equal last offsets.

    All intervals of one depth are halved together: each looks for a common end from its middle outwards.
    """
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        waiting, step = np.flatnonzero(low < high), 0
        while len(waiting):
            for place in (middle + step, middle - step - 1):
                here = waiting[(low[waiting] <= place[waiting]) & (place[waiting] < high[waiting]) & (cut[waiting] < 0)]
                ends = a[place[here]]
                here = here[b[np.searchsorted(b, ends)] == ends]
                cut[here] = place[here]
            step += 1
            inside = (middle + step < high) | (middle - step > low)
            waiting = waiting[(cut[waiting] < 0) & inside[waiting]]
        split = cut >= 0
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    return np.sort(np.concatenate(found))


def links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """The group, A id, B id and occurrences of each link, by the places where the groups' tokens end."""
    n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    sizes = np.where(n_a * n_b <= 10_000, n_a * n_b, 0)
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]
    found = [(group, a[(ends_a - n_a)[group] + place // n_b[group]], b[(ends_b - n_b)[group] + place % n_b[group]], np.ones_like(group))]
    for g in np.flatnonzero(n_a * n_b > 10_000):  # long groups repeat few ids
        x, times_x = np.unique(a[ends_a[g] - n_a[g] : ends_a[g]], return_counts=True)
        y, times_y = np.unique(b[ends_b[g] - n_b[g] : ends_b[g]], return_counts=True)
        found.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(times_x, times_y).ravel()))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class Aligner:
    """Aligns texts under a byte-level tokenizer (A) and a sentencepiece model (B).

    Up to about ``remembered`` pieces of text are kept between calls.
    """

    def __init__(self, model_a: str, model_b: bytes, remembered: int = 150_000):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = byte_level_tokenizer(model_a), SentencePieceProcessor(model_proto=model_b)
        self.width = self.b.get_piece_size()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.width)))
        ]
        self.before = len(self.b.encode("\n"))  # a line break keeps the model from adding a space in front
        ids_a = range(max(self.a.bytes_of) + 1)
        self.lengths = np.array([len(self.a.bytes_of.get(i, "")) for i in ids_a]), np.array(list(map(len, self.b_bytes)))
        #: Each id as it is written inside a group, and as the last of its side.
        self.written = [f"{i}{mark}" for ids, last in ((ids_a, "|"), (range(self.width), ";")) for i in ids for mark in (",", last)]
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and B, groups, links
        self.links = np.zeros((0, 2), np.int64)  # pair of ids, occurrences
        self.ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[list[int], list[int], list[str]]:
        """The ids of either side for the joined texts, and the texts without those that B can't restore."""
        text = "".join(texts)
        b = self.b.encode("\n" + text)[self.before :]
        if b"".join(map(self.b_bytes.__getitem__, b)) == text.encode():
            return self.a.ids(text, special=False), b, texts
        if len(texts) == 1:
            return [], [], [""]
        halves = self._encode(texts[: len(texts) // 2]), self._encode(texts[len(texts) // 2 :])
        return tuple(x + y for x, y in zip(*halves, strict=True))

    def _learn(self, new: list[str]) -> None:
        a, b, texts, group = [], [], [], []
        for text in new:
            group.append(text)
            if len(group) == 100 or text[-1].isspace():  # white space at an end would join the next text
                for known, more in zip((a, b, texts), self._encode(group), strict=True):
                    known += more
                group = []
        for known, more in zip((a, b, texts), self._encode(group), strict=True):
            known += more
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        text_ends = np.cumsum([len(text.encode()) for text in texts])
        tokens_a, tokens_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a = common_ends(tokens_a, tokens_b) if len(a) else np.zeros(0, np.int64)
        ends_a, ends_b = last_a + 1, np.searchsorted(tokens_b, tokens_a[last_a]) + 1
        owner = np.searchsorted(text_ends, tokens_a[last_a])  # the text of each group
        n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        total = lambda sizes: np.bincount(owner, sizes, len(texts)).astype(np.int64)
        sizes = np.stack([total(n_a), total(n_b), total(np.ones_like(n_a)), total(n_a * n_b)], axis=1)

        group, id_a, id_b, times = links(a, b, ends_a, ends_b)
        order = np.argsort(owner[group], kind="stable")
        self.links = np.concatenate([self.links, np.stack([id_a * self.width + id_b, times], axis=1)[order]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.bincount(owner[group], minlength=len(texts)).cumsum()])
        self.sizes = np.concatenate([self.sizes, sizes])

        # Written in order of groups, A before B: each token's place is moved by the other side's tokens before it.
        written = np.empty(len(a) + len(b), np.int64)
        a, b = 2 * a, 2 * (b + len(self.lengths[0]))
        a[ends_a - 1] += 1
        b[ends_b - 1] += 1
        written[np.arange(len(a)) + np.repeat(ends_b - n_b, n_a)] = a
        written[np.arange(len(b)) + np.repeat(ends_a, n_b)] = b
        written = [self.written[i] for i in written.tolist()]
        ends = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip([0, *ends], ends)]

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text: its four sizes, its groups as text, and its distinct pairs with their occurrences.

        Pairs are numbered A id * ``width`` + B id. Texts that B can't restore have no tokens.
        """
        if len(self.codes) > self.remembered:
            self._forget()
        parts = [np.fromiter(map(self.codes.__getitem__, chunks(text)), np.int64) for text in texts]
        while len(self.codes) > len(self.groups):
            self._learn(list(islice(self.codes, len(self.groups), len(self.groups) + 20_000)))
        found = []
        for part in parts:
            groups = [self.groups[code] for code in part.tolist()]
            if "" in groups:
                part, groups = part[:0], []
            starts, sizes = self.ends[part], self.ends[part + 1] - self.ends[part]
            shift = np.cumsum(sizes) - sizes
            linked = self.links[np.repeat(starts - shift, sizes) + np.arange(sizes.sum())]
            pairs, place = np.unique(linked[:, 0], return_inverse=True)
            times = np.bincount(place, linked[:, 1], len(pairs)).astype(np.int64)
            found.append((self.sizes[part].sum(axis=0).tolist(), "".join(groups)[:-1], pairs, times))
        return found


@lru_cache(maxsize=1)
def _aligner(model_a: str, model_b: bytes) -> Aligner:
    """Kept by the Python worker from task to task."""
    return Aligner(model_a, model_b)


def align_tokenizers(
    docs: DataFrame,
    byte_level_file: str | None = None,
    sentencepiece_file: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_size: int = 4 << 20,
) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, preceded by a space.

    One row per input row: doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of tokens
    that share a group), n_best, count_sum, and groups_sha256 (of the ids of all groups).
    A pair of ids counts once for each document of the corpus that links it.
    ``count_sum`` adds these counts up over the links, and ``n_best`` says for how many of
    them no other partner of the A id is more common. A null or empty text has no tokens,
    nor has one that a tokenizer can't restore; its digest is empty. Repeated rows count
    each, and other columns are ignored.

    The files are a tokenizers JSON file (A) and a sentencepiece model (B) that the driver
    can read; by default byte_bpe_50k.json and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names. ``shard_size`` is how many bytes of text are aligned at a time.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        model_a = file.read()
    with open(sentencepiece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        models = docs.sparkSession.sparkContext.broadcast((model_a, file.read()))

    def align(batches):
        aligner = _aligner(*models.value)
        for number, (keys, texts) in shards(batches, shard_size):
            found = aligner.align([" " + text if text else "" for text in texts.to_pylist()])
            sizes = np.array([sizes for sizes, *_ in found], np.int64)
            digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for _, groups, *_ in found]
            pairs, columns = np.unique(np.concatenate([pairs for *_, pairs, _ in found]), return_inverse=True)
            a, b = np.divmod(pairs, aligner.width)
            rows = pa.StructArray.from_arrays([keys, *map(pa.array, sizes.T.copy()), pa.array(digests)], _NAMES)
            known = [pa.array(a), pa.array(b), pa.array(np.bincount(columns, minlength=len(a)))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    one_list(rows),
                    pa.array([np.cumsum([len(pairs) for *_, pairs, _ in found])]),
                    pa.array([packed(columns)]),
                    pa.array([packed(np.concatenate([times for *_, times in found]))]),
                    one_list(pa.StructArray.from_arrays(known, ["a", "b", "docs"])),
                ],
                ["shard", "docs", "row_ends", "columns", "times", "pairs"],
            )

    def add_up(batches):
        for batch in batches:
            for docs, ends, columns, times, counts in zip(*batch.columns, strict=True):
                docs, ends = docs.values, ends.values.to_numpy()
                value = np.zeros((2, len(counts.values) if counts.is_valid else 0), np.int64)
                if counts.is_valid:  # else no text of the shard has tokens
                    column, common, best = (counts.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    value[:, column] = best, common
                cells = value[:, unpacked(columns.as_py(), ends[-1])] * unpacked(times.as_py(), ends[-1])
                total = np.concatenate([np.zeros((2, 1), np.int64), cells.cumsum(axis=1)], axis=1)[:, ends]
                yield pa.RecordBatch.from_arrays([docs, *map(pa.array, np.diff(total, prepend=0))], ["doc", "n_best", "count_sum"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    aligned = saved(source.mapInArrow(align, _SHARD))
    pairs = aligned.select("shard", F.posexplode("pairs").alias("column", "pair")).select("shard", "column", "pair.*")
    # One row for each two ids: a token has no more partners than the other vocabulary has ids.
    most = F.max("common").over(Window.partitionBy("a"))
    totals = pairs.groupBy("a", "b").agg(F.sum("docs").alias("common")).withColumn("best", F.col("common") == most)
    counts = F.collect_list(F.struct("column", "common", "best")).alias("counts")
    counts = pairs.join(totals, ["a", "b"]).groupBy("shard").agg(counts)
    return (
        aligned.join(counts, "shard", "left")
        .select("docs", "row_ends", "columns", "times", "counts")
        .mapInArrow(add_up, f"doc {_DOC}, n_best long, count_sum long")
        .select("doc.doc_id", "doc.n_a", "doc.n_b", "doc.n_groups", "doc.n_links", "n_best", "count_sum", "doc.groups_sha256")
    )
