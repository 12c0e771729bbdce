"""Byte-level BPE over a rank file, with a minimal perfect hash for whole pre-tokens.

A pre-token that is itself in the vocabulary is found by one probe of the hash.
Others are merged pair by pair, lowest rank first, with a heap over linked bytes.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import SPLIT, ChunkEncoder


class PerfectHash:
    """Gives each of n keys its own slot from 0 to n - 1; other keys fall on any slot.

    Keys are dealt to buckets. Each bucket, largest first, gets the first seed that
    sends its keys to free slots; a bucket of one key stores the slot itself.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        self.buckets = max(1, self.size // 3)
        for i, h in enumerate(hashes):
            buckets.setdefault(h % self.buckets, []).append(i)
        self.seeds, self.slots = [0] * self.buckets, [-1] * self.size
        alone = []
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                alone.append((bucket, members[0]))
                continue
            seed = 1
            while True:
                places = {self._place(hashes[i], seed) for i in members}
                if len(places) == len(members) and all(self.slots[p] < 0 for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i in members:
                self.slots[self._place(hashes[i], seed)] = i
        free = (slot for slot, i in enumerate(self.slots) if i < 0)
        for (bucket, i), slot in zip(alone, free, strict=False):
            self.seeds[bucket] = -slot - 1
            self.slots[slot] = i

    def _place(self, h: int, seed: int) -> int:
        return (((h >> 20) ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.size

    def slot(self, key: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.buckets]
        return -seed - 1 if seed < 0 else self._place(h, seed)


class ByteBpe:
    """Encoder and decoder for ``ranks``, a mapping of token bytes to ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        keys = list(ranks)
        self.hash = PerfectHash(keys)
        self.tokens = [keys[i] for i in self.hash.slots]
        self.ids = [ranks[token] for token in self.tokens]
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.split = regex.compile(SPLIT)

    def word(self, word: bytes) -> list[int]:
        """The ids of one pre-token."""
        slot = self.hash.slot(word)
        return [self.ids[slot]] if self.tokens[slot] == word else self.merge(word)

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbours of the lowest rank, leftmost first, until no pair is a token."""
        rank, end = self.ranks.get, len(word)
        stop = list(range(1, end + 1))  # where the part that starts here ends; 0 once merged away
        before = list(range(-1, end - 1))
        heap = [(r, i, i + 2) for i in before[1:] if (r := rank(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, j = heappop(heap)
            middle = stop[i]
            if not middle or middle == end or stop[middle] != j:
                continue  # one of the two parts has changed since
            stop[i], stop[middle] = j, 0
            if j < end:
                before[j] = i
                if (r := rank(word[i : stop[j]])) is not None:
                    heappush(heap, (r, i, stop[j]))
            if i and (r := rank(word[before[i] : j])) is not None:
                heappush(heap, (r, before[i], j))
        ids, i = [], 0
        while i < end:
            ids.append(self.ranks[word[i : stop[i]]])
            i = stop[i]
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for word in self.split.findall(text) for i in self.word(word.encode())]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens, ids and decoded.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` the bytes they stand for. A null text is an empty one and gives no
    ids. Other columns are ignored; repeated rows are encoded alike. ``ranks`` must
    have all 256 single bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def run(batches):
        bpe = shared.value
        encoder = ChunkEncoder(lambda new: [bpe.encode(chunk) for chunk in new])
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), (text.as_py() for text in batch.column(1)), strict=True)
            for group in encoder.encode_groups(rows):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key for key, _ in group], pa.int64()),
                        pa.array([len(ids) for _, ids in group], pa.int64()),
                        pa.array([ids.astype("<u4").tobytes() for _, ids in group], pa.binary()),
                        pa.array([bpe.decode(ids.tolist()) for _, ids in group], pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
