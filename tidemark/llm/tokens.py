"""Token ids of texts from public tokenizer files.

A space between two visible characters always starts a new token, so what lies
between such spaces can be encoded on its own and remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np

from tidemark.llm.common import by_size

#: How byte-level tokenizers cut texts into pre-tokens before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_WIDE_GAP = re.compile(r"\s\s")
_MARKS = frozenset(".,;:!?")
_BREAK = re.compile(r"(?<=\S)(?= \S)")


def chunks(text: str) -> list[str]:
    """``text`` cut before each single space that stands between visible characters."""
    if _WIDE_GAP.search(text) or text[:1].isspace() or text[-1:].isspace():
        return _BREAK.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]] if text else []


class ChunkEncoder:
    """Encodes texts through ``encode_many``, which gives the ids of each of a list of chunks.

    Up to about ``remembered`` chunks are kept between calls. A mark after a letter
    is a token of its own, so "word," is looked up as "word" and ",".
    """

    def __init__(self, encode_many: Callable[[list[str]], list], remembered: int = 400_000):
        self.encode_many, self.remembered = encode_many, remembered
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.codes) > self.remembered:
            self._forget()
        codes, new, order, ends = self.codes, [], [], [0]
        for text in texts:
            for chunk in chunks(text):
                code = codes.get(chunk)
                if code is None:
                    if chunk[-1:] in _MARKS and chunk[-2:-1].isalpha():
                        for part in (chunk[:-1], chunk[-1]):
                            if part not in codes:
                                codes[part] = len(codes)
                                new.append(part)
                            order.append(codes[part])
                        continue
                    code = codes[chunk] = len(codes)
                    new.append(chunk)
                order.append(code)
            ends.append(len(order))
        if new:
            found = [np.asarray(ids, np.uint32) for ids in self.encode_many(new)]
            self.ids = np.concatenate([self.ids, *found])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
        order = np.array(order, np.int64)
        starts, sizes = self.ends[order], self.ends[order + 1] - self.ends[order]
        to = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(starts - to[:-1], sizes) + np.arange(to[-1])]
        cuts = to[ends]
        return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode_groups(self, rows: Iterator[tuple], limit: int = 2 << 20) -> Iterator[list[tuple]]:
        """Rows (key, text) as lists of (key, ids), each list from about ``limit`` characters."""
        for group in by_size(rows, lambda row: len(row[1]), limit):
            keys, texts = zip(*group, strict=True)
            yield list(zip(keys, self.encode(texts), strict=True))


def visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable Latin-1 bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevelTokenizer:
    """The byte-level BPE of a tokenizers JSON file whose ids follow the order of its merges."""

    def __init__(self, model: str):
        import tiktoken

        self.model, content = model, json.loads(model)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        byte = visible_bytes()
        self.bytes_of = {
            i: bytes(byte[c] for c in token) for token, i in content["model"]["vocab"].items() if token not in special
        }
        ranks = {token: i for i, token in self.bytes_of.items()}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str, special: bool = True) -> list[int]:
        """The ids of ``text``. Strings of special tokens give these, or plain text if ``special`` is false."""
        try:
            return self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        except ValueError:  # a run of over a million white spaces
            from tokenizers import Tokenizer

            exact = Tokenizer.from_str(self.model)
            exact.encode_special_tokens = not special
            return exact.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def byte_level_tokenizer(model: str) -> ByteLevelTokenizer:
    """The tokenizer of a JSON file's content, kept by the Python worker from task to task."""
    return ByteLevelTokenizer(model)
