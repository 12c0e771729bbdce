"""Licence notices and texts, found by matching template markup.

In a template, words in [brackets] may be missing and {n} stands for up to n words
of any kind; all other words must follow each other exactly. A template is compiled
into an automaton over words, which runs from each place where its first word stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import utf8
from tidemark.llm.license_texts import PHRASES, TEMPLATES

#: Bytes outside words become spaces: ASCII but digits and lower-case letters.
_SPACES = bytes(c if c >= 128 or chr(c).isdigit() or "a" <= chr(c) <= "z" else 32 for c in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.lower().translate(_SPACES).split()


class Automaton:
    """Accepts the word sequences that a template allows."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # the word each state takes; None takes any
        self.skips: dict[int, int] = {}  # from a state to one that can be reached without a word
        opened = 0
        for part in regex.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
            if part == "[":
                opened = len(self.words)
            elif part == "]":
                self.skips[opened] = len(self.words)
            elif part[0] == "{":
                start, n = len(self.words), int(part[1:-1])
                self.skips |= dict.fromkeys(range(start, start + n), start + n)
                self.words += [None] * n
            else:
                self.words += license_words(part.encode())
        self.first = self.words[0]

    def _reach(self, state: int, states: set[int]) -> None:
        while state is not None and state not in states:
            states.add(state)
            state = self.skips.get(state)

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the shortest accepted run from ``start``."""
        states: set[int] = set()
        self._reach(0, states)
        for at in range(start, len(words) + 1):
            if len(self.words) in states:
                return at
            if at == len(words) or not states:
                return None
            following: set[int] = set()
            for state in states:
                if self.words[state] in (None, words[at]):
                    self._reach(state + 1, following)
            states = following
        return None


def places(words: list[bytes], word: bytes) -> Iterator[int]:
    """Every place of ``word``."""
    at = -1
    try:
        while True:
            at = words.index(word, at + 1)
            yield at
    except ValueError:
        return


def find_licenses(text: bytes, phrases: list, automata: list) -> tuple[int, list[tuple], list[tuple]]:
    """The number of words, the places (label, start, end) of phrases, and those of templates."""
    words = license_words(text)
    present = set(words) if len(automata) + len(phrases) > 4 else words
    base = [
        (label, at - offset, at - offset + len(phrase))
        for label, phrase, offset in phrases
        if phrase[offset] in present
        for at in places(words, phrase[offset])
        if at >= offset and words[at - offset : at - offset + len(phrase)] == phrase
    ]
    found = [
        (label, at, end)
        for label, automaton in automata
        if automaton.first in present
        for at in places(words, automaton.first)
        if (end := automaton.match(words, at)) is not None
    ]
    return len(words), base, found


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """One row per input row: doc_id, n_words, phrases and licenses.

    ``phrases`` and ``licenses`` list the places of fixed phrases and of accepted
    templates, each with label, start and end in words (end exclusive). A null text is
    an empty one without places; repeated rows are scanned alike.
    """
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        wanted = []
        for phrase, label in phrases.items():
            words = license_words(phrase.encode())
            wanted.append((label, words, words.index(max(words, key=len))))
        automata = [(label, Automaton(template)) for label, template in templates]
        named = lambda spans: [dict(zip(("label", "start", "end"), span, strict=True)) for span in spans]
        for batch in batches:
            found = [find_licenses(text.as_py(), wanted, automata) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([named(base) for _, base, _ in found], kind),
                    pa.array([named(more) for _, _, more in found], kind),
                ],
                ["doc_id", "n_words", "phrases", "licenses"],
            )

    spans = "array<struct<label:string,start:long,end:long>>"
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text"))
    return source.mapInArrow(run, f"doc_id long, n_words long, phrases {spans}, licenses {spans}")
