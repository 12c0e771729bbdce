"""Log-probabilities of texts under a log-bilinear model learned from the whole corpus.

Spark counts every token of the training texts, and every pair of a context and a
next word among the most frequent words. Those pairs are all that noise-contrastive
estimation needs, so numpy trains the model on them with the exact expected
gradient. The model predicts a frequent word, "another word" or the end; another
word is then weighted by its corpus count. Probabilities are normalised.

Counts of frequent words are broadcast. Those of all other words are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import by_size, saved, utf8, word_hashes, words_of

#: Stands for the end of a text; words hold no white space.
END = b"\n"


@dataclass
class LogBilinear:
    """Scores of a next word: the context word's vector, scaled by how near it is, times the word's vector."""

    words: np.ndarray  # hashes of the frequent words, sorted; the end is one of them
    context: np.ndarray
    near: np.ndarray  # a row for the word just before, and one for a word further back
    target: np.ndarray
    bias: np.ndarray

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``words``; their number for any other word."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def contexts(self, classes: np.ndarray) -> np.ndarray:
        """For each token the last frequent word before it, plus their number if it isn't the very last word.

        The tokens are whole texts with their ends. The first text follows an end.
        """
        end = self.classes(word_hashes([END]))[0]
        shifted = np.concatenate([[end], classes[:-1]])
        place = np.arange(len(shifted))
        last = np.maximum.accumulate(np.where(shifted < len(self.words), place, 0))
        return shifted[last] + len(self.words) * (last != place)

    def log_probabilities(self) -> np.ndarray:
        """Natural logarithms for each context (row) and next class (column), by one matrix product."""
        scores = self._predicted() @ self.target.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def _predicted(self) -> np.ndarray:
        return np.concatenate([self.context * self.near[0], self.context * self.near[1]])

    @classmethod
    def fit(cls, words: np.ndarray, pairs: np.ndarray, width: int = 32, steps: int = 120, noise: float = 10.0) -> LogBilinear:
        """Noise-contrastive estimation from ``pairs``, the counts for each context and next class."""
        random = np.random.default_rng(5)
        n = len(words)
        share = (pairs.sum(axis=0) + 1) / (pairs.sum() + n + 1)
        model = cls(
            words,
            random.normal(0, 0.1, (n, width)).astype(np.float32),
            np.ones((2, width), np.float32),
            random.normal(0, 0.1, (n + 1, width)).astype(np.float32),
            np.log(share).astype(np.float32),
        )
        seen = (pairs / max(1, pairs.sum())).astype(np.float32)
        drawn = (noise * seen.sum(axis=1, keepdims=True) * share).astype(np.float32)
        shift = np.log(noise * share).astype(np.float32)
        parts = [model.context, model.near, model.target, model.bias]
        first, second = ([np.zeros_like(p) for p in parts] for _ in range(2))
        for step in range(1, steps + 1):
            predicted = model._predicted()
            true = 1 / (1 + np.exp(np.clip(shift - predicted @ model.target.T - model.bias, -30, 30)))
            slope = seen - (seen + drawn) * true
            back = slope @ model.target
            halves = back[:n], back[n:]
            slopes = [
                halves[0] * model.near[0] + halves[1] * model.near[1],
                np.stack([(half * model.context).sum(axis=0) for half in halves]),
                slope.T @ predicted,
                slope.sum(axis=0),
            ]
            for p, g, m, v in zip(parts, slopes, first, second, strict=True):  # Adam
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p += 0.05 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        return model


def _token_groups(batches, column: int):
    """Hashes of the tokens of some texts at a time, and the tokens of each text."""
    for batch in batches:
        at = 0
        for group in by_size((text.as_py() for text in batch.column(column)), len, 2 << 20):
            tokens, sizes = [], []
            for text in group:
                own = words_of(text)
                tokens += own
                tokens.append(END)
                sizes.append(len(own) + 1)
            yield batch.slice(at, len(group)), word_hashes(tokens), np.array(sizes)
            at += len(group)


def token_counts(texts: DataFrame) -> DataFrame:
    """Rows (word, n) for the hash of every token in the first column of ``texts``."""

    def run(batches):
        for _, hashes, _ in _token_groups(batches, 0):
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and counts of the words counted ``least`` times or more, and ``least``, so that they are at most ``most``."""
    levels = dict(counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*")).collect())
    least, total = 1 << 62, 0
    for level in sorted(levels, reverse=True):
        total += levels[level]
        if total > most:
            break
        least = 1 << level
    table = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table["n"].to_numpy()[order], least


def fit_model(texts: DataFrame, words: np.ndarray, n: np.ndarray, size: int = 1000) -> LogBilinear:
    """Learn from all of ``texts``, predicting the ``size`` most frequent of ``words``."""
    end = word_hashes([END])
    chosen = np.unique(np.concatenate([words[np.argsort(-n, kind="stable")[:size]], end]))
    none = np.zeros((0, 0), np.float32)
    shared = texts.sparkSession.sparkContext.broadcast(LogBilinear(chosen, none, none, none, none))
    columns = len(chosen) + 1

    def run(batches):
        model, total = shared.value, np.zeros(2 * len(chosen) * columns, np.int64)
        for _, hashes, _ in _token_groups(batches, 0):
            classes = model.classes(hashes)
            np.add(total, np.bincount(model.contexts(classes) * columns + classes, minlength=len(total)), out=total)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    table = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(2 * len(chosen) * columns, np.int64)
    pairs[table["cell"].to_numpy()] = table["n"].to_numpy()
    return LogBilinear.fit(chosen, pairs.reshape(-1, columns))


def score_texts(
    docs: DataFrame, held_out: Column | None = None, doc_id: str = "doc_id", text: str = "text", broadcast_words: int = 100_000
) -> DataFrame:
    """One row per input row with its log10-probability under corpus counts and under the model.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word frequencies), score (model).
    Rows where ``held_out`` holds are scored but not learned from; a null counts as
    false. A null or empty text is the end alone; repeated rows are scored alike.
    ``broadcast_words`` bounds the table of frequent words that every task holds.
    """
    out = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), out.alias("held_out"), utf8(text).alias("text"))
    training = source.where("not held_out").select("text")

    counts = saved(token_counts(training))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = int(totals[0]), int(totals[1])
    words, n, least = _frequent(counts, broadcast_words)
    model = fit_model(training, words, n)

    of_model = model.classes(words) < len(model.words)
    other_total = float(tokens - n[of_model].sum() + distinct - of_model.sum() + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, words, n))

    def run(batches):
        model, words, n = shared.value
        table = model.log_probabilities() / np.log(10)
        for batch, hashes, sizes in _token_groups(batches, 2):
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
            found = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            weight = np.log10(np.where(found, n[at] if len(words) else 0, 0) + 1.0)
            classes = model.classes(hashes)
            other = classes == len(model.words)
            score = table[model.contexts(classes), classes] + np.where(other, weight - np.log10(other_total), 0)
            rare = np.concatenate([[0], np.cumsum(np.add.reduceat(~found, starts, dtype=np.int64))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes),
                    pa.array(np.add.reduceat(found, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(weight, starts)),
                    pa.array(np.add.reduceat(score, starts)),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~found].view(np.int64))),
                ],
                ["doc_id", "held_out", "n_tokens", "known", "weight", "score", "rare"],
            )

    parts = saved(
        source.mapInArrow(
            run,
            "doc_id long, held_out boolean, n_tokens long, known long, weight double, score double, rare array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("n") < least), "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_weight"))
    )
    more = F.coalesce("rare_weight", F.lit(0.0))
    return (
        parts.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("weight") + more - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
            (F.col("score") + more).alias("score"),
        )
    )
