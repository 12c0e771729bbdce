"""What each of several text filters removes, alone and in every order with the others.

Word counts come from a sparse document-term matrix. Tasks count the words of some
thousand documents at a time into a shard of compressed rows. Only the distinct words
of the shards are shuffled, to get the numbers that they have in all of the corpus.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import one_list, packed, saved, shards, unpacked


def _shard(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Where the rows end, the column and count of each cell, and the word of each column."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    real = pc.not_equal(words, "")  # white space at the ends of a text leaves empty strings
    coded = words.filter(real).dictionary_encode()
    width = max(1, len(coded.dictionary))
    keys = rows[real.to_numpy(zero_copy_only=False)] * width + coded.indices.to_numpy()
    cells, counts = np.unique(keys, return_counts=True)
    return np.searchsorted(cells, np.arange(1, len(texts) + 1) * width), cells % width, counts, coded.dictionary


def term_matrix(docs: DataFrame, text: str = "text", doc: str = "doc", shard_size: int = 16 << 20) -> DataFrame:
    """The words of all documents as shards of a sparse matrix in compressed rows, one shard per row.

    ``docs`` lists the values of the column ``doc`` in the order of the matrix rows and
    ``row_ends`` says where their cells end. ``terms`` (the number of each cell's word,
    alike in all shards) and ``counts`` hold the cells, see ``unpacked``.
    Words stand between ASCII white space, and case counts. A null or empty text is an
    empty row, and repeated documents have a row each. A shard takes texts of about
    ``shard_size`` bytes.
    """

    def count(batches):
        for number, (docs, texts) in shards(batches, shard_size):
            ends, columns, counts, words = _shard(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    one_list(docs),
                    pa.array([ends]),
                    pa.array([packed(columns)]),
                    pa.array([packed(counts)]),
                    one_list(words),
                ],
                ["shard", "docs", "row_ends", "columns", "counts", "words"],
            )

    def number_cells(batches):
        for batch in batches:
            for docs, ends, columns, counts, numbers in zip(*batch.columns, strict=True):
                cells, term_of = ends[-1].as_py(), np.zeros(0, np.int64)
                if numbers.is_valid:  # else all texts of the shard are empty
                    column, term = (numbers.values.field(name).to_numpy() for name in ("column", "term"))
                    term_of = np.empty(len(column), np.int64)
                    term_of[column] = term
                terms = packed(term_of[unpacked(columns.as_py(), cells)])
                yield pa.RecordBatch.from_arrays(
                    [one_list(docs.values), one_list(ends.values), pa.array([terms]), pa.array([counts.as_py()])],
                    ["docs", "row_ends", "terms", "counts"],
                )

    rows = f"docs array<{docs.schema[doc].dataType.simpleString()}>, row_ends array<long>"
    schema = f"shard long, {rows}, columns binary, counts binary, words array<string>"
    source = docs.select(F.col(doc).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = saved(source.mapInArrow(count, schema))
    words = counted.select("shard", F.posexplode("words").alias("column", "word"))
    # A word's number is the place where the first shard has it. A common word has one row per shard here.
    first = F.min(F.col("shard") + F.col("column")).over(Window.partitionBy("word"))
    numbers = words.select("shard", F.struct("column", first.alias("term")).alias("number"))
    numbers = numbers.groupBy("shard").agg(F.collect_list("number").alias("numbers"))
    return (
        counted.join(numbers, "shard", "left")
        .select("docs", "row_ends", "columns", "counts", "numbers")
        .mapInArrow(number_cells, f"{rows}, terms binary, counts binary")
    )


def word_counts(matrix: DataFrame) -> DataFrame:
    """One row per matrix row: ``doc``, ``n_words`` (its sum) and ``n_distinct`` (its cells, none of which is zero)."""

    def sums(batches):
        for batch in batches:
            for docs, ends, counts in zip(*batch.columns, strict=True):
                ends = ends.values.to_numpy()
                total = np.concatenate([[0], np.cumsum(unpacked(counts.as_py(), ends[-1]))])
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(np.diff(total[ends], prepend=0)), pa.array(np.diff(ends, prepend=0))],
                    ["doc", "n_words", "n_distinct"],
                )

    doc = matrix.schema["docs"].dataType.elementType.simpleString()
    return matrix.select("docs", "row_ends", "counts").mapInArrow(sums, f"doc {doc}, n_words long, n_distinct long")


def failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per document: doc_id, part, and ``fails``, the letters of the filters that it fails, in order.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % of the
    characters are A-Z. D: there is any of ``#$%&*|``. E: a document with a smaller id
    has the same text, be it removed or not; missing ids come last. Null texts count as
    empty, and so do null parts. Other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct(
            F.col(doc_id).alias("doc_id"),
            F.coalesce(F.col(part), F.lit("")).alias("part"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
            (100 * F.length(F.regexp_replace(content, "[^A-Z]+", "")) > 3 * F.length(content)).alias("capitals"),
            content.rlike("[#$%&*|]").alias("symbols"),
        ).alias("doc"),
        content.alias("text"),
    )
    rows = saved(word_counts(term_matrix(rows)).select("doc.*", "n_words", "n_distinct"))
    # The id belongs to the key, so that copies of one text don't meet in one task.
    first = rows.groupBy(F.col("digest").alias("text_digest")).agg(F.min("doc_id").alias("first_id"))
    same = (F.col("digest") == F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    fails = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("text_digest").isNull(),
    }
    letters = F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in fails.items()])
    return rows.join(first, same, "left").select("doc_id", "part", letters.alias("fails"))


def filter_orders(rows: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each place in each order of the ``filters``, by part.

    ``rows`` has part, fails (letters of the failed filters, in order), good and toxic
    (booleans). One row per part, filter_order and step: kept, removed (here), redundant
    (failed, but removed earlier), unique_fails (failed this filter only), good_lost and
    toxic_lost (of the removed), and shapley: what the filter removes, summed over all orders.
    """
    patterns = rows.groupBy("part", "fails", "good", "toxic").agg(F.count("*").alias("n"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (
        patterns.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("own", F.expr("substring(filter_order, step, 1)"))
        .withColumn("before", F.expr("substring(filter_order, 1, step - 1)"))
        .withColumn("reached", F.expr("translate(before, fails, '') = before"))
        .withColumn("failed", F.expr("contains(fails, own)"))
    )
    count = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    removed = F.col("reached") & F.col("failed")
    # In the orders of all filters, each failed one comes before the other failed ones equally often.
    share = F.when(F.col("failed"), F.col("n") * F.expr(f"{factorial(len(filters))} div length(fails)")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        count(F.col("reached") & ~F.col("failed")).alias("kept"),
        count(removed).alias("removed"),
        count(~F.col("reached") & F.col("failed")).alias("redundant"),
        count(F.col("fails") == F.col("own")).alias("unique_fails"),
        count(removed & F.col("good")).alias("good_lost"),
        count(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(share).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_orders`` of the filters of ``failed_filters``, with the labels quality and toxic of some documents.

    A document is good or toxic if any of its labels says 1. Missing labels count as neither.
    """
    marked = lambda label: F.coalesce(F.max(F.col(label) == 1), F.lit(False))
    labels = labels.groupBy("doc_id").agg(marked("quality").alias("good"), marked("toxic").alias("toxic"))
    return filter_orders(failed_filters(docs).join(labels, "doc_id", "left").fillna(False, ["good", "toxic"]))
