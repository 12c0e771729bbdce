import math
import os
import sys
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import ODD_IDS, ODD_TEXTS, SCHEMA, made_up_texts, table

from tidemark.llm import language_model, quality


def test_corpus_counts_and_scores(spark):
    texts = made_up_texts(200) + ODD_TEXTS
    docs = table(spark, texts)
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 7 != 2 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for frequent in (20, 100_000):
        rows = language_model.score_texts(docs, F.col("doc_id") % 7 == 2, broadcast_words=frequent).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = tokens[r.doc_id]
            base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
            assert abs(r.base_score - base) < 1e-6 * (1 + abs(base))
            assert r.score < 0


def test_probabilities_add_up_to_one_and_learn_pairs():
    pairs = np.zeros((4, 3))
    pairs[0, 1] = pairs[1, 0] = 500
    pairs[0, 2] = pairs[2, 0] = 5
    model = language_model.LogBilinear.fit(np.array([1, 2], np.uint64), pairs, width=4)
    shares = np.exp(model.log_probabilities())
    assert np.allclose(shares.sum(axis=1), 1, atol=1e-5)
    assert shares[0, 1] > 0.8 and shares[1, 0] > 0.8


def test_scores_of_odd_and_empty_tables(spark):
    assert len(language_model.score_texts(table(spark, ODD_TEXTS, ODD_IDS)).collect()) == len(ODD_IDS)
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_of_held_out_documents(spark):
    # Deliberately broken texts, made up for this test, are the bad ones.
    good = made_up_texts(300)
    texts = [t if i % 3 else " ".join(w + "$$%" for w in t.split()) for i, t in enumerate(good)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels, F.col("id") % 4 != 2)
    rows = quality.score_quality(docs, model).where("doc_id % 4 = 2").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 3 != 0) for r in rows) >= 0.97 * len(rows)
    kept = quality.keep_good(docs, model, 0.7)
    assert kept.columns == docs.columns and 190 <= kept.count() <= 210


def test_quality_without_labels_and_of_odd_tables(spark):
    docs = table(spark, ODD_TEXTS, ODD_IDS)
    labels = spark.createDataFrame([(7, 1), (9, 0), (None, 1), (11, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.fit_quality(docs, labels.limit(0)) is None
    assert quality.keep_good(docs, None, 0.7).count() == len(ODD_IDS)
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}
