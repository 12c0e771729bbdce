import os
import sys

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import made_up_texts

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = made_up_texts(11, seed=8)
    secret = "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B"  # made up for this test
    long = " ".join(f"word{i}" for i in range(300))
    bad = [" ".join(w + "$$%" for w in t.split()) for t in made_up_texts(11, seed=9)]
    texts = [*clean, clean[0], long, long + " more", f"the key {secret} is here", None, *bad]
    rows = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, int(i < len(texts) - len(bad))) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{at}")
        docs = spark.read.parquet(f"{tmp_path}/{at}")
        assert docs.columns == columns
    left = {r.doc_id: r.text for r in docs.collect()}
    assert all(left.get(i) == clean[i] for i in range(len(clean)))
    assert 11 not in left and 13 not in left and left[12] == long
    assert secret not in left.get(14, "")

    packed = corpus_pipeline.run(spark, str(tmp_path)).where(F.col("doc_id") == 12).orderBy("start").collect()
    assert np.frombuffer(packed[-1].ids, "<u4")[-1] == 1
