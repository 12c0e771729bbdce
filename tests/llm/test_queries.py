"""The corpus jobs over a folder of tables: folds, digests and counts against plain computations."""

import hashlib
import math
import os
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import made_up_texts, table

from tidemark.llm import queries

#: Made up, the secret too.
MORE = ["Under the MIT License. password = abcdefghijkl", "", None, "é  x\t\n y", "é x y", "Apache License, Version 2.0 cc by nc"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(80) + MORE


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    table(spark, texts).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return folder


def rows(spark, folder, job):
    found = job(spark, folder).collect()
    return {r.doc_id: r for r in found}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def in_fold(i, folds):
    return zlib.crc32(str(i).encode()) % folds == 2


def test_equal_texts(spark, folder, texts):
    same = [re.sub("[\x20\x09-\x0d]+", " ", text or "") for text in texts]
    for i, row in rows(spark, folder, queries.equal_texts).items():
        assert (row.keep_id, row.group_size, row.kept) == (same.index(same[i]), same.count(same[i]), same.index(same[i]) == i)
        assert row.text_sha256 == sha(same[i])


def test_token_digests(spark, folder, texts):
    import tiktoken

    from tidemark.llm import byte_bpe

    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, row in rows(spark, folder, queries.token_digests).items():
        ids = np.array(library.encode_ordinary(texts[i] or ""), "<u4")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(ids.tobytes()), sha(texts[i] or ""))


def test_packed_sequences(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for text in texts]
    pieces = queries.packed_sequences(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids))
    for piece in pieces:
        own = ids[piece.doc_id]
        assert piece.doc_tokens == len(own)
        assert piece.ids_crc32 == zlib.crc32(own[piece.start : piece.start + piece.length].tobytes())


def test_scores_and_their_folds(spark, folder, texts):
    for i, row in rows(spark, folder, queries.quality_scores).items():
        assert row.held_out == in_fold(i, 4) and 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)
    tokens = [[*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None] for text in texts]
    counts = Counter(token for i, own in enumerate(tokens) if not in_fold(i, 7) for token in own)
    total = sum(counts.values())
    for i, row in rows(spark, folder, queries.text_log_probabilities).items():
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens[i])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (in_fold(i, 7), len(tokens[i]), total)
        assert row.n_known == sum(counts[token] > 0 for token in tokens[i])
        assert math.isclose(row.base_score, base, rel_tol=1e-6) and row.score < 0


def test_secrets_licences_and_fingerprints(spark, folder, texts):
    first = len(texts) - len(MORE)
    found = rows(spark, folder, queries.secrets_found)
    assert (found[first].n_assign, found[first].base_sha256) == (1, sha("assign:23:46"))
    assert found[first + 1].n_assign == 0 and found[first + 1].spans == ""
    found = rows(spark, folder, queries.licenses_found)
    assert (found[first].n_base, found[first].first_word, found[first].base_labels) == (1, 0, "mit")
    assert (found[first + 5].base_labels, found[first + 5].first_word, found[first + 5].last_word) == ("apache-2,cc-by-nc", 0, 5)
    assert found[first + 2].n_words == 0 and found[first + 2].first_word is None and found[first + 2].labels == ""
    for i, row in rows(spark, folder, queries.document_fingerprints).items():
        text, following = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        assert row.edited_sha256 == sha(text[: len(text) - half] + following[:half])
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_near_duplicate_groups(spark, folder, texts):
    found = rows(spark, folder, queries.near_duplicate_groups)
    for i, row in found.items():
        words = re.findall("[^\x20\x09-\x0d]+", (texts[i] or "").lower())
        assert row.n_shingles == (len({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))}) if words else 0)
        assert row.kept == (row.component_id == i) and found[row.component_id].kept
