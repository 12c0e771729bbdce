import os
import random
import re
import sys
from collections import Counter
from itertools import permutations

import numpy as np

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import ODD_IDS, ODD_TEXTS, made_up_texts

from tidemark.llm import common, filter_audit

DOCS = "doc_id long, text string, lang string, part string, good string, digest string"
LABELS = "doc_id long, quality int, toxic int"
FILTERS = "ABCDE"


def made_up_corpus():
    """Invented texts of all kinds: short, long, shouting, with symbols, repeated, and odd rows."""
    rng = random.Random(5)
    texts = ODD_TEXTS + made_up_texts(60) + ["SHOUTING " * 250, "a#b", " \x1c x \x0b y ", "one two " * 300, "one two " * 300]
    texts += [" ".join(f"w{rng.randrange(900)}" for _ in range(300)) + rng.choice(["", " %", " LOUD" * 30]) for _ in range(40)]
    texts += rng.choices(texts, k=40)
    ids = ODD_IDS + rng.sample(range(100, 1000), len(texts) - len(ODD_IDS))
    return [(i, t, rng.choice(["en", "de", "", None]), "x", "x", "x") for i, t in zip(ids, texts, strict=True)]


def failures(rows):
    """The filters that each row fails, by their plain definitions."""
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in rows)
        yield {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": earlier,
        }


def test_every_order_of_filters_equals_a_plain_run(spark):
    rows = made_up_corpus()
    labels = [(i, n % 2, n % 3 == 0) for n, (i, *_) in enumerate(rows) if n % 4 and i is not None]
    labels = [(i, q, int(t)) for i, q, t in labels] + [(None, 1, 1), (7, None, 1), (10**6, 1, 1)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    found = {(r.part, r.filter_order, r.step): r for r in found}
    fails = list(failures(rows))
    assert {name for f in fails for name in f if f[name]} == set(FILTERS)
    good, toxic = ({i for i, *label in labels if label[k] == 1 and i is not None} for k in (0, 1))
    parts = {lang or "" for _, _, lang, *_ in rows}
    assert len(found) == len(parts) * 600
    for part in parts:
        own = [(r[0], f) for r, f in zip(rows, fails, strict=True) if (r[2] or "") == part]
        everywhere = Counter()
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                row = found[part, "".join(order), step]
                removed = [i for i, f in left if f[name]]
                assert row.removed == len(removed)
                assert row.redundant == sum(f[name] for _, f in own) - len(removed)
                left = [(i, f) for i, f in left if not f[name]]
                assert row.kept == len(left)
                assert row.unique_fails == sum(f[name] and sum(f.values()) == 1 for _, f in own)
                assert (row.good_lost, row.toxic_lost) == (sum(i in good for i in removed), sum(i in toxic for i in removed))
                everywhere[name] += len(removed)
        assert all(r.shapley == everywhere[r.filter_order[r.step - 1]] for r in found.values() if r.part == part)


def test_the_matrix_numbers_equal_words_alike_in_all_shards(spark):
    texts = ["b a b", "", "a c", None, "C c a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").repartition(3)
    matrix, cells = filter_audit.term_matrix(docs, shard_size=1), {}
    for row in matrix.collect():
        terms, counts = (common.unpacked(bytes(data), row.row_ends[-1]) for data in (row.terms, row.counts))
        for doc, begin, end in zip(row.docs, [0, *row.row_ends], row.row_ends):
            cells[doc] = dict(zip(terms[begin:end].tolist(), counts[begin:end].tolist(), strict=True))
    a, c = (set(cells[2]) & set(cells[i]) for i in (0, 4))
    assert len(a) == 1 and len(c) == 2 and a < c
    assert sorted(cells[4].values()) == [1, 1, 2] and cells[4][a.pop()] == 2 and cells[1] == cells[3] == {}
    assert {r.doc: (r.n_words, r.n_distinct) for r in filter_audit.word_counts(matrix).collect()} == {
        0: (3, 2), 1: (0, 0), 2: (2, 2), 3: (0, 0), 4: (4, 3)
    }


def test_numbers_survive_packing():
    numbers = np.array([5, 0, 2**40, 7, 7])
    assert common.unpacked(common.packed(numbers), 5).tolist() == numbers.tolist()


def test_no_documents_give_no_rows(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
