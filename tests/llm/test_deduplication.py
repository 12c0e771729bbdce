import hashlib
import os
import re
import sys
from itertools import combinations
from random import Random

import pytest

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import ODD_IDS, ODD_TEXTS, SCHEMA, made_up_texts, table

from tidemark.llm import exact_dedup, line_dedup, near_dedup
from tidemark.llm.components import components


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("capacity", [2, 1024])
def test_equal_texts_keep_the_smallest_id(spark, capacity):
    texts = ["same  text"] * 40 + ["same\ttext", "other", None, ""] + made_up_texts(30)
    ids = list(range(len(texts), 0, -1))
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(table(spark, texts, ids), capacity=capacity).collect()}
    assert len(rows) == len(texts)
    for i, text in zip(ids, texts, strict=True):
        group = [j for j, other in zip(ids, texts, strict=True) if _normal(other) == _normal(text)]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (min(group), len(group), i == min(group))
        assert rows[i].text_sha256 == hashlib.sha256(_normal(text).encode()).hexdigest()


def test_one_row_of_each_text_stays_also_for_repeated_and_missing_ids(spark):
    docs = table(spark, ODD_TEXTS, ODD_IDS)
    marked = exact_dedup.mark_copies(docs).collect()
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    distinct = len({_normal(t) for t in ODD_TEXTS})
    assert len(marked) == len(ODD_TEXTS) and sum(r.kept for r in marked) == distinct
    assert left.count() == distinct


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _groups(texts, width):
    sets = [_shingles(t, width) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(texts))], [len(s) for s in sets]


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    base = " ".join(f"w{i}" for i in range(200)).split()
    chain = []
    for i in range(40):  # each text differs from the last in a few more words
        base[5 * i] = "changed"
        chain.append(" ".join(base))
    texts = made_up_texts(80) + chain + ["one", "one", "two words", "", None]
    for width in (4, 5):
        groups, sizes = _groups(texts, width)
        rows = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, texts), words=width).collect()}
        assert [rows[i].component_id for i in range(len(texts))] == groups
        assert [rows[i].n_shingles for i in range(len(texts))] == sizes
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_variants_of_one_text_are_grouped_as_by_all_pairs(spark):
    random = Random(5)
    texts = []
    for _ in range(150):  # 0 to 8 words of 120 replaced: about half the pairs are similar enough
        words = [f"w{i}" for i in range(120)]
        for at in random.sample(range(120), random.randrange(9)):
            words[at] = f"x{random.randrange(40)}"
        texts.append(" ".join(words))
    ids = [*range(len(texts)), 3, 3]
    texts += [texts[3], "a text of another kind that has the same id"]
    groups, _ = _groups(texts[:150], 4)
    rows = near_dedup.near_duplicates(table(spark, texts, ids), words=4).where("n_shingles > 50").collect()
    assert len(rows) == 151 and all(r.component_id == groups[r.doc_id] for r in rows)


def test_near_duplicates_of_odd_and_empty_tables(spark):
    docs = table(spark, ODD_TEXTS, ODD_IDS)
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(ODD_IDS)
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_within_the_distance_share_a_key():
    import numpy as np

    random = np.random.default_rng(1)
    values = random.integers(2**16, size=near_dedup.CHUNKS * near_dedup.CHUNK).astype("<u2")
    for _ in range(200):
        other = values.copy()
        other[random.choice(len(values), 2 * near_dedup.CHUNKS - 1, replace=False)] ^= 1
        a, b = near_dedup.index_keys([values.tobytes(), other.tobytes()])
        assert set(a) & set(b)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (3, 2), (2, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 10 for i in range(11, 61)}, 3: 2}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _near(a, b):
    most = max(1, min(len(a), len(b)) // 5)
    return abs(len(a) - len(b)) <= most and line_dedup.edits(a, b) <= most


def test_repeated_lines_equal_a_scan_of_all_earlier_lines(spark):
    lines = ["a b c d e f g h i", "a b c d e f g h x", "b c d e f g h i", "a b c d e f g h i j", "y b c d e f g h x", "short one", "short two"]
    texts = ["\n".join(lines[i:] + lines[:i]) for i in range(4)] + made_up_texts(60) + ["short one\n\nshort one", None, ""]
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for at, line in enumerate((text or "").split("\n")):
            if words := line.split():
                near = any(words == e or min(len(words), len(e)) >= 8 and _near(words, e) for e in earlier)
                expected[i] += [at] * near
                earlier.append(words)
    found = {r.doc_id: r for r in line_dedup.repeated_lines(table(spark, texts)).collect()}
    assert {i: r.removed for i, r in found.items()} == expected
    assert all(r.n_removed == len(r.removed) for r in found.values())

    clean = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        kept = [line for at, line in enumerate((text or "").split("\n")) if at not in expected[i]]
        assert clean[i] == (None if text is None else "\n".join(kept))


def test_repeated_lines_of_odd_and_empty_tables(spark):
    rows = line_dedup.repeated_lines(table(spark, ODD_TEXTS, ODD_IDS)).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id) == [7, 8, 9, 10, 11, 12] and len(rows) == 7
    assert line_dedup.repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lines_with_edits_up_to_a_fifth_equal_a_scan_of_all_earlier_lines(spark):
    random = Random(8)
    lines = []
    for size in (8, 10, 14, 25, 60):
        base = [f"w{random.randrange(300)}" for _ in range(size)]
        for _ in range(25):
            words = list(base)
            for _ in range(random.randrange(size // 4 + 2)):
                at = random.randrange(len(words))
                words[at : at + random.randrange(2)] = [f"x{random.randrange(9)}"] * random.randrange(2)
            lines.append(words)
    random.shuffle(lines)
    expected = {i: [0] * any(a == b or min(len(a), len(b)) >= 8 and _near(a, b) for b in lines[:i]) for i, a in enumerate(lines)}
    found = line_dedup.repeated_lines(table(spark, [" ".join(words) for words in lines])).collect()
    assert {r.doc_id: r.removed for r in found} == expected


def test_edits_of_words():
    near = lambda a, b: line_dedup.edits(a, b) <= 1
    assert near([1, 2, 3], [1, 9, 3]) and near([1, 2, 3], [1, 3]) and near([1, 2], [1, 2, 3]) and near([1], [1])
    assert not near([1, 2, 3], [1, 3, 2]) and not near([1, 2, 3, 4], [1, 2]) and not near([1, 2, 3], [2, 3, 1])
    random = Random(6)
    for _ in range(500):
        a, b = (random.choices(range(4), k=random.randrange(90)) for _ in range(2))
        assert line_dedup.edits(a, b) == _edits(a, b)
