"""Small made-up corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, row string, digest string, name string, spans int, score string"


def made_up_texts(n=60, seed=3):
    """Invented prose with copies, near-copies and repeated lines."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeiou", k=rng.randint(2, 6))) for _ in range(300)]
    texts = []
    for i in range(n):
        if i > 10 and i % 5 == 0:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 25))) for _ in range(rng.randint(1, 8))]
            texts.append("\n".join(lines))
    return texts


def table(spark, texts, ids=None):
    """Documents whose other columns share names with columns that operators add."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "row", "digest", "name", 1, "score") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null and empty texts, white space alone, a long text, and rows that repeat an id or have none.
ODD_IDS = [7, 7, 8, 9, None, None, 10, 11, 12]
ODD_TEXTS = ["a b\nc", "a b\nc", None, "", "a b c", None, " \n\t ", "x yz " * 30_000, "é\U0001f600 \x1c ß"]
