import hashlib
import os
import random
import sys
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

sys.path.insert(0, os.path.dirname(__file__))
from corpus_rows import ODD_IDS, ODD_TEXTS, SCHEMA, made_up_texts, table

from tidemark.llm import alignment
from tidemark.llm.tokens import ByteLevelTokenizer

PARTS = ["a", "B", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u00e9", "1", "\u00b2", "$", "'s", "\u4e2d\u6587", "\U0001f600", ", ", " the", "<s>", "_."]
#: With a sign that the sentencepiece model takes for a space, one that no vocabulary has, and a special token.
MORE = ["a \u2581 b", "\u2581", "x <|endoftext|> y", "\x00 \ufffd", "a" * 3000, "=" * 999 + " " * 999, "\U0001f468\u200d\U0001f469" * 300]


def plain_alignment(texts):
    """Groups of every text, from both libraries on whole texts and a walk over all token ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    a_bytes = ByteLevelTokenizer(model).bytes_of
    a, b = Tokenizer.from_str(model), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True

    def b_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode()

    for text in texts:
        groups = []
        if text:
            sides = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            pieces = [a_bytes[i] for i in sides[0]], [b_bytes(i) for i in sides[1]]
            if all(b"".join(side) == (" " + text).encode() for side in pieces):
                ends = [list(accumulate(map(len, side))) for side in pieces]
                group, both = ([], []), set(ends[0]) & set(ends[1])
                for end, k, i in sorted((end, k, i) for k in (0, 1) for end, i in zip(ends[k], sides[k], strict=True)):
                    group[k].append(i)
                    if end in both and k:
                        groups.append(group)
                        group = ([], [])
        yield groups


def test_alignment_equals_a_walk_over_whole_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(200)] + made_up_texts() + ODD_TEXTS + MORE
    aligned = list(plain_alignment(texts))
    links = [Counter((i, j) for x, y in groups for i in x for j in y) for groups in aligned]
    common = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (i, _), n in common.items():
        highest[i] = max(highest[i], n)
    rows = {r.doc_id: r for r in alignment.align_tokenizers(table(spark, texts).repartition(3), shard_size=1).collect()}
    assert len(rows) == len(texts) and sum(not groups for groups in aligned) > 5
    for i, groups in enumerate(aligned):
        row, own = rows[i], links[i]
        assert (row.n_a, row.n_b) == tuple(sum(len(group[k]) for group in groups) for k in (0, 1)), texts[i]
        assert (row.n_groups, row.n_links) == (len(groups), sum(own.values()))
        assert row.count_sum == sum(n * common[pair] for pair, n in own.items())
        assert row.n_best == sum(n for pair, n in own.items() if common[pair] == highest[pair[0]])
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_common_ends_are_found_wherever_they_lie():
    rng = random.Random(6)
    for _ in range(200):
        a, b = (np.array(sorted({*rng.sample(range(1, 60), rng.randint(0, 30)), 60})) for _ in range(2))
        assert a[alignment.common_ends(a, b)].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_odd_tables(spark):
    assert len(alignment.align_tokenizers(table(spark, ODD_TEXTS, ODD_IDS)).collect()) == len(ODD_IDS)
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
