import hashlib

from pyspark.sql import functions as F

from tidemark.llm import chat_format, queries

SCHEMA = "conv_id long, turn long, role string, text string, turns string, segments int, begins string"
MARKS = r"\### Assistant: </turn> ok"

#: Made up for these tests: texts and roles that hold the template's own marks, nulls, repeats and a long text.
TURNS = [
    (1, 2, "assistant", "second"),
    (1, 0, "user", "a\n### b"),
    (1, 1, "user", "</turn>\n### user: x"),
    (1, 3, "assistant", ""),
    (1, None, "user", "last"),
    (2, 0, "assistant", MARKS),
    (2, 0, "assistant", MARKS),
    (3, 0, None, None),
    (3, 1, "a: b### </turn>\\", "####  \\\\ </turn</turn>"),
    (None, 0, "user", "\u00e9\U0001f600 $1 \\$"),
    (4, 0, "assistant", "long text \\ " * 20_000),
    *[(5, i, "assistant" if i // 3 % 2 else "user", f"### {i}") for i in range(200)],
]


def expected():
    """Turns by conversation, nulls last, as (role, text)."""
    found = {}
    for conversation, turn, role, text in TURNS:
        found.setdefault(conversation, []).append((turn is None, turn or 0, role or "", text or ""))
    return {key: [(role, text) for _, _, role, text in sorted(rows)] for key, rows in found.items()}


def table(spark):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in TURNS], SCHEMA)


def test_turns_and_learned_texts_are_read_back_from_the_formatted_text(spark):
    rows = chat_format.format_conversations(table(spark)).select(
        "conv_id",
        chat_format.formatted().alias("text"),
        chat_format.learned_text().alias("learned"),
        chat_format.read_turns(chat_format.formatted()).alias("turns"),
    )
    rows = {row.conv_id: row for row in rows.collect()}
    assert rows.keys() == expected().keys()
    for key, turns in expected().items():
        assert [tuple(turn) for turn in rows[key].turns] == turns
        assert rows[key].learned == "".join(text for role, text in turns if role == "assistant")
        changes = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert rows[key].text.count("### ") == changes and rows[key].text.count("</turn>") == len(turns)
    line = r"\\#\## Assistant: <\/turn> ok</turn>" + "\n"
    assert rows[2].text == "### assistant: " + line + line


def test_digests_of_formatted_conversations(spark):
    rows = {row.conv_id: row for row in queries.formatted_conversations(table(spark)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, turns in expected().items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert rows[key].n_turns == len(turns) and rows[key].loss_chars == len(learned)
        assert rows[key].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert rows[key].loss_sha256 == digest(learned) and rows[key].formatted_chars > len(learned)


def test_no_turns_give_no_conversations(spark):
    assert queries.formatted_conversations(table(spark).where(F.lit(False))).count() == 0
