import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidemark.functions.json_text import top_fields
from tidemark.plans import ops

# Made-up messages, some of them deliberately broken.
CASES = [
    ('{"host":"a","port":6182,"db":1.50}', ["a", "6182", "1.50"]),
    (' {"host":true,"port":null,"db":{"a":[1, 2.50, "é\\""]}} ', ["true", None, '{"a":[1,2.50,"é\\""]}']),
    ('{"host":"a"} junk', [None] * 3),
    ("{'host':'a'}", [None] * 3),
    ('{"host":NaN}', [None] * 3),
    ('{"host":"a"', [None] * 3),
    ("[1]", [None] * 3),
    ("yes", [None] * 3),
    ("", [None] * 3),
    (r'{"host":"\ud800","port":"\ud83d\ude00","db":{"\udc00":1}}', ["\ufffd", "\U0001f600", '{"\ufffd":1}']),
    ('{"host":' + '{"a":' * 50_000 + "1" + "}" * 50_001, [None] * 3),
    (None, [None] * 3),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_top_fields(text, expected):
    assert top_fields(text, ("host", "port", "db")) == expected


def test_json_fields_of_configuration_events(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/ops_events.parquet").slice(0, len(CASES))
    made = {"seq": pa.array(range(len(CASES)), pa.int64()), "kind": pa.array(["config"] * len(CASES)),
            "message": pa.array([text for text, _ in CASES], pa.string())}
    for name, column in made.items():
        table = table.set_column(table.column_names.index(name), name, column)
    pq.write_table(table, tmp_path / "ops_events.parquet")
    rows = ops.json_fields_as_text(spark, str(tmp_path)).orderBy("seq").collect()
    assert [[r.host, r.port, r.db] for r in rows] == [expected for _, expected in CASES]
