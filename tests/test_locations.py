import datetime as dt

from tidemark.plans import social
from tidemark.sources.tables import SCHEMAS


def test_territories_and_military_post_count_as_us_states(spark):
    places = [(1, "USA", "PR"), (2, "USA", "AE"), (3, "USA", "ON"), (4, "CAN", "ON"), (5, "CAN", "PR"), (6, "usa", "NY")]
    rows = [{"seq": uid, "ts": dt.datetime(2024, 3, 1), "action": "locate", "uid": uid, "country": c, "state": s} for uid, c, s in places]
    located = social.valid_locations(spark.createDataFrame(rows, SCHEMAS["social_events"]))
    assert {tuple(r) for r in social.rollup(located).collect()} == {
        ("USA", None, 3), ("USA", "PR", 1), ("USA", "AE", 1), ("CAN", None, 2), ("CAN", "ON", 1)}
