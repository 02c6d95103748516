"""Reports on user behaviour, late clicks and raced writes, on rows made up for the tests."""

import datetime

import pytest

from tidepool.operators import behaviour, cells
from tidepool.operators import clicks as click_ops
from tidepool.plans.clicks import late_click_changes, late_click_impact


def at(minute, day=1):
    return datetime.datetime(2024, 5, day, 10, minute)


def test_a_click_counts_only_before_the_next_search(spark):
    rows = [("s", 1, at(0), "tea", None), ("s", 1, at(1), None, 5), ("s", 1, at(2), "tea", None), ("s", 1, at(3), "cup", None),
            ("s", 1, at(3), None, 0), ("t", 1, at(0), "", None), ("t", 1, at(9), None, -1), ("s", 2, at(4), None, 7)]
    df = spark.createDataFrame(rows, "session_id string, user_id long, action_time timestamp, search_keyword string, click_product_id long")
    got = {r.search_keyword: (r.searches, r.followed_up, r.click_rate) for r in behaviour.search_click_through(df).collect()}
    # The click at minute 3 is neither later than the search "cup" nor earlier than the end of "tea".
    assert got == {"tea": (2, 1, 0.5), "cup": (1, 0, 0.0), "": (1, 0, 0.0)}


def test_pairs_of_one_order_count_each_product_once(spark):
    df = spark.createDataFrame([("3, 1,3,x",), ("1,3,2",), ("9223372036854775808,1",), ("",), (None,)], "order_product_ids string")
    got = {tuple(r) for r in behaviour.ordered_together(df).collect()}
    assert got == {(1, 3, 2, 3, 2), (1, 2, 1, 3, 1), (2, 3, 1, 1, 2)}


def test_retention_counts_users_once_a_day(spark):
    df = spark.createDataFrame([(1, at(0)), (1, at(5)), (1, at(0, 3)), (2, at(0)), (3, at(0, 3))], "user_id long, action_time timestamp")
    got = {tuple(r) for r in behaviour.retention_by_day(df).collect()}
    assert got == {("2024-05-01", 0, 2, 2, 1.0), ("2024-05-01", 2, 1, 2, 0.5), ("2024-05-03", 0, 1, 1, 1.0)}


def test_conflicts_at_the_newest_version_only(spark):
    rows = [(b"a", "f", "q", b"1", 2), (b"a", "f", "q", b"2", 2), (b"a", "f", "q", b"2", 2), (b"a", "f", "q", b"0", 1),
            (b"b", "f", "q", b"1", 1), (b"b", "f", "q", b"2", 1), (b"b", "f", "q", b"3", 2), (b"b", "f", "q", b"3", 2)]
    df = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, value binary, version long")
    got = {(bytes(r.row_key), r.version, bytes(r.value), r.copies) for r in cells.conflicting_values(df).collect()}
    assert got == {(b"a", 2, b"1", 1), (b"a", 2, b"2", 2)}


@pytest.fixture
def click_tables(spark, workdir):
    """Product 1 leads day 2 only through two clicks that happened on day 1."""
    clicks = [("2024-05-02", at(0), 1)] * 2 + [("2024-05-02", at(0, 2), 2)] + [("2024-05-01", at(0), 3)]
    spark.createDataFrame([(*c, 1) for c in clicks], "action_date string, action_time timestamp, click_product_id long, city_id long").write.parquet(
        f"{workdir}/user_visit_action.parquet")
    spark.createDataFrame([(1, "A", None)], "city_id long, city_name string, area string").write.parquet(f"{workdir}/city_info.parquet")
    spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3")], "product_id long, product_name string").write.parquet(
        f"{workdir}/product_info.parquet")
    return workdir


def test_late_clicks_move_to_their_own_day(spark, click_tables, workdir):
    got = {tuple(r) for r in late_click_impact(spark, click_tables, f"{workdir}/changes").collect()}
    # day, late clicks, entered, dropped, changed, unchanged
    assert got == {("2024-05-01", 0, 1, 0, 1, 0), ("2024-05-02", 2, 0, 1, 1, 0)}
    rows = {(r.day, r.product_name, r.change, r.before and r.before.rank, r.after and r.after.rank)
            for r in spark.read.parquet(f"{workdir}/changes").collect()}
    assert rows == {("2024-05-01", "p1", "entered", None, 1), ("2024-05-01", "p3", "changed", 1, 2),
                    ("2024-05-02", "p1", "dropped", 1, None), ("2024-05-02", "p2", "changed", 2, 1)}


def test_without_late_clicks_nothing_changes(spark, click_tables):
    tables = [spark.read.parquet(f"{click_tables}/{name}.parquet") for name in ("user_visit_action", "city_info", "product_info")]
    days = tables[0].selectExpr("*", "action_date AS filed", "action_date AS moved")
    changes = late_click_changes(click_ops.city_click_counts(days, *tables[1:], ["filed", "moved"])).collect()
    assert len(changes) == 3 and {r.change for r in changes} == {"unchanged"}
