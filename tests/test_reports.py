"""Reports whose results are estimates, or that plain SQL states badly, against small rows worked out by hand or brute force."""

import itertools
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.oracle import data_dir
from tidepool.operators import behaviour, cells, clicks
from tidepool.plans import members
from tidepool.sources.tables import read_table

COLUMNS = {"age": ("address", "age"), "city": ("address", "city")}


def cell(key, qualifier, value, version, family="address"):
    return bytearray(key), family, qualifier, bytearray(value), version


@pytest.fixture(scope="module")
def store(spark):
    return spark.createDataFrame([
        cell(b"a", "age", b"30", 10), cell(b"a", "age", b"31", 20), cell(b"a", "age", b"32", 20), cell(b"a", "city", b"", 15),
        cell(b"a", "city", b"\xff", 30), cell(b"b", "age", b"5", 7), cell(b"b", "level", b"9", 1, "info")],
        "row_key binary, family string, qualifier string, value binary, version long")


def test_values_before_a_moment(spark, store):
    moments = spark.createDataFrame([(bytearray(key), version, note) for key, version, note in [
        (b"a", 10, "same time"), (b"a", 11, "later"), (b"a", 21, "largest of two"), (b"a", 99, "not text"), (b"a", 99, "not text"), (b"B", 99, "other key")]],
        "row_key binary, version long, note string")
    found = cells.values_before(store, moments, {"old_age": COLUMNS["age"], "old_city": COLUMNS["city"]})
    assert sorted((r.note, r.old_age, r.old_city) for r in found.collect()) == [
        ("largest of two", "32", ""), ("later", "30", None), ("not text", "32", "�"), ("not text", "32", "�"), ("other key", None, None), ("same time", None, None)]


def test_history_has_no_gaps(store):
    found = [(bytes(r.row_key), *r[1:]) for r in cells.history(store, COLUMNS).collect()]
    assert sorted(found) == [(b"a", 10, 15, "30", None), (b"a", 15, 20, "30", ""), (b"a", 20, 30, "32", ""), (b"a", 30, None, "32", "�"), (b"b", 7, None, "5", None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_update_keeps_its_row(spark, scale):
    updates = read_table(spark, data_dir(scale), "member_updates")
    found = members.member_updates_before_after(spark, data_dir(scale))
    assert found.columns == ["rowkey", "update_time", "age", "city", "old_age", "old_city"]
    assert found.select(updates.columns).exceptAll(updates).count() == 0 and found.count() == updates.count()


def test_distinct_users_are_not_added_up(spark):
    users = {(area, product, day): range(start, start + n) for (area, product, day), start, n in [
        ((1, 1, "d1"), 0, 3000), ((1, 1, "d2"), 1000, 3000), ((1, 2, "d1"), 0, 10), ((2, 1, "d1"), 500, 200)]}
    actions = spark.createDataFrame([(day, u, city, p) for (city, p, day), own in users.items() for u in [*own, own[0]]],
                                    "action_date string, user_id long, city_id long, click_product_id long")
    cities = spark.createDataFrame([(1, "x", "north"), (2, "y", None)], "city_id long, city_name string, area string")
    products = spark.createDataFrame([(1, "p"), (2, "q")], "product_id long, product_name string")
    found = {tuple(r)[:4]: r.users for r in clicks.distinct_users(clicks.user_summaries(actions, cities, products)).collect()}
    exact = {("day", "north", "p", "d1"): 3000, ("day", "north", "p", "d2"): 3000, ("day", "north", "q", "d1"): 10, ("day", None, "p", "d1"): 200,
             ("product", "north", "p", None): 4000, ("product", "north", "q", None): 10, ("product", None, "p", None): 200,
             ("area", "north", None, None): 4000, ("area", None, None, None): 200, ("all", None, None, None): 4000}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.1 * n for k, n in exact.items())
    assert clicks.distinct_users(clicks.user_summaries(actions.limit(0), cities, products)).count() == 0


def test_dwell_quantiles(spark):
    actions = read_table(spark, data_dir("sf0.01"), "user_visit_action").dropDuplicates()
    dwells, sessions = defaultdict(list), defaultdict(list)
    for row in actions.select("session_id", "user_id", "action_time", "page_id").collect():
        sessions[row[:2]].append(row[2:])
    for views in map(sorted, sessions.values()):
        for (at, page), (then, _) in zip(views, views[1:]):
            dwells[page].append((then - at).total_seconds())
    found = {row.page_id: row for row in behaviour.page_dwell(actions).collect()}
    assert {page: row.timed_views for page, row in found.items()} == {page: len(own) for page, own in dwells.items()}
    for page, own in dwells.items():
        for q, value in ((0.5, found[page].p50), (0.9, found[page].p90), (0.99, found[page].p99)):
            assert sum(d < value for d in own) <= (q + 0.005) * len(own) and sum(d <= value for d in own) >= (q - 0.005) * len(own)


def test_product_sets(spark):
    rng = random.Random(4)
    orders = [rng.sample(range(7), rng.randint(1, 5)) for _ in range(60)]
    lists = [",".join(map(str, order)) for order in orders] + ["x", "", None, "3,3,3", "1, 2 ,0,12\n"]
    orders += [[], [], [3], [0, 1, 2]]
    counts = Counter(items for order in orders for n in range(1, len(order) + 1) for items in itertools.combinations(sorted(set(order)), n))
    expected = {}
    for items, n in counts.items():
        for then in items if len(items) > 2 and n >= 5 else ():
            rest = tuple(i for i in items if i != then)
            expected[",".join(map(str, rest)), then] = (n, n / counts[rest], n / counts[rest] / (counts[then,] / len(orders)))
    found = behaviour.product_sets(spark.createDataFrame([(x,) for x in lists], "order_product_ids string"), 5).collect()
    assert len(found) == len(expected) > 20
    for row in found:
        assert tuple(row)[2:] == pytest.approx(expected[row.if_products, row.then_product])
    assert behaviour.product_sets(spark.createDataFrame([(None,)], "order_product_ids string")).count() == 0


def test_frequent_sets_grow_item_by_item(spark):
    rng = random.Random(8)
    # Item 0 stands in every list; most others are rare.
    lists = [sorted({0, *rng.choices(range(1, 60), weights=[1 / i for i in range(1, 60)], k=6)}) for _ in range(200)]
    counts = Counter(items for one in lists for n in range(1, len(one) + 1) for items in itertools.combinations(one, n))
    found = behaviour.frequent_sets(spark.createDataFrame([(one,) for one in lists], "items array<bigint>"), 4).collect()
    assert sorted((tuple(row["items"]), row.orders) for row in found) == sorted((k, n) for k, n in counts.items() if n >= 4)
