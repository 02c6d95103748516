"""Tokens, value operators, ranks, action-log operators and partition layout."""

import datetime

import pytest
from pyspark.sql import functions as F

from tidepool.functions.text import comma_line, decode_utf8, space_tokens
from tidepool.operators import actions, partitions, values
from tidepool.operators.ranking import rank_by_histogram, top_k_by_histogram
from tidepool.operators.words import word_count


@pytest.mark.parametrize("line, tokens", [
    ("", [""]), ("  ", []), ("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("a\tb\t", ["a\tb\t"]),
    ("\r", ["\r"]), ("x y", ["x", "y"]),
])
def test_space_tokens(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "v string").select(space_tokens(F.col("v")).alias("t")).first().t
    assert got == tokens


def test_word_count_keeps_case_and_forms(spark):
    lines = spark.createDataFrame([("Café café café",), ("café",), ("",)], "value string")
    got = {r.word: r["count"] for r in word_count(lines).collect()}
    assert got == {"Café": 1, "café": 1, "café": 2, "": 1}


def test_comma_line_renders_nulls(spark):
    # Made-up records.
    df = spark.createDataFrame([(1, None, "m"), (None, "a,b", None)], "id long, name string, sex string")
    got = [r.l for r in df.select(comma_line(F.col("id"), F.col("name"), F.col("sex")).alias("l")).collect()]
    assert got == ["1,null,m", "null,a,b,null"]


def test_decode_replaces_invalid_sequences(spark):
    # Deliberately corrupted UTF-8 bytes, made up for the test.
    raw = [b"ok", b"bad\xff\xfeend", b"\xe6\xb5", "海".encode()]
    df = spark.createDataFrame([(b,) for b in raw], "b binary")
    got = [r.t for r in df.select(decode_utf8(F.col("b")).alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in raw]


def test_odd_parity_and_scaling(spark):
    df = spark.createDataFrame([(-3,), (-2,), (0,), (1,), (None,)], "id long")
    assert sorted(r.id for r in df.where(values.odd(F.col("id"))).collect()) == [-3, 1]
    grouped = {r.parity: r.ids for r in values.collect_by(df.where(F.col("id").isNotNull()),
                                                          values.parity(F.col("id")), "id", "parity").collect()}
    assert grouped == {-1: [-3], 0: [-2, 0], 1: [1]}
    doubled = [r.d for r in df.select(values.scaled(F.col("id"), 2).alias("d")).collect()]
    assert doubled == [-6, -4, 0, 2, None]
    big = spark.createDataFrame([(2 ** 62,)], "id long")
    with pytest.raises(Exception, match="overflow"):
        big.select(values.scaled(F.col("id"), 2)).collect()


def test_positions_are_global_and_consecutive(spark):
    df = spark.createDataFrame([(v,) for v in [1, 5, 4, 2, 3, 6, 4]], "v long").repartition(3)
    got = sorted((r.position, r.v) for r in values.with_positions(df, F.col("v").desc()).collect())
    assert [p for p, _ in got] == list(range(1, 8))
    assert [v for _, v in got] == [6, 5, 4, 4, 3, 2, 1]


@pytest.mark.parametrize("length, n", [(5, 3), (10, 3), (2, 3), (7, 1)])
def test_contiguous_slices(spark, length, n):
    df = spark.createDataFrame([(v,) for v in range(length)], "v long").repartition(4)
    got = sorted((r.v, r.slice) for r in values.contiguous_slices(df, F.col("v").asc(), n).collect())
    want = [(p, next(i for i in range(n) if i * length // n <= p < (i + 1) * length // n)) for p in range(length)]
    assert got == want


def test_ranks_by_histogram_match_window_rank(spark):
    rows = [("a", 5), ("a", 5), ("a", 3), ("a", 1), ("b", 2), (None, 7), (None, 7), (None, 1)]
    df = spark.createDataFrame(rows, "g string, c long")
    got = sorted((r.g or "", r.c, r["rank"]) for r in rank_by_histogram(df, "c", ["g"]).collect())
    assert got == sorted([("a", 5, 1), ("a", 5, 1), ("a", 3, 3), ("a", 1, 4), ("b", 2, 1),
                          ("", 7, 1), ("", 7, 1), ("", 1, 3)])
    top = sorted((r.g or "", r.c, r["rank"]) for r in top_k_by_histogram(df, "c", 3).collect())
    assert top == sorted([("", 7, 1), ("", 7, 1), ("a", 5, 3), ("a", 5, 3)])


def test_utc_date_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = datetime.datetime(2026, 3, 2, 1, 30, tzinfo=datetime.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(actions.utc_date_text(F.col("t")).alias("d")).first().d == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_session_pages_in_time_then_page_order(spark):
    t = datetime.datetime(2026, 3, 1, 0, 0, tzinfo=datetime.timezone.utc)
    later = t + datetime.timedelta(seconds=5)
    df = spark.createDataFrame([("s", 1, 9, later), ("s", 1, 7, t), ("s", 1, 3, later), ("s", 1, 7, t)],
                               "session_id string, user_id long, page_id long, action_time timestamp")
    row = actions.session_page_lists(df).first()
    assert row.pages == [7, 7, 3, 9] and row.action_count == 4


def test_distinct_into_and_partition_sizes(spark):
    df = spark.createDataFrame([(i % 13,) for i in range(500)], "user_id long").repartition(4)
    out = partitions.distinct_into(df, ["user_id"], 10)
    assert out.rdd.getNumPartitions() == 10 and sorted(r.user_id for r in out.collect()) == list(range(13))
    sizes = partitions.partition_sizes(df, 3).collect()
    assert sorted(r.partition_id for r in sizes) == [0, 1, 2] and sum(r.row_count for r in sizes) == 500
    assert partitions.reduce_partitions(df, 2).rdd.getNumPartitions() <= 2
    assert partitions.reduce_partitions(df, 6, shuffle=True).rdd.getNumPartitions() == 6


def test_sample_with_replacement_repeats_for_a_seed(spark):
    df = spark.range(1000).repartition(4)
    first = sorted(r.id for r in partitions.sample_with_replacement(df, 2.0, 1).collect())
    again = sorted(r.id for r in partitions.sample_with_replacement(df, 2.0, 1).collect())
    assert first == again and abs(len(first) - 2000) < 6 * (2000 ** 0.5)


def test_preview_rows_is_the_ordered_head(spark):
    from tidepool.operators.ranking import preview_rows

    df = spark.range(100).repartition(5)
    assert [r.id for r in preview_rows(df.select((99 - df.id).alias("id")), 3, ["id"]).collect()] == [0, 1, 2]
    assert preview_rows(df).count() == 20


def test_positions_spread_a_hot_value(spark):
    df = spark.createDataFrame([(7,)] * 3000 + [(v,) for v in range(3000)], "v long").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = values.with_positions(df, F.col("v").desc())
    rows = sorted((r.position, r.v) for r in got.collect())
    assert [p for p, _ in rows] == list(range(1, 6001))
    assert [v for _, v in rows] == sorted([7] * 3000 + list(range(3000)), reverse=True)


def test_category_action_counts(spark):
    rows = [(3, None, None), (-1, "3,4", None), (-1, None, "4,4,x"), (0, "", None)]
    df = spark.createDataFrame(rows, "click_category_id long, order_category_ids string, pay_category_ids string")
    got = {r.category_id: (r.click_count, r.order_count, r.pay_count) for r in actions.category_action_counts(df).collect()}
    assert got == {3: (1, 1, 0), 4: (0, 1, 2), 0: (1, 0, 0)}


def test_space_tokens_match_the_rule_on_random_lines(spark):
    import random

    def rule(line):
        if line == "":
            return [""]
        trimmed = line.rstrip(" ")
        return [] if trimmed == "" else trimmed.split(" ")

    rng = random.Random(5)
    alphabet = [" ", " ", " ", "a", "B", "\t", "\r", "é", "é", "词", "=="]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", space_tokens(F.col("v")).alias("t")).collect()}
    assert all(got[i] == rule(line) for i, line in enumerate(lines))


def test_histogram_ranks_equal_window_ranks_on_random_data(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(13)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([1, 1, 1, 2, 3, 5, 8, 8, 40])) for _ in range(3000)]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "i int, g string, v long").repartition(6)
    mine = {r.i: r["rank"] for r in rank_by_histogram(df, "v", ["g"]).collect()}
    window = Window.partitionBy("g").orderBy(F.col("v").desc())
    theirs = {r.i: r.rk for r in df.select("i", F.rank().over(window).alias("rk")).collect()}
    assert mine == theirs
    top = {r.i for r in top_k_by_histogram(df, "v", 5).collect()}
    overall = Window.orderBy(F.col("v").desc())
    assert top == {r.i for r in df.select("i", F.rank().over(overall).alias("rk")).where("rk <= 5").collect()}


def test_utc_dates_of_random_instants(spark):
    import random

    rng = random.Random(17)
    base = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    instants = [base + datetime.timedelta(days=rng.randint(-40000, 40), seconds=rng.choice([0, 1, 86399, 43200]),
                                          microseconds=rng.choice([0, 1, 999999])) for _ in range(500)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, t timestamp")
        got = {r.i: r.d for r in df.select("i", actions.utc_date_text(F.col("t")).alias("d")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(got[i] == t.astimezone(datetime.timezone.utc).strftime("%Y-%m-%d") for i, t in enumerate(instants))


def test_contiguous_slices_on_random_lists(spark):
    import random

    rng = random.Random(21)
    for _ in range(6):
        length, n = rng.randint(1, 300), rng.randint(1, 9)
        values_in = [rng.randint(-5, 50) for _ in range(length)]
        df = spark.createDataFrame([(v,) for v in values_in], "v long").repartition(rng.randint(1, 7))
        got = sorted((r.v, r.slice) for r in values.contiguous_slices(df, F.col("v").asc(), n).collect())
        ordered = sorted(values_in)
        want = sorted((v, next(i for i in range(n) if i * length // n <= p < (i + 1) * length // n))
                      for p, v in enumerate(ordered))
        assert got == want, (length, n)
