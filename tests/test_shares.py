"""Share texts against Python's exact decimal value and shortest round-trip spelling."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tidepool.functions.shares import percent_sql, register_remark_functions, shortest_double_sql, two_decimal_sql


def java_double_text(d):
    """Shortest round-trip text in Java's layout: plain from 0.001 up, d.dE-n below."""
    r = repr(d)
    if d == 0 or 1e-3 <= abs(d) < 1e7:
        s = format(Decimal(r), "f")
        return s if "." in s else s + ".0"
    _, digits, exp = Decimal(r).normalize().as_tuple()
    ds = "".join(map(str, digits))
    return ds[0] + "." + (ds[1:] or "0") + "E" + str(exp + len(ds) - 1)


def test_share_texts_match_exact_arithmetic(spark):
    rng = random.Random(11)
    pairs = [(c, t) for t in range(1, 161) for c in range(0, t + 1)]
    pairs += [(c, 4000) for c in range(1, 4001, 7)] + [(c, 20000) for c in range(1, 20001, 37)]
    pairs += [(rng.randint(1, 40), rng.randint(10 ** 5, 10 ** 9)) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "c long, t long").select(
        "c", "t", F.expr(two_decimal_sql(percent_sql("c", "t"))).alias("two"),
        F.expr(shortest_double_sql(percent_sql("c", "t"))).alias("raw"))
    for c, t, two, raw in df.collect():
        d = c / t * 100
        assert two == str(Decimal(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), (c, t, two)
        assert raw == java_double_text(d), (c, t, raw)


def test_registered_remark_functions(spark):
    register_remark_functions(spark)
    row = spark.sql("""
        SELECT city_remark(array(named_struct('label', 'b', 'n', 1L), named_struct('label', 'a', 'n', 1L),
                                 named_struct('label', '华', 'n', 2L), named_struct('label', 'Z', 'n', 1L)), 5L) AS fixed,
               city_remark_raw(array(named_struct('label', 'x', 'n', 1L)), 200000L) AS raw
    """).first()
    assert row.fixed == "华 40.00%,Z 20.00%，其他 40.00%"
    assert row.raw == "x5.0E-4%"


def test_remark_label_and_named_count_are_arguments(spark):
    from tidepool.functions.shares import share_remark

    df = spark.sql("SELECT array(named_struct('label', 'a', 'n', 2L), named_struct('label', 'b', 'n', 1L), "
                   "named_struct('label', 'c', 'n', 1L)) AS cities, 4L AS total")
    row = df.select(share_remark("cities", "total", "fixed", named=1, other_label="rest").alias("r")).first()
    assert row.r == "a 50.00%，rest 50.00%"


def test_remarks_match_the_rule_on_random_groups(spark):
    from tidepool.functions.shares import share_remark

    def pct_fixed(n, t):
        return str(Decimal(n / t * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    def rule(cities, style):
        total = sum(n for _, n in cities)
        ordered = sorted(cities, key=lambda c: (-c[1], c[0]))
        if style == "fixed":
            text = ",".join(f"{label} {pct_fixed(n, total)}%" for label, n in ordered[:2])
            rest = "，其他 {}%".format(pct_fixed(total - sum(n for _, n in ordered[:2]), total))
        else:
            text = ", ".join(f"{label}{java_double_text(n / total * 100)}%" for label, n in ordered[:2])
            rest = ", 其他 {}%".format(java_double_text((total - sum(n for _, n in ordered[:2])) / total * 100))
        return text + rest if len(ordered) > 2 else text

    rng = random.Random(3)
    labels = ["A", "B", "a", "null", "北京", "北", "Zed", "é"]
    groups = []
    for _ in range(1500):
        chosen = rng.sample(labels, rng.randint(1, 6))
        groups.append([(label, rng.choice([1, 1, 2, 3, 7, 40, 999])) for label in chosen])
    df = spark.createDataFrame([(i, [{"label": l, "n": n} for l, n in g]) for i, g in enumerate(groups)],
                               "i int, cities array<struct<label:string,n:bigint>>")
    df = df.selectExpr("i", "cities", "aggregate(cities, 0L, (a, c) -> a + c.n) AS total")
    rows = df.select("i", share_remark("cities", "total", "fixed").alias("f"),
                     share_remark("cities", "total", "raw").alias("r")).collect()
    for row in rows:
        assert row.f == rule(groups[row.i], "fixed"), groups[row.i]
        assert row.r == rule(groups[row.i], "raw"), groups[row.i]
