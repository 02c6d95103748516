"""Wide-column cell tables: writes by key, newest version wins, snapshots."""

from pyspark.sql import functions as F

from tidepool.operators import cells


def test_partial_update_keeps_other_cells(spark):
    # Made-up member rows.
    v1 = spark.createDataFrame([("k", "1", "a")], "rowkey string, age string, city string")
    v2 = spark.createDataFrame([("k", "2", None)], "rowkey string, age string, city string")
    store = cells.rows_to_cells(v1, "rowkey", "address", ["age", "city"], F.lit(1))
    updates = cells.rows_to_cells(v2, "rowkey", "address", ["age", "city"], F.lit(2))
    merged = {(r.qualifier): (bytes(r.value), r.version) for r in cells.upsert_cells(store, updates).collect()}
    assert merged == {"age": (b"2", 2), "city": (b"a", 1)}


def test_snapshot_and_row_keys(spark):
    rows = [(b"m1", "address", "age", b"30", 1), (b"m1", "address", "age", b"31", 5), (b"m1", "info", "level", b"", 2),
            (b"m1", "other", "x", b"zzz", 9), (b"m2", "address", "city", b"\xe6\xb5\xb7", 3),
            # A made-up cell value that is not valid UTF-8.
            (b"m2", "info", "level", b"\xff", 3)]
    df = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, value binary, version long")
    snap = {r.row_key: (r.age, r.city, r.level) for r in cells.snapshot(
        df, {"age": ("address", "age"), "city": ("address", "city"), "level": ("info", "level")}).collect()}
    assert snap == {"m1": ("31", None, ""), "m2": (None, "海", "�")}
    assert sorted(r.row_key for r in cells.row_keys(df).collect()) == ["m1", "m2"]
    compact = cells.current_cells(df)
    assert compact.count() == 5
