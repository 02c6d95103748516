"""Find benchmark questions in documents, re-parameterised copies included.

Numbers, units and names become typed placeholders, so a question asked again with other
values keeps its template. Windows of template words are hashed and joined with the
benchmark's; where a window holds placeholders, the values must correspond one to one over
the whole copy. Windows of placeholders alone would meet every row of numbers: they are joined by
their values, or looked up beside a copy that enough words of its own have shown. A single window of a
long item, or a row of other values, is no copy. All steps are column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import keyed_texts, materialize, plain_id, rows_among

WINDOW = 8
# A copy with other values needs so many different words of the item's own, and any copy this share of its windows.
LEAST_LITERALS, LEAST_SHARE = 4, 0.25
# Benchmark windows up to this number are sent to every executor (about 40 bytes each).
BROADCAST_ROWS = 500_000
SEPARATORS = r"[^\p{L}\p{N}]+"
# Placeholders are letters that no ordinary text uses, one word each.
NUMBER, UNIT, NAME = "ǂnumber", "ǂunit", "ǂname"
UNITS = ("mm|cm|m|km|mg|g|kg|ml|l|s|min|h|kmh|mph|inch|inches|feet|miles|pounds|ounces|litres|liters|meters|metres|grams|"
         "seconds|minutes|hours|days|weeks|months|years|percent|dollars|euros|cents")


def plain_text(text: Column) -> Column:
    """Decimal and thousands marks are dropped, so that a number is one word."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\d)[.,](?=\d)", "")


def value_words(text: Column) -> Column:
    """The words as written, in lower case, at the places of their template words."""
    return F.array_remove(F.split(F.lower(plain_text(text)), SEPARATORS), "")


def template_words(text: Column) -> Column:
    """Words with numbers, units after numbers, and names within a sentence as placeholders."""
    named = F.regexp_replace(plain_text(text), r"(?<=[\p{L},;] )\p{Lu}\p{Ll}+", NAME)
    counted = F.regexp_replace(named, r"\d+", NUMBER)
    measured = F.regexp_replace(counted, rf"(?<={NUMBER} )(?:{UNITS})\b", UNIT)
    return F.array_remove(F.split(F.lower(measured), SEPARATORS), "")


def is_open(word: Column) -> Column:
    """Whether a template word is a placeholder."""
    return word.startswith("ǂ")


def value_hash(at: Column, size: Column | int) -> Column:
    """Hash of a window's ``words`` as written."""
    return F.xxhash64(F.lit("values"), F.slice("words", at + 1, size))


def window_hashes(table: DataFrame, sizes: list[int], open_sizes: list[int] = ()) -> DataFrame:
    """``table`` with ``size, at, hash`` for each window of its ``template`` that has one of the ``sizes``.

    Hashes of 1, 2, 4, ... words are built from pairs of the hashes before, other sizes from two that overlap.
    Windows of ``open_sizes`` that hold placeholders alone also come with their :func:`value_hash`.
    """
    others = table.columns
    after = lambda name, by: F.slice(name, by + 1, F.greatest(F.size(name), F.lit(1)))
    table, half = table.withColumn("__1", F.transform("template", lambda w: F.xxhash64(w))), 1
    while half * 2 <= max(sizes):
        table = table.withColumn(f"__{half * 2}", F.zip_with(f"__{half}", after(f"__{half}", half), lambda a, b: F.xxhash64(a, b)))
        half *= 2

    def windows(size: int) -> Column:
        half = 1 << (size.bit_length() - 1)
        hashes = F.col(f"__{half}") if half == size else F.zip_with(
            f"__{half}", after(f"__{half}", size - half), lambda a, b: F.xxhash64(F.lit(size), a, b))
        whole = F.slice(hashes, 1, F.greatest(F.size("template") - (size - 1), F.lit(0)))
        return F.transform(whole, lambda h, i: F.struct(F.lit(size).alias("size"), i.alias("at"), h.alias("hash")))

    def open_windows(size: int) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.greatest(F.size("template") - size, F.lit(0))),
                          lambda i: is_open(F.get("template", i)) & F.forall(F.slice("template", i + 1, size), is_open))
        return F.transform(places, lambda i: F.struct(F.lit(size).alias("size"), i.alias("at"), value_hash(i, size).alias("hash")))

    return table.select(*others, F.inline(F.concat(*map(windows, sizes), *map(open_windows, open_sizes))))


def known_windows(benchmark: DataFrame) -> DataFrame:
    """The items' windows: ``size, hash, item, item_at``, the ``total`` of the item, and the words and
    the values behind placeholders. An item shorter than ``WINDOW`` is one window. ``bare`` windows hold
    placeholders alone; their hash is that of their values."""
    items = benchmark.select(F.col("item_id").alias("item"), F.col("text").alias("item_text")).where("item IS NOT NULL").distinct()
    number_at = lambda i: F.get("template", F.col("at") + i).eqNullSafe(NUMBER)
    places = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.struct(
        i.alias("offset"), F.get("template", F.col("at") + i).alias("kind"), F.get("words", F.col("at") + i).alias("value"),
        (number_at(i - 1) & number_at(i) & number_at(i + 1)).alias("listed")))
    known = window_hashes(items.select("item", template_words(F.col("item_text")).alias("template"), value_words(F.col("item_text")).alias("words")),
                          list(range(1, WINDOW + 1))).where(F.col("size") == F.least(F.size("template"), F.lit(WINDOW)))
    bare = F.forall(F.slice("template", F.col("at") + 1, F.col("size")), is_open)
    return materialize(known.select(
        "size", F.when(bare, value_hash(F.col("at"), F.col("size"))).otherwise(F.col("hash")).alias("hash"), bare.alias("bare"),
        "item", F.col("at").alias("item_at"), (F.size("template") - F.col("size") + 1).alias("total"),
        F.filter(places, lambda s: is_open(s.kind)).alias("slots"),
        F.array_distinct(F.transform(F.filter(places, lambda s: ~is_open(s.kind)), lambda s: s.value)).alias("literals")), "benchmark-windows")


def different_words() -> Column:
    """How many different words of the item's own a group of windows holds."""
    return F.size(F.array_distinct(F.flatten(F.collect_list("literals"))))


def found_windows(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc, part, item, n_windows, share`` of the benchmark items that texts hold with consistent values."""
    n_known = known.count()
    kinds = known.select("size", "bare").distinct().collect()
    sizes, bare_sizes = sorted({row["size"] for row in kinds}) or [WINDOW], sorted(row["size"] for row in kinds if row["bare"])
    copy = ["doc", "part", "item", "shift"]  # a copy lies at one shift from its item

    texts = keyed_texts(docs)
    words = [template_words(F.col("text")).alias("template"), value_words(F.col("text")).alias("words")]
    windows = window_hashes(texts.select("doc", "part", *words), sizes, bare_sizes).select("doc", "part", "size", "at", "hash")
    hits = windows.join(F.broadcast(known) if n_known <= BROADCAST_ROWS else known, ["size", "hash"])
    hits = hits.select("doc", "part", "item", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "total", "slots", "literals")
    hits = materialize(hits.distinct(), "benchmark-hits")
    if bare_sizes:
        shown = hits.groupBy(copy).agg(different_words().alias("own")).where(F.col("own") >= LEAST_LITERALS).select(copy)
        beside = shown.join(known.where("bare"), "item").where("shift + item_at >= 0")
        hits = hits.unionByName(beside.select(hits.columns)).distinct()

    # Values of the placeholders, where the text has placeholders of the same kinds.
    wanted = hits.where(F.size("slots") > 0).groupBy("doc", "part", "item").agg(F.collect_set(F.struct("shift", "item_at", "slots")).alias("wanted"))
    there = lambda name, w, s: F.get(name, w.shift + w.item_at + s.offset)
    fitting = F.filter("wanted", lambda w: F.forall(w.slots, lambda s: there("template", w, s).eqNullSafe(s.kind)))
    values = (texts.join(wanted, ["doc", "part"]).select("doc", "part", "item", "wanted", *words)
              .select("doc", "part", "item", F.explode(F.flatten(F.transform(fitting, lambda w: F.transform(w.slots, lambda s: F.struct(
                  w.shift.alias("shift"), w.item_at.alias("item_at"), s.value.alias("asked"), there("words", w, s).alias("written"), s.listed.alias("listed"),
                  F.exists(w.slots, lambda o: o.listed & (there("words", w, o) != o.value)).alias("relisted")))))).alias("slot"))
              .select("doc", "part", "item", "slot.*"))
    # Numbers within a list may be new as well, or stand apart from the copy: then the windows without them decide.
    values = values.withColumn("lists", F.explode(F.when(F.col("relisted"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))))
    compared = lambda name: F.when(F.col("lists") | ~F.col("listed"), F.col(name)).alias(name)
    consistent = values.select(*copy, "lists", "item_at", compared("asked"), compared("written")).groupBy(*copy, "lists").agg(
        F.count_distinct("asked", "written").alias("pairs"), F.count_distinct("asked").alias("n_asked"), F.count_distinct("written").alias("n_written"),
        F.coalesce(F.min(F.col("asked") == F.col("written")), F.lit(True)).alias("same"), F.collect_set("item_at").alias("places"))
    consistent = consistent.where("pairs = n_asked AND pairs = n_written").select(*copy, "lists", "same", F.explode("places").alias("item_at"))
    closed = hits.where(F.size("slots") == 0).select("*", F.lit(True).alias("same"), F.explode(F.array(F.lit(False), F.lit(True))).alias("lists"))
    matched = closed.unionByName(hits.where(F.size("slots") > 0).join(consistent, [*copy, "item_at"]))
    # Other values are a copy only where enough of the item's own words stand around them.
    copies = matched.groupBy(*copy, "lists").agg(
        F.collect_set("item_at").alias("places"), F.min("same").alias("same"), F.first("total").alias("total"), different_words().alias("literals"))
    return (copies.where((F.col("literals") >= LEAST_LITERALS) | F.col("same")).groupBy("doc", "part", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_windows"), F.first("total").alias("total"))
            .withColumn("share", F.col("n_windows") / F.col("total")).where(F.col("share") >= LEAST_SHARE).drop("total"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns ``doc_id, item_id, n_windows`` (the item's windows found) and ``share`` (of all its
    windows, ``LEAST_SHARE`` or more). An item of fewer than ``WINDOW`` words is one window. With
    fewer than ``LEAST_LITERALS`` different words beside its numbers, units and names, only the same
    values count as a copy. Items without an id or words are never found; null texts are empty. Rows
    that repeat a document or an item give one row; hits of documents without an id stand under a
    null ``doc_id``. Other columns are ignored.
    """
    return (found_windows(docs, known_windows(benchmark)).groupBy("doc", "item")
            .agg(F.max("n_windows").alias("n_windows"), F.max("share").alias("share"))
            .select(plain_id().alias("doc_id"), F.col("item").alias("item_id"), "n_windows", "share"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark item, with all their columns."""
    return rows_among(docs, found_windows(docs, known_windows(benchmark)).select("doc", "part").distinct(), "left_anti")
