"""Text quality by distance from a language's usual character and word distributions.

Each document gets a histogram of character classes and one of the most common words, with all
other words as one more class. The reference of a language is the mean of its documents' shares, so a long text counts
no more than a short one; texts that fail the simple rules are left out. A document whose
Jensen-Shannon distance from the reference is large is not ordinary prose: a table, a code
dump, a keyword list. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import materialize

GAPS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
CLASSES = {"lower": "[a-z]", "upper": "[A-Z]", "digits": "[0-9]", "marks": r"[.,;:!?'\"()-]", "symbols": SYMBOLS, "gaps": GAPS}
# The most common words of English, German, French and Spanish.
COMMON = ("the of and to in a is that for it der die und den von zu das mit des la le et les en un du que el y los se del por").split()
# Distances and sizes decided on labelled documents: ordinary prose stays well below them.
FARTHEST_CHARS, FARTHEST_WORDS = 0.3, 0.15
# Short texts scatter around the reference; the squared word distance may grow by this share per word.
WORD_SCATTER = 2.75
LEAST_CHARS, LEAST_WORDS = 200, 50
# Repeated groups up to this number are looked up one by one; more are found by sorting.
FEW = 48


def next_to(column: str | Column, by: int = 1) -> Column:
    """The array without its first ``by`` elements."""
    return F.slice(column, by + 1, F.greatest(F.size(column), F.lit(1)))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def covered(places: Column) -> Column:
    """Words covered by the three-word windows at the given ascending places."""
    return total(F.zip_with(places, next_to(places), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))))


def repeated_words(table: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in three-word windows that occur twice or more in ``words``."""
    pairs = F.zip_with("hashes", next_to("hashes"), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, next_to("hashes", 2), lambda a, b: F.xxhash64(a, b))
    table = (table.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
             .withColumn("windows", F.slice(triples, 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
             .withColumn("ordered", F.sort_array("windows")))
    twice = F.array_distinct(F.array_compact(F.zip_with("ordered", next_to("ordered"), lambda a, b: F.when(a == b, a))))
    table = table.withColumn("twice", twice)
    # Few repeats: look each window up. Many: sort the windows with their places and compare neighbours.
    looked_up = F.array_compact(F.transform("windows", lambda w, i: F.when(F.array_contains("twice", w), i)))
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    same = F.zip_with("placed", next_to("placed"), lambda a, b: F.coalesce(a.w == b.w, F.lit(False)))
    either = F.zip_with(same, F.concat(F.array(F.lit(False)), same), lambda a, b: F.coalesce(a, F.lit(False)) | b)
    by_order = F.sort_array(F.array_compact(F.zip_with("placed", either, lambda p, e: F.when(e, p.i))))
    many = F.size("twice") > FEW
    table = table.withColumn("placed", F.when(many, placed))
    places = F.when(F.size("twice") == 0, F.array().cast("array<int>")).when(many, by_order).otherwise(looked_up)
    return (table.withColumn("places", places).withColumn("n_repeat_words", covered(F.col("places")).cast("long"))
            .drop("hashes", "windows", "ordered", "twice", "placed", "places"))


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms."""
    size = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    shares = F.zip_with(counts, reference, lambda a, b: F.struct((a / size(counts)).alias("p"), (b / size(reference)).alias("q")))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.transform(shares, lambda s: (part(s.p, (s.p + s.q) / 2) + part(s.q, (s.p + s.q) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), size(terms)))


def quality_features(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text, one row per input row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    table = docs.select("doc_id", lang.alias("lang"), text.alias("text"))
    table = table.withColumn("words", F.array_remove(F.split("text", f"{GAPS}+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{GAPS[1:]}"))
    removed = {name: F.length("text") - F.length(F.regexp_replace("text", f"{pattern}+", "")) for name, pattern in CLASSES.items()}
    table = (table.withColumns({f"n_{name}": count for name, count in removed.items()})
             .withColumn("lines", lines).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
             .withColumn("common", F.filter("words", lambda w: w.isin(COMMON))))
    table = repeated_words(table)
    chars = [F.col(f"n_{name}") for name in CLASSES]
    rest = F.length("text") - sum(chars[1:], chars[0])
    counts = [(F.size("common") - F.size(F.array_remove("common", word))) for word in COMMON] + [F.size("words") - F.size("common")]
    return table.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), (F.length("text") - F.col("n_gaps")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.array(*chars, rest).cast("array<double>").alias("chars"), F.array(*counts).cast("array<double>").alias("common"))


def score_quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    char_distance, word_distance, kept``, one row per input row. Texts under 50 words, or with
    more than half their words in repeated three-word windows, fail. The distances decide only
    over texts of ``LEAST_CHARS`` characters and ``LEAST_WORDS`` words. Null and empty
    texts have no words and fail; a null or missing language is one of its own. Other columns are ignored.
    """
    features = materialize(quality_features(docs), "quality-features")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    features = features.withColumn("base_failed", failed)
    size = lambda name: F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
    shares = lambda name: F.transform(name, lambda n: n / size(name)).alias(name)
    sums = lambda name, size: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size))).alias(f"{name}_reference")
    references = (features.where("NOT base_failed").select("lang", shares("chars"), shares("common"))
                  .groupBy("lang").agg(sums("chars", len(CLASSES) + 1), sums("common", len(COMMON) + 1)))
    distance = lambda name, least: F.when(size(name) >= least, divergence(F.col(name), F.col(f"{name}_reference")))
    near = lambda name, farthest: F.coalesce(F.col(name) <= farthest, F.lit(True))
    return (features.join(references, "lang", "left")
            .withColumn("char_distance", distance("chars", LEAST_CHARS)).withColumn("word_distance", distance("common", LEAST_WORDS))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance", "word_distance",
                    (~F.col("base_failed") & near("char_distance", FARTHEST_CHARS) & near("word_distance", F.sqrt(FARTHEST_WORDS**2 + WORD_SCATTER / F.col("n_words")))).alias("kept")))
