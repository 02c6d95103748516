"""Phrases whose words stand together more often than apart, by Toivonen's sampling method.

1. A sample of the texts proposes phrases, at a lowered threshold.
2. One pass over all texts counts the proposed phrases and their negative border: every phrase
   whose two shorter halves (all but the last word, all but the first) were proposed.
3. If a border phrase turns out to be frequent, phrases that hold it may be too. Further passes
   count just these, until nothing new is frequent.
4. A last pass counts the frequent phrases by their text, so no hash decides a count.

The known phrases are told apart by one bit each in a table of fixed size. A bit that two phrases
share only makes a pass count more phrases than it had to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import units
from tidepool.llm.common import materialize, text_steps
from tidepool.session import ship_package

# Bits for each known phrase, and in all: at most 16 MB are sent to every executor, whatever the input.
PHRASE_BITS, TABLE_BITS = 64, 1 << 27
SAMPLED = 4  # one text of so many
UNKNOWN_LANGUAGE = "und"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK


class Words:
    """The words of some texts: where they are, which piece they stand in, and phrase hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        self.data = LOWER[data]
        kinds = np.r_[KINDS[data], np.uint8(BREAK)]
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        inside = kinds == 0
        self.starts = np.flatnonzero(inside & (first | ~np.r_[False, inside[:-1]]))
        self.ends = np.flatnonzero(inside[:-1] & (first | ~inside)[1:]) + 1
        self.piece = np.cumsum((kinds == BREAK) | first)[self.starts]
        self.text = np.searchsorted(bounds, self.starts, "right") - 1
        self.codes = units.word_codes(self.data, self.starts, self.ends) ^ seeds[self.text]

    def phrases(self, n: int, at: np.ndarray) -> np.ndarray:
        """Those of the words ``at`` that begin a phrase of ``n`` words within their piece."""
        at = at[at + n <= len(self.starts)]
        return at[self.piece[at] == self.piece[at + n - 1]]

    def hashes(self, n: int, at: np.ndarray) -> np.ndarray:
        return units.run_codes(self.codes, at, n, units.LEFT)

    def texts(self, n: int, at: np.ndarray) -> pa.Array:
        """The phrases' words, joined by one space."""
        word = (at[:, None] + np.arange(n)).ravel()
        space = np.tile(np.arange(n) > 0, len(at))
        begin, size = self.starts[word] - space, self.ends[word] - self.starts[word] + space
        stops = np.r_[0, np.cumsum(size)]
        taken = self.data[np.repeat(begin - stops[:-1], size) + np.arange(stops[-1])]
        taken[stops[:-1][space]] = 0x20
        return pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(stops[::n].copy()), pa.py_buffer(taken)]).cast(pa.binary())


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, Words]]:
    for batch in batches:
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        for row, end, data, bounds in text_steps(batch.column("text")):
            yield batch, row, Words(data, bounds, seeds[row:end])


def holds(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bits = codes >> np.uint64(62 - len(table).bit_length())
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _sieved(longest: int, known: Broadcast, before: Broadcast | None) -> Callable:
    """Hashes of the phrases to count now: both halves are ``known``, but were not ``before``.

    The first pass has no ``before``; it also counts the single words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.frombuffer(table.value, np.uint8) for table in (known, before) if table]
        for _, _, words in _steps(batches):
            size = len(words.starts)
            found = [np.zeros(0, np.uint64) if before else words.hashes(1, np.arange(size))]
            counted = np.ones((2, size), bool)  # by either table
            for n in range(2, longest + 1):
                at = words.phrases(n - 1, np.flatnonzero(counted[0]))
                codes = words.hashes(n - 1, at)
                halves = np.zeros((2, size + 1), bool)
                for half, table, row in zip(halves, tables, counted):
                    half[at] = holds(table, codes) & row[at]
                counted = halves[:, :-1] & halves[:, 1:]
                at = words.phrases(n, np.flatnonzero(counted[0] & ~counted[1]))
                found.append(words.hashes(n, at))
            yield pa.RecordBatch.from_pydict({
                "code": np.concatenate(found).view(np.int64),
                "words": np.repeat(np.arange(1, longest + 1, dtype=np.int32), list(map(len, found)))})
    return run


def _spelled(longest: int, frequent) -> Callable:
    """Counts of the frequent phrases of each step by language and text, and the number of words as that of ''."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(frequent.value, np.uint8)
        for batch, row, words in _steps(batches):
            languages, total = np.unique(words.text, return_counts=True)
            parts = [(languages + row, pa.array([b""] * len(total), pa.binary()), total)]
            at = np.arange(len(words.starts))
            for n in range(1, longest + 1):
                at = words.phrases(n, at)
                codes = words.hashes(n, at)
                kept = holds(table, codes)
                at = at[kept]
                _, one, count = np.unique(codes[kept], return_index=True, return_counts=True)
                parts.append((words.text[at[one]] + row, words.texts(n, at[one]), count))
            rows, phrases, counts = zip(*parts)
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang").take(pa.array(np.concatenate(rows))),
                "phrase": pa.concat_arrays(phrases).cast(pa.string()), "n": np.concatenate(counts).astype(np.int64)})
    return run


def table_size(phrases: int) -> int:
    """A power of two: enough bits for so many phrases, within ``TABLE_BITS``."""
    return min(TABLE_BITS, 1 << max(15, (phrases * PHRASE_BITS).bit_length()))


def bit_table(codes: DataFrame, size: int) -> bytes:
    """``size`` bits, with one set for each ``code``."""
    bit = F.shiftrightunsigned("code", 65 - size.bit_length()) + 1
    parts = codes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(size // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table.tobytes()


def frequent_phrases(texts: DataFrame, least: int, longest: int, proposed: DataFrame | None = None) -> DataFrame:
    """``code, words`` of all phrases found ``least`` times or more, and of some more whose hashes collide."""
    share = texts.sparkSession.sparkContext.broadcast
    size = table_size(proposed.count()) if proposed else 0
    # Without proposals, an empty table lets the first pass count single words only.
    known, before, found = share(bit_table(proposed, size) if proposed else bytes(1)), None, None
    while True:
        counts = texts.mapInArrow(_sieved(longest, known, before), "code long, words int").groupBy("code", "words").count()
        new = materialize(counts.where(F.col("count") >= least).select("code", "words"), "frequent-phrases")
        found, size = found.unionAll(new) if found else new, size or table_size(4 * new.count())
        # The longest phrases open the way to no others.
        table = bit_table((found.unionAll(proposed) if proposed else found).where(F.col("words") < longest), size)
        if before:
            before.destroy()
        if table == known.value:
            known.destroy()
            return found
        known, before = share(table), known


def inner_phrases(words: Column) -> Column:
    """All phrases of two words or more within a longer one."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))


def scored(counts: DataFrame, longest: int) -> DataFrame:
    """Each phrase of two words or more at its weakest cut: ``lang, phrase, a, l, r, score``."""
    phrases = (counts.withColumn("split", F.split("phrase", " ")).where(F.size("split").between(2, longest))
               .select("lang", "phrase", F.col("n").alias("a"), "split"))
    part = lambda name: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias("l" if name == "head" else "r"))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("split") - 1)))
            .withColumn("head", F.array_join(F.slice("split", F.lit(1), F.col("cut")), " "))
            .withColumn("tail", F.array_join(F.slice("split", F.col("cut") + 1, F.size("split")), " "))
            .join(part("head"), ["lang", "head"]).join(part("tail"), ["lang", "tail"])
            .withColumn("score", F.expr("cast(cast(a as decimal(25, 0)) * 2000000 div cast(l + r as decimal(25, 0)) as long)")))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    within = (phrases.where(F.size("split") > 2).select("lang", "a", F.explode(inner_phrases(F.col("split"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (best.join(within, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))


def mine_collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language that stand together most often.

    Texts end a phrase at ``.,;:!?`` and line breaks; words lie between spaces and tabs, with A-Z in
    lower case. With ``a`` the count of a phrase (``least`` or more) and ``l`` and ``r`` those of its two
    parts, its score is two million times ``a / (l + r)``, rounded down, at the cut where that is lowest.
    A phrase that stands within one longer phrase in 80 % of its places or more is left out.

    Returns ``lang, rank, phrase, a, l, r, n`` (all words of the language) and ``score``. Rows without a
    language (or a table without ``lang``) count as ``und``; null and empty texts hold no words; equal
    rows each count. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)) if "lang" in docs.columns else F.lit(UNKNOWN_LANGUAGE)
    chosen = lambda rows: rows.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.coalesce("text", F.lit("")).alias("text"))
    sample = chosen(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0))
    proposed, texts = frequent_phrases(sample, max(2, least // (2 * SAMPLED)), longest - 1), chosen(docs)
    found = frequent_phrases(texts, least, longest, proposed)
    frequent = docs.sparkSession.sparkContext.broadcast(bit_table(found, table_size(found.count())))
    counts = materialize(texts.mapInArrow(_spelled(longest, frequent), "lang string, phrase string, n long")
                         .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored(counts.where("phrase != ''"), longest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(counts.where("phrase = ''").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
