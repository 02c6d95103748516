"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The filter holds, for each n-gram, one entry for every level up to the logarithm of its count.
A lookup probes the levels until one is missing and so recovers the count to within a factor of
two; no n-gram is stored as text. The filter is as large as its entries need, so every counted
n-gram is in it. A small filter is broadcast. A larger one stays a table of blocks: groups of texts
ask the blocks for their n-grams and are scored beside the answers.
Beside this model, exact word counts over the whole training corpus give each document's
unigram score. The most frequent words, a fixed number, are sent to every executor; all others
stay distributed and are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm import units
from tidepool.llm.common import freeing_shuffles, keyed_texts, materialize, plain_id, text_steps
from tidepool.session import ship_package

END = np.uint64(0x454E44)
PROBES = 3
# Filter bits per stored entry; with three probes about 3 % of absent entries seem present.
ENTRY_BITS = 9
# 64-bit words in a block of the filter.
BLOCK_WORDS = 1 << 14
BLOCK_ENTRIES = BLOCK_WORDS * 64 // ENTRY_BITS
MOST_LEVELS = 40
# Where the filter is not broadcast: n-grams whose counts every task knows, 16 bytes each; text bytes that
# are scored beside their counts; filter blocks of a lookup task; text bytes that may ask one block.
COMMON_GRAMS, GROUP_BYTES, TASK_BLOCKS, BLOCK_TEXT = 1 << 21, 1 << 25, 32, 1 << 23
# The groups are scored in so many turns, so that only this part of their n-grams is on disk at once.
TURNS = 4
# Stands before all groups of texts, so that a block comes before the n-grams that ask it.
FILTER_ROW = -1
# Frequent words whose counts are sent to every executor, 16 bytes each.
FREQUENT_WORDS = 1 << 20
WORDS = "code long, doc long, part binary, times int"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Weight of the two-word model where its first word is known.
PAIR_WEIGHT = 0.15


def token_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of some texts, an end token behind each text."""
    starts, ends, word_bounds = units.word_spans(data, bounds)
    codes = units.word_codes(LOWER[data], starts, ends)
    texts = len(bounds) - 1
    tokens = np.full(len(codes) + texts, END, np.uint64)
    place = np.arange(len(codes)) + np.repeat(np.arange(texts), np.diff(word_bounds))
    tokens[place] = codes
    return tokens, word_bounds + np.arange(texts + 1)


def tokens_before(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each one; a text's first token follows an end token."""
    before = np.r_[END, tokens[:-1]]
    before[bounds[:-1]] = END
    return before


def pair_codes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before."""
    return units.mixed(tokens_before(tokens, bounds) * units.LEFT + tokens * units.RIGHT)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and word-pair counts of each batch."""
    for batch in batches:
        parts = [token_codes(data, bounds) for _, _, data, bounds in text_steps(batch.column("text"))]
        if not parts:
            continue
        for pair, codes in ((False, [t for t, _ in parts]), (True, [pair_codes(*x) for x in parts])):
            code, n = np.unique(np.concatenate(codes), return_counts=True)
            for at in range(0, len(code), 1 << 16):
                yield pa.RecordBatch.from_pydict({"pair": np.full(len(code[at:at + (1 << 16)]), pair),
                                                  "code": code[at:at + (1 << 16)].view(np.int64), "n": n[at:at + (1 << 16)]})


def _bit_places(codes: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """The bits of each code at a level within the code's block, one column per probe."""
    one = units.mixed(codes + np.asarray(level, np.uint64) * units.LEFT)
    two = (one >> np.uint64(32)) | np.uint64(1)
    return np.stack([(one + np.uint64(i) * two * units.RIGHT) >> np.uint64(8) & np.uint64(BLOCK_WORDS * 64 - 1) for i in range(PROBES)], 1)


class CountFilter:
    """Approximate counts of hashed n-grams."""

    def __init__(self, words: np.ndarray):
        self.words, self.blocks = words, len(words) // BLOCK_WORDS

    def has(self, codes: np.ndarray, level: int) -> np.ndarray:
        found = np.ones(len(codes), bool)
        begin = (codes.view(np.int64) % self.blocks * (BLOCK_WORDS * 64)).astype(np.uint64)
        for place in _bit_places(codes, level).T:
            place = begin + place
            found &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """The middle of each n-gram's count level; 0 for n-grams that are not stored."""
        found = np.zeros(len(codes))
        open_ = np.arange(len(codes))
        for level in range(MOST_LEVELS):
            open_ = open_[self.has(codes[open_], level)]
            if not len(open_):
                break
            found[open_] = 1.0 if level == 0 else 1.5 * 2.0**level - 0.5
        return found


def filter_blocks(counts: DataFrame) -> tuple[DataFrame, int]:
    """A filter of all n-gram counts as a table ``block, words``, and its number of blocks.

    All entries of an n-gram lie in one block, so executors fill whole blocks. Blocks without
    entries have no row.
    """
    # An n-gram of level k takes k + 1 entries.
    entries = counts.agg(F.coalesce(F.sum(F.floor(F.log2("n")) + 1), F.lit(0)).alias("entries")).first()["entries"]
    blocks = entries // BLOCK_ENTRIES + 1

    def filled(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(BLOCK_WORDS * 64, bool)
        for batch in batches:
            codes, top = batch.column("code").to_numpy().view(np.uint64), np.log2(batch.column("n").to_numpy()).astype(np.int64)
            for level in range(int(top.max(initial=-1)) + 1):
                flags[_bit_places(codes[top >= level], level)] = True
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int64()),
                                          "words": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    stored = counts.select(F.pmod("code", F.lit(blocks)).cast("long").alias("block"), "code", "n")
    return stored.groupBy("block").applyInArrow(filled, "block long, words binary"), blocks


def gathered(table: DataFrame, blocks: int) -> np.ndarray:
    """The words of a whole filter."""
    words = np.zeros(blocks * BLOCK_WORDS, np.uint64)
    with freeing_shuffles(table.sparkSession):
        for row in table.collect():
            words[row["block"] * BLOCK_WORDS:(row["block"] + 1) * BLOCK_WORDS] = np.frombuffer(row["words"], np.uint64)
    return words


def log_chance(single: np.ndarray, before: np.ndarray, pairs: np.ndarray, whole: int) -> np.ndarray:
    """log10 probability of tokens from the counts of the token, of the one before and of both together."""
    chance = (single + 1) / whole
    follows = np.minimum(1.0, pairs / np.maximum(before, 1.0))
    return np.log10(np.where(before > 0, PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * chance, chance))


def step_scores(model: CountFilter | KnownCounts, data: np.ndarray, bounds: np.ndarray, whole: int) -> np.ndarray:
    """Scores of some texts under a model's counts."""
    tokens, edges = token_codes(data, bounds)
    distinct, which = np.unique(tokens, return_inverse=True)
    single = model.counts(distinct)[which]
    before = np.r_[single[-1:], single[:-1]]
    before[edges[:-1]] = single[edges[1:] - 1]
    return np.add.reduceat(log_chance(single, before, model.counts(pair_codes(tokens, edges)), whole), edges[:-1])


def _scored_rows(batch: pa.RecordBatch, model: CountFilter | KnownCounts, whole: int) -> pa.RecordBatch:
    scores = [step_scores(model, data, bounds, whole) for _, _, data, bounds in text_steps(batch.column("text"))]
    return pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "part": batch.column("part"),
                                       "score": np.concatenate(scores) if scores else np.zeros(0)})


def _scored(shared, whole: int) -> Callable:
    """Scores under a broadcast model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CountFilter(shared.value)
        for batch in batches:
            yield _scored_rows(batch, model, whole)
    return run


class KnownCounts:
    """Counts looked up before, for all n-grams that were not seen exactly once."""

    def __init__(self, codes: np.ndarray, seen: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.seen = np.r_[codes[order], np.uint64(0)], np.r_[seen[order], 1.0]

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the codes stand, and which of them are here."""
        at = np.searchsorted(self.codes[:-1], codes)
        return at, (self.codes[at] == codes) & (at < len(self.codes) - 1)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(codes, return_inverse=True)
        at, here = self.places(distinct)
        return np.where(here, self.seen[at], 1.0)[which]


def _rare_grams(common) -> Callable:
    """The distinct words and word pairs of each text that are not ``common``, with the text's group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownCounts(*common.value)
        for batch in batches:
            groups = batch.column("group").to_numpy()
            for row, end, data, bounds in text_steps(batch.column("text")):
                tokens, edges = token_codes(data, bounds)
                owner = np.repeat(groups[row:end], np.diff(edges))
                for codes in (tokens, pair_codes(tokens, edges)):
                    distinct, which = np.unique(codes, return_inverse=True)
                    rare = ~known.places(distinct)[1][which]
                    # One number for group and code, so that a plain sort finds what a group asks for twice.
                    asked = np.unique(owner[rare].astype(np.int64) * len(distinct) + which[rare])
                    yield pa.RecordBatch.from_pydict({"code": distinct[asked % len(distinct)].view(np.int64),
                                                      "group": (asked // len(distinct)).astype(np.int32)})
    return run


def _looked_up(blocks: int) -> Callable:
    """Counts of n-grams that follow their block of the filter; those seen once are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, model = -1, None
        for batch in batches:
            codes, groups, words = batch.column("code").to_numpy(), batch.column("group").to_numpy(), batch.column("words")
            heads = np.flatnonzero(groups == FILTER_ROW)
            for start, end in zip(np.r_[0, heads], np.r_[heads, len(codes)]):
                if start < end and groups[start] == FILTER_ROW:
                    block, model = codes[start], CountFilter(np.frombuffer(words[start].as_py(), np.uint64))
                    start += 1
                asked, seen = codes[start:end], np.zeros(end - start)
                # A block without entries has no row, and nothing in it was seen.
                own = asked % blocks == block
                if own.any():
                    seen[own] = model.counts(asked[own].view(np.uint64))
                told = seen != 1
                yield pa.RecordBatch.from_pydict({"group": groups[start:end][told], "code": asked[told], "seen": seen[told]})
    return run


def looked_up(grams: DataFrame, table: DataFrame, blocks: int, copies: int = 1) -> DataFrame:
    """``group, code, seen`` of the n-grams (``code, group``) whose count in the filter is not one.

    Each block of the filter goes to the task that holds the n-grams of this block; with several
    ``copies`` of the filter, the groups are dealt to them.
    """
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    stored = table.select(F.col("block").alias("code"), F.lit(FILTER_ROW).alias("group"), "words", copy.alias("copy"))
    rows = grams.select("code", "group", F.lit(None).cast("binary").alias("words"), F.pmod("group", F.lit(copies)).alias("copy")).unionByName(stored)
    block = F.pmod("code", F.lit(blocks))
    return (rows.repartition(blocks * copies // TASK_BLOCKS + 1, block, "copy").sortWithinPartitions(block, "copy", "group")
            .mapInArrow(_looked_up(blocks), "group int, code long, seen double"))


def common_grams(counts: DataFrame, table: DataFrame, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, whole count levels of them up to ``COMMON_GRAMS``, and their counts in the filter."""
    level = F.floor(F.log2("n"))
    least, total = MOST_LEVELS, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON_GRAMS or row["level"] == 0:
            break
        least = row["level"]
    found = looked_up(counts.where(level >= least).select("code", F.lit(0).alias("group")), table, blocks).toArrow()
    return found["code"].to_numpy().view(np.uint64), found["seen"].to_numpy()


def _scored_groups(common, whole: int) -> Callable:
    """Scores of texts that follow the counts which their group asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, answers, model = None, [], None
        for batch in batches:
            groups, texts = batch.column("group").to_numpy(), batch.column("text").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (texts[1:] != texts[:-1])) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(groups)]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if groups[start] != group:
                    group, answers, model = groups[start], [common.value], None
                if not texts[start]:
                    answers.append((rows.column("code").to_numpy().view(np.uint64), rows.column("seen").to_numpy()))
                    continue
                model = model or KnownCounts(*map(np.concatenate, zip(*answers)))
                yield _scored_rows(rows, model, whole)
    return run


def scores_by_lookup(texts: DataFrame, counts: DataFrame, table: DataFrame, blocks: int, whole: int) -> DataFrame:
    """``doc, part, score`` of every text under a filter of any size, which no task holds as a whole.

    Texts are dealt to groups. A group asks the filter's blocks for its n-grams, but for the most
    frequent ones, which every task knows. Most of the others were seen once, so only other counts
    are sent back; then the group's texts are scored beside them.
    """
    table = materialize(table, "filter-blocks")
    common = texts.sparkSession.sparkContext.broadcast(common_grams(counts, table, blocks))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()["size"]
    groups = size // (TURNS * GROUP_BYTES) + 1
    # Many more texts than the model was learned from ask several copies of the filter.
    copies = groups * GROUP_BYTES // (blocks * BLOCK_TEXT) + 1
    place = F.pmod(F.xxhash64("doc", "part"), F.lit(groups * TURNS))
    scores = []
    for turn in range(TURNS):
        grouped = texts.where(place % TURNS == turn).withColumn("group", F.floor(place / TURNS).cast("int"))
        asked = grouped.select("text", "group").mapInArrow(_rare_grams(common), "code long, group int")
        answers = materialize(looked_up(asked, table, blocks, copies), "looked-up-counts")
        rows = (grouped.unionByName(answers, allowMissingColumns=True).repartition(groups, "group")
                .sortWithinPartitions("group", F.col("text").isNotNull()))
        scores.append(materialize(rows.mapInArrow(_scored_groups(common, whole), "doc long, part binary, score double"), "text-scores"))
    return reduce(DataFrame.union, scores)


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct tokens and how often it has them."""
    for batch in batches:
        doc, part = batch.column("doc").to_numpy(), batch.column("part")
        for row, _, data, bounds in text_steps(batch.column("text")):
            codes, edges = token_codes(data, bounds)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
            order = np.lexsort((codes, owner))
            codes, owner = codes[order], owner[order]
            head = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])
            yield pa.RecordBatch.from_pydict({
                "code": codes[head].view(np.int64), "doc": doc[owner[head] + row], "part": part.take(pa.array(owner[head] + row)),
                "times": np.diff(np.r_[head, len(codes)]).astype(np.int32)})


def _rare_tokens(frequent) -> Callable:
    """The distinct tokens of each text that are not ``frequent``, and its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = frequent.value[0]
        for batch in _document_words(batches):
            code = batch.column("code").to_numpy()
            yield batch.filter(pa.array((codes[np.searchsorted(codes[:-1], code)] != code) | (code == int(END))))
    return run


def _frequent_sums(frequent, whole: int) -> Callable:
    """Tokens of each text, those that are frequent, and their part of the unigram score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, chances = frequent.value
        for batch in batches:
            sums = [np.zeros((3, 0))]
            for _, _, data, bounds in text_steps(batch.column("text")):
                tokens, edges = token_codes(data, bounds)
                tokens = tokens.view(np.int64)
                at = np.searchsorted(codes[:-1], tokens)
                found = codes[at] == tokens
                sums.append(np.stack([np.add.reduceat(x, edges[:-1]) for x in (np.ones(len(tokens)), found, np.where(found, chances[at], 0.0))]))
            total, known, base = np.concatenate(sums, 1)
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "part": batch.column("part"), "n_tokens": total.astype(np.int64),
                                              "frequent": known.astype(np.int64), "frequent_score": base})
    return run


def exact_scores(texts: DataFrame, words: DataFrame, whole: int) -> DataFrame:
    """``doc, part, n_tokens, n_known, base_score`` of every text from exact word counts (``code, n``).

    Most tokens are frequent words, which each task adds up itself; only the others are shuffled.
    """
    top = words.orderBy(F.desc("n"), "code").limit(FREQUENT_WORDS).toArrow().sort_by("code")
    codes, counts = top["code"].to_numpy(), top["n"].to_numpy()
    frequent = texts.sparkSession.sparkContext.broadcast((np.r_[codes, codes[-1:] if len(codes) else 0], np.log10((np.r_[counts, 0] + 1) / whole)))
    known = F.coalesce("n", F.lit(0))
    # Each row has one end token, so their number tells how often an equal row was added up.
    end = F.col("code") == int(END)
    rows = F.sum(F.when(end, F.col("times")).otherwise(0))
    rare = (texts.mapInArrow(_rare_tokens(frequent), WORDS).join(words.hint("shuffle_hash"), "code", "left").groupBy("doc", "part")
            .agg((F.sum(F.when(~end & (known > 0), F.col("times")).otherwise(0)) / rows).cast("long").alias("rare"),
                 (F.sum(F.when(~end, F.col("times") * F.log10((known + 1) / F.lit(float(whole)))).otherwise(0.0)) / rows).alias("rare_score")))
    sums = texts.mapInArrow(_frequent_sums(frequent, whole), "doc long, part binary, n_tokens long, frequent long, frequent_score double")
    return (sums.distinct().join(rare, ["doc", "part"])
            .select("doc", "part", "n_tokens", (F.col("frequent") + F.col("rare")).alias("n_known"), (F.col("frequent_score") + F.col("rare_score")).alias("base_score")))


def score_texts(docs: DataFrame, learn_from: Column, megabytes: int = 128) -> DataFrame:
    """Score whole texts under a model learned from the documents that ``learn_from`` admits.

    Tokens are the lower-cased words of a text and one end. Returns ``doc_id, n_tokens, n_known``
    (tokens that the training texts have), ``train_tokens, base_score`` (exact add-one unigram
    log10 probability) and ``score`` (log10 probability under the filter's model), one row per
    distinct id and text, repeated as often as the row is. Null and empty texts are one end
    token. A null ``learn_from`` leaves a document out of training. Other columns are ignored.
    A filter of up to ``megabytes`` is broadcast, a larger one asked block by block; the scores are the same.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = keyed_texts(docs)
    training = keyed_texts(docs.where(learn_from)).select("text")
    counts = materialize(training.mapInArrow(_counts, "pair boolean, code long, n long").groupBy("pair", "code").agg(F.sum("n").alias("n")), "ngram-counts")
    words = counts.where("NOT pair").select("code", "n")
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    whole = sizes["tokens"] + sizes["words"] + 1
    table, blocks = filter_blocks(counts)
    if blocks * BLOCK_WORDS * 8 <= megabytes << 20:
        shared = spark.sparkContext.broadcast(gathered(table, blocks))
        scores = texts.mapInArrow(_scored(shared, whole), "doc long, part binary, score double")
    else:
        scores = scores_by_lookup(texts, counts, table, blocks, whole)

    exact = exact_scores(texts, words, whole)
    return (scores.join(exact, ["doc", "part"])
            .select(plain_id().alias("doc_id"), "n_tokens", "n_known", F.lit(sizes["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"))
