"""Byte-level byte-pair encoding and decoding with a rank file, without a regular expression.

The rank file's split pattern is an automaton over classes of code points. Every code point is a
transition function on its states; functions compose associatively, so a scan over a whole batch
of texts gives the state behind each code point, and with it all slice boundaries at once. Slices
are merged pair by pair, remembered, and looked up when they come again. Each token keeps the byte
offset where it ends, which places its bytes when ids are decoded.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidepool.llm.common import keyed_texts, plain_id, text_steps
from tidepool.session import ship_package

# Slices remembered per worker, and the longest one worth remembering.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64

# Symbols: what a code point is for the automaton. A blank is "inner" if another blank or the text's
# end follows it; the last blank before other text is a "prefix" if it is a space, else "lone".
OTHER, LETTER, NUMBER, INNER, PREFIX, LONE, SHORT, LONG = range(8)
# States: the slice that a code point leaves open. Behind an apostrophe that begins a contraction,
# one or two letters are due.
IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_BLANKS, BEHIND_PREFIX, CLOSED, ONE_DUE, TWO_DUE = range(8)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state behind a code point, and whether a slice starts at it."""
    if state in (ONE_DUE, TWO_DUE):
        return (CLOSED if state == ONE_DUE else ONE_DUE), False
    if symbol in (SHORT, LONG) and state in (IN_OTHER, BEHIND_PREFIX):
        symbol = OTHER  # an apostrophe within a slice is ordinary text
    into = (IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_BLANKS, BEHIND_PREFIX, CLOSED, ONE_DUE, TWO_DUE)[symbol]
    goes_on = state == into and into <= IN_BLANKS or state == BEHIND_PREFIX and into <= IN_NUMBERS
    return into, not goes_on


@lru_cache(1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the transition functions, numbered.

    Returns the number of each symbol's function (within a text, then at its start), the table of
    compositions, the state that each function leads to from ``CLOSED``, and the slice starts by
    state and symbol.
    """
    within = [tuple(step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    at_start = [(step(CLOSED, symbol)[0],) * 8 for symbol in range(8)]
    found = list(dict.fromkeys(within + at_start))
    for f in found:  # grows until nothing new comes up
        for g in dict.fromkeys(within + at_start):
            h = tuple(g[state] for state in f)
            if h not in found:
                found.append(h)
    number = {f: i for i, f in enumerate(found)}
    composed = np.array([[number[tuple(g[state] for state in f)] for g in found] for f in found], np.int64)
    return (np.array([[number[f] for f in row] for row in (within, at_start)], np.int64), composed,
            np.array([f[CLOSED] for f in found], np.uint8), np.array([[step(a, b)[1] for b in range(8)] for a in range(8)]))


def scanned(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """The composition of all functions up to each place, by halving."""
    if len(functions) < 2:
        return functions
    both = lambda first, then: composed.ravel().take(first * len(composed) + then)
    pairs = scanned(both(functions[:-1:2], functions[1::2]), composed)
    out = np.empty_like(functions)
    out[1::2] = pairs
    out[0] = functions[0]
    out[2::2] = both(pairs[:(len(functions) - 1) // 2], functions[2::2])
    return out


@lru_cache(1)
def classes() -> np.ndarray:
    """Letter, number, blank or other, for every code point, by the Unicode tables that tiktoken has."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    table = np.zeros(0x110000, np.uint8)
    for value, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (INNER, r"\s")):
        members = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        table[np.frombuffer(bytes(members).decode().encode("utf-32-le"), np.uint32)] = value
    return table


def slice_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of the code points where a slice starts. ``first`` flags the first one of each text."""
    functions, composed, behind, starts = automaton()
    symbols = classes()[points]
    blank = symbols == INNER
    last = np.r_[first[1:], True]
    before_text = blank & ~last & ~np.r_[blank[1:], True]
    symbols[before_text] = np.where(points[before_text] == 0x20, PREFIX, LONE)
    marks = np.flatnonzero(points == ord("'"))
    padded, ends = np.r_[points, 0, 0], np.r_[last, True]
    for ending in CONTRACTIONS:
        fits = ~ends[marks]
        for k, letter in enumerate(ending, 1):
            fits &= padded[marks + k] == ord(letter)
        if len(ending) == 2:
            fits &= ~ends[np.minimum(marks + 1, len(points))]
        symbols[marks[fits]] = SHORT if len(ending) == 1 else LONG
    states = behind.take(scanned(functions.ravel().take(first * np.uint8(8) + symbols), composed))
    before = np.r_[np.uint8(CLOSED), states[:-1]]
    before[first] = CLOSED
    return np.flatnonzero(starts.ravel().take(before * np.uint8(8) + symbols))


class BytePairs:
    """Token ids of slices, merged when they first come up, and each id's bytes."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        names = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            names[rank] = token
        self.sizes = np.array(list(map(len, names)), np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(names), np.uint8)
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        # Which two tokens make up which third one.
        made = sorted((ranks[token[:i]] * len(names) + ranks[token[i:]], rank) for token, rank in ranks.items()
                      for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.joined = (np.array(x) for x in zip(*made, (1 << 62, 0)))
        self.known: dict[bytes, tuple[int, ...]] = {}

    def joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours make up, or a number beyond all tokens."""
        keys = left * len(self.sizes) + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], len(self.sizes))

    def merged(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Merge the two neighbours of lowest rank in every piece, the leftmost first, until none is left."""
        none = len(self.sizes)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        parts, owner = self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.repeat(np.arange(len(pieces)), size)
        last = np.r_[owner[1:] != owner[:-1], True]
        joined = np.where(last, none, self.joins(parts, np.r_[parts[1:], 0]))
        done = []
        while len(parts):
            heads = np.flatnonzero(np.r_[True, last[:-1]])
            size = np.diff(np.r_[heads, len(parts)])
            lowest = np.minimum.reduceat(joined, heads)
            ended = np.repeat(lowest == none, size)
            done.append((owner[ended], parts[ended]))
            at = np.flatnonzero((joined == np.repeat(lowest, size)) & ~ended)
            at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]] if len(at) else at
            parts[at], last[at] = joined[at], last[at + 1]
            stays = ~ended
            stays[at + 1] = False
            place = np.cumsum(stays)[at] - 1
            parts, owner, last, joined = (x[stays] for x in (parts, owner, last, joined))
            changed = np.r_[place, (place - 1)[(place > 0) & ~last[place - 1]]]
            following = np.r_[parts, 0][changed + 1]
            joined[changed] = np.where(last[changed], none, self.joins(parts[changed], following))
        owner, parts = (np.concatenate(x) for x in zip(*done))
        parts = parts[np.argsort(owner, kind="stable")].tolist()
        cuts = [0, *np.cumsum(np.bincount(owner, minlength=len(pieces))).tolist()]
        return [tuple(parts[a:b]) for a, b in zip(cuts, cuts[1:])]

    def ids_of(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of different slices."""
        found = list(map(self.known.get, pieces))
        absent = [i for i, ids in enumerate(found) if ids is None]
        short = [i for i in absent if len(pieces[i]) <= LONGEST_REMEMBERED]
        if short:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            for i, ids in zip(short, self.merged([pieces[i] for i in short])):
                found[i] = self.known[pieces[i]] = ids
        for i in absent:
            if found[i] is None:
                found[i] = self.merged_long(pieces[i])
        return found

    def merged_long(self, piece: bytes) -> tuple[int, ...]:
        """The merges of one piece from a queue, whose cost does not grow with the square of its length."""
        ranks, n = self.ranks, len(piece)
        # Parts as a linked list: where the part at a place ends, and where the one before it begins.
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, begin, end = heapq.heappop(queue)
            middle = ends[begin]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has been merged since
            ends[begin], ends[middle], before[end] = end, 0, begin
            for a, b in ((before[begin], end), (begin, ends[end] if end < n else 0)):
                if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                    heapq.heappush(queue, (rank, a, b))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:ends[at]]])
            at = ends[at]
        return tuple(ids)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of some texts, the byte offset in its text where each ends, and each text's bounds among them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        edges = places[slice_starts(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), first[places])]
        slices = pa.Array.from_buffers(pa.large_binary(), len(edges), [
            None, pa.py_buffer(np.r_[edges, len(data)]), pa.py_buffer(data)]).dictionary_encode()
        # Each different slice is looked up once; its ids are then copied to wherever it stands.
        different = slices.dictionary
        cuts = np.frombuffer(different.buffers()[1], np.int64)[:len(different) + 1].tolist()
        letters = different.buffers()[2].to_pybytes()
        found = self.ids_of([letters[a:b] for a, b in zip(cuts, cuts[1:])])
        flat = np.fromiter(chain.from_iterable(found), np.int32)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        which = slices.indices.to_numpy()
        sizes = counts[which]
        stops = np.cumsum(sizes)
        ids = flat[np.repeat((np.cumsum(counts) - counts)[which] - stops + sizes, sizes) + np.arange(stops[-1])]
        token_bounds = np.r_[0, stops][np.searchsorted(edges, bounds)]
        ends = np.cumsum(self.sizes[ids]) - np.repeat(bounds[:-1], np.diff(token_bounds))
        return ids, ends.astype(np.int32), token_bounds

    def decode(self, ids: np.ndarray, ends: np.ndarray, token_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of some texts and each text's bounds among them."""
        n = np.diff(token_bounds)
        last = np.where(n > 0, np.r_[ends, 0][token_bounds[1:] - 1], 0)
        bounds = np.r_[0, np.cumsum(last, dtype=np.int64)]
        sizes = self.sizes[ids]
        into = ends - sizes + np.repeat(bounds[:-1], n)
        inner = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = np.zeros(int(bounds[-1]), np.uint8)
        out[np.repeat(into, sizes) + inner] = self.letters[np.repeat(self.begins[ids], sizes) + inner]
        return out, bounds


@lru_cache(4)
def _pairs(file_name: str) -> BytePairs:
    """One encoder per worker process."""
    return BytePairs(SparkFiles.get(file_name))


def _valid(texts: pa.Array) -> pa.Array:
    """The texts with U+FFFD in place of bytes that are not UTF-8."""
    try:
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in texts.cast(pa.binary()).to_pylist()], pa.string())


def _encoded(file_name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(file_name)
        for batch in batches:
            for row, end, data, bounds in text_steps(_valid(batch.column("text"))):
                ids, ends, token_bounds = pairs.encode(data, bounds)
                offsets = pa.array(token_bounds.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(row, end - row), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, ends))],
                    ["doc", "ids", "ends"])
    return run


def _decoded(file_name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(file_name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids, ends = rows.column("ids"), rows.column("ends")
                sizes = np.where(ids.is_valid().to_numpy(zero_copy_only=False), np.diff(ids.offsets.to_numpy()), 0)
                data, bounds = pairs.decode(ids.flatten().to_numpy(), ends.flatten().to_numpy(), np.r_[0, np.cumsum(sizes)])
                absent = None if not ids.null_count else ids.is_valid().buffers()[1] if not ids.is_valid().offset else None
                texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [absent, pa.py_buffer(bounds), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.binary())], [*rows.schema.names, "decoded"])
    return run


def _shipped(df: DataFrame, rank_file: str) -> str:
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def encode_byte_pairs(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, ends`` (where each token ends in the text's UTF-8 bytes) and ``n_tokens``, one
    row per input row.

    The ids are those that tiktoken gives with the same ranks and its pattern for them. Null and
    empty texts have no ids; bytes that are not UTF-8 count as U+FFFD. Other columns are ignored.
    """
    name = _shipped(docs, rank_file)
    return (keyed_texts(docs).select("doc", "text").mapInArrow(_encoded(name), "doc long, ids array<int>, ends array<int>")
            .select(plain_id().alias("doc_id"), "ids", "ends", F.size("ids").cast("long").alias("n_tokens")))


def decode_byte_pairs(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows with the bytes behind their ``ids`` and ``ends`` as last column ``decoded``; null ids
    give null."""
    name = _shipped(encoded, rank_file)
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoded(name), StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
