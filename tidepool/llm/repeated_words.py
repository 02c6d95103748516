"""Remove passages of words that an earlier document already holds, found with FM-indexes.

Each shard of candidate passages becomes a compressed FM-index (Burrows-Wheeler transform in
a wavelet tree). The passages are streamed through it: a backward search per window gives the
range of equal windows in suffix order, and the smallest document in that range decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import units
from tidepool.llm.common import keyed_texts, plain_id, text_steps
from tidepool.llm.fm_index import FMIndex, least_in_ranges
from tidepool.llm.repeats import covered_ranges, kept_units

ANCHOR_WORDS = 6
RESULT = "doc long, n_words long, n_removed long, kept_text string, removed array<struct<start:int,end:int>>"


def windows_in_earlier_documents(codes: np.ndarray, bounds: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Flags each window of the segments that a segment of a smaller document also holds."""
    sizes = np.diff(bounds)
    # A separator after every segment keeps matches inside segments.
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    text = np.zeros(len(owner), np.uint64)
    text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes | np.uint64(1)
    index = FMIndex(text)
    n = sizes - window + 1
    first = bounds[:-1] + np.arange(len(sizes)) + window
    ends = np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
    low, high = index.search(ends, window)
    documents = doc[owner]
    return least_in_ranges(documents[index.suffixes], low, high) < np.repeat(doc, n)


def _kept_words(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_steps(batch.column("text")):
                starts, ends, word_bounds = units.word_spans(data, bounds)
                kept = kept_units(batch.column("ranges"), word_bounds, window, row, end)
                counts = np.diff(word_bounds)
                kept_before = np.r_[0, np.cumsum(kept)][word_bounds]
                # Copy the kept words, each followed by one space; a text drops its last space.
                a, b = starts[kept], ends[kept]
                stops = np.r_[0, np.cumsum(b - a + 1)]
                taken = np.full(stops[-1], 0x20, np.uint8)
                fill = np.ones(stops[-1], bool)
                fill[stops[1:] - 1] = False
                taken[fill] = data[np.repeat(a - (stops[:-1] - np.arange(len(a))), b - a) + np.arange(int((b - a).sum()))]
                edges = stops[kept_before]
                texts = [taken[x:max(x, y - 1)].tobytes().decode("utf-8", "replace") for x, y in zip(edges[:-1], edges[1:])]
                inner = word_bounds[1:-1][(counts[:-1] > 0) & (counts[1:] > 0)] if len(counts) > 1 else word_bounds[:0]
                gone = ~kept
                begins = gone & ~np.r_[False, gone[:-1]]
                finish = gone & ~np.r_[gone[1:], False]
                both = inner[gone[inner - 1] & gone[inner]] if len(inner) else inner
                begins[both], finish[both - 1] = True, True
                begins, finish = np.flatnonzero(begins), np.flatnonzero(finish)
                of = np.searchsorted(word_bounds, begins, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array((begins - word_bounds[of]).astype(np.int32)), pa.array((finish + 1 - word_bounds[of]).astype(np.int32))],
                    ["start", "end"])
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("doc").slice(row, end - row), "n_words": counts.astype(np.int64),
                    "n_removed": (counts - np.diff(kept_before)).astype(np.int64), "kept_text": pa.array(texts, pa.string()),
                    "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, word_bounds).astype(np.int32)), spans)})
    return run


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also start in a document
    with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, kept_text`` (kept words joined by one space) and
    ``removed`` (word ranges, end exclusive), one row per input row. A null or empty text has
    no words. A null id counts as larger than all others; rows with the same id never remove
    each other's words. Other columns are ignored.
    """
    ranges = covered_ranges(docs, "words", window, min(ANCHOR_WORDS, window), windows_in_earlier_documents,
                            F.col("doc") > F.col("first_doc"), across=True)
    return (keyed_texts(docs).join(ranges, ["doc", "part"], "left").select("doc", "text", "ranges")
            .mapInArrow(_kept_words(window), RESULT)
            .select(plain_id().alias("doc_id"), "n_words", "n_removed", "kept_text", "removed"))
