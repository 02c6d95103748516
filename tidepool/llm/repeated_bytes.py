"""Remove byte passages that occur more than once, found with longest-previous-factor arrays.

In suffix order, the nearest suffixes with a smaller (or larger) place in the text are the
ones that share the longest earlier (or later) factor with a suffix. Suffixes are ordered to
the depth of one window, and equal ones by place; so the previous smaller place of a repeated
window stands right before it, and its next larger place right behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import keyed_texts, plain_id, text_steps
from tidepool.llm.repeats import covered_ranges, kept_units

ANCHOR_BYTES = 64
RESULT = "doc long, n_bytes long, n_removed long, n_spans long, kept binary"


def prefix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Each suffix's rank in the order of the first ``depth`` bytes.

    Ranks double in depth from eight bytes on; the last step overlaps to end at ``depth``.
    """
    size = min(8, 1 << (depth.bit_length() - 1))
    rank = np.zeros(len(text), np.uint64)
    for i in range(size):
        rank[:len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(8 * (7 - i))

    def dense(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.empty(len(order), np.uint64)
        ranks[order] = np.cumsum(np.r_[False, keys[1:] != keys[:-1]], dtype=np.uint64)
        return ranks

    rank = dense(rank)
    while size < depth:
        step = min(size, depth - size)
        following = np.zeros(len(rank), np.uint64)
        following[:-step] = rank[step:] + np.uint64(1)
        rank = dense(rank << np.uint64(32) | following)
        size += step
    return rank


def repeated_factors(text: np.ndarray, bounds: np.ndarray, doc: np.ndarray, window: int, earlier_only: bool) -> np.ndarray:
    """Flags each window of the segments with an equal window before it (or, unless
    ``earlier_only``, behind it)."""
    n = np.diff(bounds) - window + 1
    places = np.repeat(bounds[:-1] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
    rank = prefix_ranks(text, window)[places]
    order = np.argsort(rank, kind="stable")
    same = rank[order[1:]] == rank[order[:-1]]
    flags = np.zeros(len(order), bool)
    flags[order] = np.r_[False, same] if earlier_only else np.r_[False, same] | np.r_[same, False]
    return flags


def _kept_bytes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_steps(batch.column("text")):
                kept = kept_units(batch.column("ranges"), bounds, window, row, end)
                edges = np.r_[0, np.cumsum(kept)][bounds]
                starts = ~kept & np.r_[True, kept[:-1]]
                first = bounds[:-1][np.diff(bounds) > 0]
                starts[first] |= ~kept[first]
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("doc").slice(row, end - row), "n_bytes": np.diff(bounds),
                    "n_removed": np.diff(bounds) - np.diff(edges), "n_spans": np.diff(np.r_[0, np.cumsum(starts)][bounds]),
                    "kept": pa.Array.from_buffers(pa.large_binary(), end - row, [
                        None, pa.py_buffer(np.ascontiguousarray(edges)), pa.py_buffer(data[kept])]).cast(pa.binary())})
    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that occurs more than once.

    With ``keep_first`` the first occurrence (by ``doc_id``, then place) stays; without it all
    occurrences go. Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and
    ``kept`` (the remaining UTF-8 bytes), one row per input row. A null text is empty; a null id
    is larger than all others; a row that stands in the table twice repeats itself, and with
    ``keep_first`` stays in both places. Other columns are ignored.
    """
    whole = ((F.col("doc") > F.col("first_doc")) | (F.col("start") > F.col("first_start")) if keep_first
             else F.col("copies") > 1)
    ranges = covered_ranges(docs, "bytes", window, min(ANCHOR_BYTES, window), partial(repeated_factors, earlier_only=keep_first),
                            whole, across=False)
    return (keyed_texts(docs).join(ranges, ["doc", "part"], "left").select("doc", "text", "ranges")
            .mapInArrow(_kept_bytes(window), RESULT)
            .select(plain_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))
