"""Find repeated windows of units (words or bytes) across a corpus, exactly and in bounded tasks.

1. Every text is cut into content-defined segments (:mod:`tidepool.llm.units`). Only
   anchors that occur more than once go on; most text is never moved.
2. Equal segments collapse to their first occurrence, so a passage copied a million times
   enters the search once.
3. The distinct segments are dealt out by anchor. Each shard indexes its segments and finds
   the windows that different segments share. An anchor with very many different segments (a
   footer in every text) would make one index too large for a task; its windows are grouped
   one by one instead.
4. The findings go back to every occurrence and become covered ranges of each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import units
from tidepool.llm.common import keyed_texts, materialize, text_steps
from tidepool.session import ship_package

SEGMENTS = "anchor long, content long, doc long, part binary, start int, n int"
REQUESTS = "anchor long, content long, doc long, start int, copies long, codes binary"
FINDINGS = "anchor long, content long, first_doc long, first_start int, copies long, hits array<struct<a:int,b:int>>"
# Units indexed together; a shard is a series of such indexes, cut between anchors.
INDEX_UNITS = 1 << 18
# Different segments of one anchor that are indexed together at most.
MOST_SEGMENTS = 1 << 14


def text_codes(kind: str, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit codes of some texts and each text's bounds among them."""
    if kind == "bytes":
        return units.BYTE_CODES[data], bounds
    starts, ends, word_bounds = units.word_spans(data, bounds)
    return units.word_codes(data, starts, ends), word_bounds


def _segment_rows(kind: str, window: int, anchor: int, anchors_only: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, part = batch.column(0).to_numpy(), batch.column(1)
            for row, end, data, bounds in text_steps(batch.column(2)):
                x = units.segments(*text_codes(kind, data, bounds), window, anchor)
                at = x["row"] + row
                columns = {"anchor": x["anchor"], "doc": doc[at]} if anchors_only else {
                    "anchor": x["anchor"], "content": x["content"], "doc": doc[at], "part": part.take(pa.array(at)),
                    "start": x["start"].astype(np.int32), "n": x["n"].astype(np.int32)}
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _window_rows(kind: str, window: int) -> Callable:
    """Each window of the wanted segments as a segment of its own, keyed by its units."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, part, wanted = batch.column("doc").to_numpy(), batch.column("part"), batch.column("wanted")
            edges = wanted.offsets.to_numpy() - wanted.offsets[0].as_py()
            begin, count = (x.to_numpy().astype(np.int64) for x in wanted.flatten().flatten())
            for row, end, data, bounds in text_steps(batch.column("text")):
                codes, unit_bounds = text_codes(kind, data, bounds)
                pick = slice(edges[row], edges[end])
                first, n = begin[pick], count[pick]
                of = np.repeat(np.repeat(np.arange(end - row), np.diff(edges[row:end + 1])), n)
                start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(of))
                key, content = (units.run_codes(codes, unit_bounds[of] + start, window, seed) for seed in (units.LEFT, units.RIGHT))
                yield pa.RecordBatch.from_pydict({
                    "anchor": key.view(np.int64), "content": content.view(np.int64), "doc": doc[of + row], "part": part.take(pa.array(of + row)),
                    "start": start.astype(np.int32), "n": np.ones(len(of), np.int32)})
    return run


def _requested_units(kind: str, window: int) -> Callable:
    """Cut the requested segments out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            wanted = batch.column("wanted")
            edges = wanted.offsets.to_numpy() - wanted.offsets[0].as_py()
            fields = dict(zip(("anchor", "content", "start", "n", "copies"), wanted.flatten().flatten()))
            begin, n = fields["start"].to_numpy().astype(np.int64), fields["n"].to_numpy()
            for row, end, data, bounds in text_steps(batch.column("text")):
                codes, unit_bounds = text_codes(kind, data, bounds)
                raw = data if kind == "bytes" else codes
                of = np.repeat(np.arange(end - row), np.diff(edges[row:end + 1]))
                pick = slice(edges[row], edges[end])
                first = unit_bounds[of] + begin[pick]
                sizes = n[pick] + window - 1
                stops = np.r_[0, np.cumsum(sizes)]
                taken = raw[np.repeat(first - stops[:-1], sizes) + np.arange(stops[-1])]
                binary = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(stops * taken.itemsize), pa.py_buffer(np.ascontiguousarray(taken))])
                yield pa.RecordBatch.from_arrays(
                    [*(fields[f].slice(pick.start, pick.stop - pick.start) for f in ("anchor", "content")),
                     pa.array(doc[row:end][of]), *(fields[f].slice(pick.start, pick.stop - pick.start) for f in ("start", "copies")),
                     binary.cast(pa.binary())], ["anchor", "content", "doc", "start", "copies", "codes"])
    return run


def _searched(index: Callable, unit_type: str, window: int) -> Callable:
    """Run ``index`` over runs of whole anchors of about ``INDEX_UNITS`` units.

    ``index(units, bounds, doc, start, window)`` gets the concatenated segments in corpus
    order and returns a flag for each window, segment after segment.
    """
    width = np.dtype(unit_type).itemsize

    def found(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc", "ascending"), ("start", "ascending")]).combine_chunks()
        codes = table["codes"].combine_chunks().cast(pa.large_binary())
        codes = codes.chunk(0) if isinstance(codes, pa.ChunkedArray) else codes
        bounds = np.frombuffer(codes.buffers()[1], np.int64)[codes.offset:codes.offset + len(codes) + 1]
        raw = np.frombuffer(codes.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].view(unit_type)
        bounds = (bounds - bounds[0]) // width
        flags = index(raw, bounds, table["doc"].to_numpy(), window)
        n = np.diff(bounds) - window + 1
        edges = np.r_[0, np.cumsum(n)]
        owner = np.repeat(np.arange(len(n)), n)
        step = np.r_[True, owner[1:] != owner[:-1]]
        begins = np.flatnonzero(flags & (step | ~np.r_[False, flags[:-1]]))
        stops = np.flatnonzero(flags & (np.r_[step[1:], True] | ~np.r_[flags[1:], False]))
        runs = owner[begins]
        hits = pa.StructArray.from_arrays([pa.array((x - edges[runs]).astype(np.int32)) for x in (begins, stops)], ["a", "b"])
        offsets = np.searchsorted(runs, np.arange(len(n) + 1)).astype(np.int32)
        names = ("anchor", "content", "doc", "start", "copies")
        return pa.RecordBatch.from_arrays(
            [*(table[f].combine_chunks() if isinstance(table[f], pa.ChunkedArray) and table[f].num_chunks != 1 else table[f].chunk(0)
               for f in names), pa.ListArray.from_arrays(pa.array(offsets), hits)],
            ["anchor", "content", "first_doc", "first_start", "copies", "hits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            edges = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), len(anchor)]
            lengths = np.frombuffer(batch.column("codes").buffers()[1], np.int32)[batch.column("codes").offset:]
            begin = 0
            for edge, after in zip(edges[:-1], edges[1:]):
                starts_anchor = edge > 0 or (held and held[-1]["anchor"][-1].as_py() != anchor[0])
                if starts_anchor and size >= INDEX_UNITS * width:
                    if edge > begin:
                        held.append(batch.slice(begin, edge - begin))
                    if held:
                        yield found(pa.Table.from_batches(held))
                    held, size, begin = [], 0, edge
                size += int(lengths[after] - lengths[edge])
            if begin < len(anchor):
                held.append(batch.slice(begin))
        if held:
            yield found(pa.Table.from_batches(held))
    return run


def covered_ranges(docs: DataFrame, kind: str, window: int, anchor: int, index: Callable, whole: "F.Column",
                   across: bool) -> DataFrame:
    """Per text, the windows that repeat elsewhere: ``doc, part, ranges array<struct<a,b>>``.

    ``whole`` says of an occurrence (``doc, start``; ``first_doc, first_start, copies`` of its
    content) that all its windows repeat; else those that ``index`` flagged do. ``across``
    keeps only anchors found in more than one document id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = keyed_texts(docs)
    rows = lambda only, schema: texts.mapInArrow(_segment_rows(kind, window, anchor, only), schema)
    counts = rows(True, "anchor long, doc long").groupBy("anchor")
    shared = (counts.agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high") if across
              else counts.agg(F.count("*").alias("places")).where("places > 1"))
    shared = materialize(shared.select("anchor"), "shared-anchors")
    occurrences = materialize(rows(False, SEGMENTS).join(shared.hint("shuffle_hash"), "anchor"), "shared-segments")
    firsts = materialize(occurrences.groupBy("anchor", "content")
                         .agg(F.min(F.struct("doc", "start", "part", "n")).alias("first"), F.count("*").alias("copies"))
                         .select("anchor", "content", "first.*", "copies"), "different-segments")
    # Copies are counted once here, so only anchors with truly many surroundings are crowded.
    crowded = materialize(firsts.groupBy("anchor").count().where(F.col("count") > MOST_SEGMENTS).select("anchor"), "crowded-anchors")
    split = not crowded.isEmpty()
    if split:
        segments = occurrences.join(crowded, "anchor", "left_semi")
        occurrences, firsts = (x.join(crowded, "anchor", "left_anti") for x in (occurrences, firsts))
    wanted = firsts.groupBy("doc", "part").agg(
        F.collect_list(F.struct("anchor", "content", "start", "n", "copies")).alias("wanted"))
    unit_type = "uint8" if kind == "bytes" else "uint64"
    findings = materialize(
        texts.join(wanted, ["doc", "part"]).dropDuplicates(["doc", "part"]).select("doc", "text", "wanted")
        .mapInArrow(_requested_units(kind, window), REQUESTS)
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_searched(index, unit_type, window), FINDINGS), "segment-findings")
    if split:
        places = segments.distinct().groupBy("doc", "part").agg(F.collect_list(F.struct("start", "n")).alias("wanted"))
        windows = materialize(texts.join(places, ["doc", "part"]).select("doc", "part", "text", "wanted")
                              .mapInArrow(_window_rows(kind, window), SEGMENTS), "split-windows")
        # Equal windows have equal keys, so no index is needed: ``whole`` decides over each occurrence.
        repeated = (windows.groupBy("anchor", "content").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1").select("anchor", "content", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"),
                                                "copies", F.array().cast("array<struct<a:int,b:int>>").alias("hits")))
        occurrences, findings = occurrences.unionByName(windows), findings.unionByName(repeated)
    every = F.array(F.struct(F.lit(0).alias("a"), (F.col("n") - 1).alias("b")))
    ranges = F.when(whole, every).otherwise(F.col("hits"))
    moved = F.transform("found", lambda x: F.struct((x.a + F.col("start")).alias("a"), (x.b + F.col("start")).alias("b")))
    return (occurrences.join(findings, ["anchor", "content"]).withColumn("found", ranges).where(F.size("found") > 0)
            .select("doc", "part", moved.alias("found"))
            .groupBy("doc", "part").agg(F.flatten(F.collect_list("found")).alias("ranges")))


def kept_units(ranges: pa.Array, unit_bounds: np.ndarray, window: int, row: int, end: int) -> np.ndarray:
    """Flags the units of texts ``row:end`` that no found window covers."""
    total = int(unit_bounds[-1])
    depth = np.zeros(total + 1, np.int32)
    part = ranges.slice(row, end - row)
    if len(part) - part.null_count:
        edges = part.offsets.to_numpy().astype(np.int64)
        inner = part.flatten()
        a, b = (x.to_numpy().astype(np.int64) for x in inner.flatten())
        sizes = np.where(part.is_valid().to_numpy(zero_copy_only=False), np.diff(edges), 0)
        base = np.repeat(unit_bounds[:-1], sizes)
        np.add.at(depth, base + a, 1)
        np.add.at(depth, base + b + window, -1)
    return np.cumsum(depth[:-1]) == 0
