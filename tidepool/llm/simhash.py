"""Near-duplicate groups by 64-bit fingerprints, linked through Golay codewords.

A fingerprint is cut into three segments, each padded to a 23-bit word. If two fingerprints
differ in at most 3 bits, some two segments differ in at most one bit each. Decoding a segment
and its one-bit neighbours to codewords gives a few keys per pair of segments under which such
fingerprints meet; every meeting is then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import units
from tidepool.llm.common import NO_ID, keyed_texts, materialize, plain_id, rows_among, text_steps
from tidepool.llm.components import components
from tidepool.llm.golay import near_indices
from tidepool.session import ship_package

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 3
# Fingerprints that share a key and are compared without dividing them further.
CROWDED = 1024
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Shingle hashes turned into bit counts at a time.
COUNTED = 1 << 14


def fingerprint(hashes: np.ndarray) -> int:
    """Each bit is set if it is set in more than half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[at:at + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            found = []
            for _, _, data, bounds in text_steps(batch.column("text")):
                starts, ends, word_bounds = units.word_spans(data, bounds)
                # The words joined by single spaces; a shingle is then one slice.
                edges = np.r_[0, np.cumsum(ends - starts + 1)]
                joined = np.full(edges[-1], 0x20, np.uint8)
                inside = np.ones(edges[-1], bool)
                inside[edges[1:] - 1] = False
                joined[inside] = LOWER[data[~units.GAP[data]]]
                text = joined.tobytes()
                for a, b in zip(word_bounds[:-1].tolist(), word_bounds[1:].tolist()):
                    if a == b:
                        found.append(0)
                        continue
                    last = min(b, a + shingle)
                    places = zip(edges[a:max(a + 1, b - shingle + 1)].tolist(), (edges[last:b + 1] - 1).tolist())
                    found.append(fingerprint(np.array([digest(text[x:y], SEED) for x, y in places], np.uint64)))
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "part": batch.column("part"), "print": np.array(found, np.uint64).view(np.int64)})
    return run


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint and the fingerprint's position.

    Some two segments have at most one differing bit each. If both have one, so has the third,
    and the first pair covers the case; the other pairs need one side to be equal.
    """
    near = [near_indices((prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64), width)
            for low, width in SEGMENTS]
    keys, owners = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        for i in range(near[a].shape[1]):
            for j in range(near[b].shape[1]):
                if pair == 0 or i == 0 or j == 0:
                    at = np.flatnonzero((near[a][:, i] >= 0) & (near[b][:, j] >= 0))
                    keys.append(pair << 24 | near[a][at, i] << 12 | near[b][at, j])
                    owners.append(at)
    return np.concatenate(keys), np.concatenate(owners)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        keys, owners = golay_keys(prints)
        yield pa.RecordBatch.from_pydict({"key": keys, "print": prints[owners].view(np.int64)})


def linked(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints within ``MAX_BITS`` of each other.

    Each fingerprint found is taken out, so a dense group costs about one comparison each
    instead of one per pair.
    """
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count(rest ^ x) <= MAX_BITS
            if near.any():
                links.append((np.full(int(near.sum()), x), rest[near]))
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def linked_among(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The links of :func:`linked`, found without comparing all fingerprints of a crowded key.

    Fingerprints that differ in ``MAX_BITS`` bits or fewer agree in one of ``MAX_BITS + 1`` equal parts.
    A key fixes 24 of 64 bits, so each part still tells about 2^10 groups apart: with ``n``
    fingerprints to a key, each meets about ``n / 256`` others.
    """
    if len(prints) <= CROWDED:
        return linked(prints)
    found, width = [], 64 // (MAX_BITS + 1)
    for low in range(0, 64, width):
        part = prints >> np.uint64(low) & np.uint64((1 << width) - 1)
        order = np.argsort(part, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(part[order])) + 1):
            found += linked(group)
    return found


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the runs of equal keys of a sorted partition."""
    def within(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        sizes = np.diff(edges)
        two = edges[:-1][sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= MAX_BITS]
        found = [(prints[two], prints[two + 1])]
        for at in np.flatnonzero(sizes > 2):
            found += linked_among(prints[edges[at]:edges[at + 1]])
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.r_[keys, batch.column(0).to_numpy()]
        prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield within(keys[:cut], prints[:cut])
            keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield within(keys, prints)


def grouped(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc, part`` (the text's key), ``print`` and ``group`` of every row."""
    ship_package(docs.sparkSession)
    prints = materialize(keyed_texts(docs).mapInArrow(_fingerprints(shingle), "doc long, part binary, print long"), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("doc").alias("first"))
    links = (classes.select("print").mapInArrow(_key_rows, "key long, print long")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long"))
    roots = components(links)
    rooted = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("group")), "root").select("print", "group")
    return prints.join(groups, "print")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at ``MAX_BITS`` or fewer differing bits.

    Fingerprints are taken over the XXH64 hashes of all ``shingle``-word groups of the text with
    A-Z lower-cased. Returns ``doc_id, fingerprint`` (hex) and ``component_id`` (the group's
    smallest id), one row per input row. Null and empty texts have fingerprint zero and form a
    group like any other. Rows without an id are grouped too; a group of such rows only has a
    null ``component_id``. Other columns are ignored.
    """
    return grouped(docs, shingle).select(
        plain_id().alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("group") != NO_ID, F.col("group")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The smallest id stays. Texts without words share a group, of which one row stays.
    """
    kept = grouped(docs, shingle).groupBy("group", "print").agg(F.min(F.struct("doc", "part")).alias("one"))
    kept = kept.groupBy("group").agg(F.min("one").alias("one")).select("one.*")
    # Equal rows are dropped under the join's own keys, so the texts move once.
    return rows_among(docs, kept, "left_semi", distinct=True)
