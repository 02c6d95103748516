"""SentencePiece encoding and decoding as a shortest path through composed finite-state machines.

The input's characters, after the normaliser, are composed with the piece machine: every piece
that fits between two positions is an arc, and a character outside the vocabulary is an arc of
its byte pieces. A byte-pair model adds a second machine that reads the pieces: an arc from one
piece to the next weighs nothing if merging would leave the two apart, and is closed (infinite
weight in the tropical semiring) if not. One path of finite weight remains: the encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidepool.llm.common import keyed_texts, plain_id
from tidepool.session import ship_package

SPACE = "▁"
# Encoded fragments and piece pairs remembered per task; beyond that the memory starts afresh.
REMEMBERED = 300_000
# Characters that tell which lengths a piece can have that ends with them.
TAIL = 4
# A position whose state no arc has asked for yet.
UNKNOWN = -1


class PieceMachine:
    """Encoder and decoder of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        # The model file holds its normaliser as a compiled machine: character rules, spaces and the leading space.
        self.normalise = model.normalize
        self.lead = " " if model.normalize("a").startswith(SPACE) else ""
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(names))]
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if model.is_byte(i)}
        self.ids = {name: i for i, name in enumerate(names) if not special[i] and not model.is_byte(i)}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.outputs = [b"" if special[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for value, i in self.bytes.items():
            self.outputs[i] = bytes([value])
        self.sizes = np.array(list(map(len, self.outputs)), np.int64)
        self.begins, self.letters = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(self.outputs), np.uint8)
        # Texts may be cut wherever no piece can span the cut: between letters and all else, where
        # "letters" leaves out those that some piece joins to another kind of character.
        letter, other = r"[^\W\d_]", rf"[\W\d_](?<!{SPACE})"
        joined = {pair for name in self.ids for pair in re.findall(rf"(?=({letter}{other}|{other}{letter}))", name)}
        letter = rf"[^\W\d_{''.join(sorted(c for pair in joined for c in pair if re.match(letter, c)))}]"
        self.fragments = re.compile(rf"{SPACE}*(?:{letter}+|(?:(?!{letter})[^{SPACE}\n\t])+)|{SPACE}+|[\n\t]")
        self.names = names
        # Lengths of the pieces that can end behind the same characters, the longest first.
        ends: dict[str, set[int]] = {}
        for name in self.ids:
            ends.setdefault(name[-TAIL:], set()).add(len(name))
        tails = {name[-n:] for name in self.ids for n in range(1, TAIL + 1)}
        self.lengths = {tail: tuple(sorted({n for i in range(len(tail)) for n in ends.get(tail[i:], ())}, reverse=True)) for tail in tails}
        self.lengths[""] = ()
        self.open: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by score, the leftmost first among equals."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while gains and (most := max(gains)) > -np.inf:
            at = gains.index(most)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def joins(self, left: int, right: int) -> bool:
        """Work out whether the pair machine has an open arc from piece ``left`` to piece ``right``."""
        if len(self.open) >= REMEMBERED:
            self.open.clear()
        names = [self.names[left], self.names[right]]
        found = self.open[left << 32 | right] = self.merged("".join(names)) == names
        return found

    def state(self, text: str, end: int, last: list[int | None]) -> int | None:
        """The last piece of the one encoding of ``text[:end]``; states that its arcs ask for are noted in ``last``."""
        pieces, arcs = self.ids, self.open
        lengths = self.lengths.get(tail := text[end - TAIL if end > TAIL else 0:end])
        while lengths is None:
            tail = tail[1:]
            lengths = self.lengths.get(tail)
        for length in lengths:
            begin = end - length
            if begin < 0 or (piece := pieces.get(text[begin:end])) is None:
                continue
            before = last[begin]
            if before == UNKNOWN:
                before = self.state(text, begin, last)
            if before is not None:
                joined = arcs.get(before << 32 | piece)
                if not (self.joins(before, piece) if joined is None else joined):
                    continue
            last[end] = piece
            return piece
        last[end] = None
        return None

    def path(self, text: str) -> bytes:
        """Pieces on the one open path through a fragment, as 32-bit ids.

        A prefix of the text has one encoding, so each position keeps one state: its last piece,
        or none behind a character that only bytes can write, where any piece may follow. The
        machines are composed lazily, from the end: only positions that an arc asks for get a state.
        """
        last: list[int | None] = [None] + [UNKNOWN] * len(text)
        # States on the way keep the recursion short in long fragments.
        for end in range(200, len(text), 200):
            self.state(text, end, last)
        ids, end = [], len(text)
        while end:
            piece = last[end]
            if piece == UNKNOWN:
                piece = self.state(text, end, last)
            if piece is None:
                ids += [self.bytes[b] for b in reversed(text[end - 1].encode("utf-8", "replace"))]
                end -= 1
            else:
                ids.append(piece)
                end -= len(self.names[piece])
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        known = self.known
        fragments = self.fragments.findall(self.normalise(text))
        found = list(map(known.get, fragments))
        if None in found:
            for i, (fragment, ids) in enumerate(zip(fragments, found)):
                if ids is None:
                    ids = found[i] = known.get(fragment) or self.path(fragment)
                    if len(fragment) < 40:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[fragment] = ids
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text behind piece ids; invalid bytes become U+FFFD."""
        sizes = self.sizes[ids]
        stops = np.cumsum(sizes)
        text = self.letters[np.repeat(self.begins[ids] - stops + sizes, sizes) + np.arange(stops[-1] if len(ids) else 0)]
        return text.tobytes().decode("utf-8", "replace").removeprefix(self.lead)


def _machine(model_name: str, machines: dict[str, PieceMachine] = {}) -> PieceMachine:
    """One machine per worker process."""
    if model_name not in machines:
        machines[model_name] = PieceMachine(SparkFiles.get(model_name))
    return machines[model_name]


def _encoded(model_name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(model_name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                found = [machine.encode(text) for text in rows.column("text").to_pylist()]
                offsets = pa.array(np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32))
                yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found)))],
                                                 ["doc", "ids"])
            # Thousands of long texts: free them before the next batch is read.
            batch = rows = found = None
    return run


def _decoded(model_name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(model_name)
        for batch in batches:
            texts = [machine.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
    return run


def _shipped(df: DataFrame, model_file: str) -> str:
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` (piece ids of the whole text) and ``n_ids``, one row per input row.

    Null and empty texts have no ids. Other columns are ignored.
    """
    name = _shipped(docs, model_file)
    return (keyed_texts(docs).select("doc", "text").mapInArrow(_encoded(name), "doc long, ids array<int>")
            .select(plain_id().alias("doc_id"), "ids", F.size("ids").cast("long").alias("n_ids")))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows with the ``text`` behind their ``ids`` as last column; null ids give a null text.

    Decoding restores every text as the model's normaliser left it, but for the character U+2581, which stands for a space.
    """
    name = _shipped(encoded, model_file)
    encoded = encoded.drop("text")
    return encoded.mapInArrow(_decoded(name), StructType([*encoded.schema.fields, StructField("text", StringType())]))
