"""Typed character spans found in texts, as one row per text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import keyed_texts, plain_id
from tidepool.session import ship_package

SPANS = "array<struct<kind:string,start:int,end:int,certain:boolean>>"


def find_spans(docs: DataFrame, finder: Callable[[], Callable[[str], Iterable[tuple[str, int, int, bool]]]]) -> DataFrame:
    """``doc_id, spans`` per input row; ``finder()`` runs once per task and returns the search."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = finder()
        for batch in batches:
            found = [search(text) for text in batch.column("text").to_pylist()]
            offsets = pa.array(np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32))
            flat = [span for spans in found for span in spans]
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.bool_())
            inner = pa.StructArray.from_arrays([pa.array([span[i] for span in flat], kind) for i, kind in enumerate(kinds)],
                                               ["kind", "start", "end", "certain"])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.ListArray.from_arrays(offsets, inner)], ["doc", "spans"])

    return keyed_texts(docs).select("doc", "text").mapInArrow(run, f"doc long, spans {SPANS}").select(plain_id().alias("doc_id"), "spans")


def certain(spans: Column) -> Column:
    """The spans that a pattern alone decides."""
    return F.filter(spans, lambda s: s.certain)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(certain(spans), lambda s: s.kind == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
