"""Prepare a document corpus for language-model training, stage by stage.

Each stage reads what the one before kept. Its result is written as Parquet in the shared
folder and read again, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.common import materialize
from tidepool.llm.decontamination import remove_contaminated
from tidepool.llm.jobs import piece_encodings_of, read
from tidepool.llm.secrets import mask_secrets
from tidepool.llm.simhash import keep_one_per_group
from tidepool.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity, learned from the ``labels`` table."""
    return remove_toxic(docs, read(spark, tables_dir, "labels"), threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles differ in 3 bits or fewer."""
    return keep_one_per_group(docs, shingle=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return remove_contaminated(docs, read(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with leaked credentials replaced by placeholders."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, n_ids`` of every document that is left."""
    return piece_encodings_of(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
