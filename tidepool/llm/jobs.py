"""The corpus operators applied to a folder of tables: ``(spark, tables_dir)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from tidepool.llm.collocations import mine_collocations
from tidepool.llm.decontamination import benchmark_hits
from tidepool.llm.language_model import score_texts
from tidepool.llm.personal_data import find_personal_data
from tidepool.llm.pieces import decode_pieces, encode_pieces
from tidepool.llm.quality import score_quality
from tidepool.llm.repeated_bytes import remove_repeated_bytes
from tidepool.llm.repeated_words import remove_repeated_words
from tidepool.llm.secrets import find_secrets
from tidepool.llm.simhash import near_duplicate_groups
from tidepool.llm.spans import certain, count_kind, listed
from tidepool.llm.toxicity import score_toxicity


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def remainder(n: int) -> Column:
    """A fixed split of the documents: the CRC-32 of the id's text modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document holds, as digests."""
    found = remove_repeated_words(read(spark, tables_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 200-byte passages that occur anywhere else, as digests."""
    found = remove_repeated_bytes(read(spark, tables_dir, "documents"), window=200, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"), shingle=3)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    scores = score_toxicity(docs, labels, learn_from=remainder(3) != 1)
    return scores.select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_clauses", "worst_clause")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it found."""
    return benchmark_hits(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def piece_model() -> str:
    """The model file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encodings_of(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of documents. The model defaults to :func:`piece_model`."""
    return encode_pieces(docs, model_file or piece_model())


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and a digest of the text that they decode to."""
    found = decode_pieces(piece_encodings_of(read(spark, tables_dir, "documents")), piece_model())
    return found.select("doc_id", "ids", "n_ids", F.sha2("text", 256).alias("decoded_sha256"))


def byte_pair_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes that they decode to.

    The rank file lies in the folder ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = decode_byte_pairs(encode_byte_pairs(read(spark, tables_dir, "documents"), ranks), ranks)
    return found.select("doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return mine_collocations(read(spark, tables_dir, "documents"), least=30, longest=4, top=2000)


def span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of each strict kind, a digest of these spans, and all spans as text."""
    return found.select("doc_id", *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds),
                        F.sha2(listed(certain(F.col("spans"))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_digest(find_personal_data(read(spark, tables_dir, "documents")), ("email", "ip", "card", "phone"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaked credentials in every document."""
    return span_digest(find_secrets(read(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, distances from ordinary text and verdict of every document."""
    return score_quality(read(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of the documents."""
    found = score_texts(read(spark, tables_dir, "documents"), learn_from=remainder(7) != 2)
    return found.withColumn("held_out", remainder(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
