"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
is the directory containing the ``documents`` and ``benchmark`` tables. Every stage except the last returns
its input columns, including any extra ones, and all stages accept empty input. Texts are never
truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from connsift.llm.contamination import decontaminate
from connsift.llm.jaccard_join import drop_near_duplicates
from connsift.llm.language import fit_languages, filter_by_language_confidence
from connsift.llm.personal_data import redact
from connsift.llm.queries import limit_arrow_batch_bytes
from connsift.llm.subwords import PieceModel, encode
from connsift.sources.storage import new_folder, materialize_table
from connsift.sources.tables import read_table

# Executors retain the heap allocated for deduplication, so use smaller Arrow batches than in a standalone job.
BATCH_BYTES = "4m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on documents with a ``lang`` and drop texts that match no known language.

    Texts that are null, empty or have no letters are dropped. Documents without a ``lang`` are filtered
    by the same criteria as the rest.
    """
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    return filter_by_language_confidence(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles reaches 0.8. Duplicate
    rows are kept once. Rows without an id and texts without words never match and are retained.
    """
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; null and empty texts are retained."""
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact(docs, length="n_chars")


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the token ``ids`` and their count, ``n_tokens``; null and empty texts have no tokens."""
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    encoded_df = encode(docs, PieceModel.load())
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("subwords", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
