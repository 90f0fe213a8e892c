"""Predefined jobs over the ``documents``, ``pages`` and ``benchmark`` tables in a data directory.

Each job applies one operator to a full table. Long outputs are reported as SHA-256 digests, so that two
runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from connsift.llm.contamination import find_contamination
from connsift.llm.edit_fingerprints import cluster_by_edit_distance
from connsift.llm.jaccard_join import cluster_by_jaccard
from connsift.llm.language import fit_languages, identify_language
from connsift.llm.lm_scoring import fit_attention, score_tokens, with_tokens
from connsift.llm.main_text import extract_main_text
from connsift.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from connsift.llm.sharding import assign_shards
from connsift.llm.subwords import PieceModel, decode, encode
from connsift.llm.word_counts import count_words, text_digest, unigram_scores
from connsift.operators.joins import join_lookup
from connsift.sources.storage import release, snapshot
from connsift.sources.tables import read_table

FOLDS = 5
SHARDS = 24
# Spark's default batches of up to 10,000 documents use more Python worker memory than their speedup justifies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def limit_arrow_batch_bytes(spark: SparkSession, size: str = BATCH_BYTES) -> None:
    """Set the session's maximum Arrow batch size in bytes, unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, size)


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of long texts, limiting the session's Arrow batch size."""
    limit_arrow_batch_bytes(spark)
    return read_table(spark, data_dir, name)


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``FOLDS`` equals ``fold``; false for a null id."""
    return expr(f"crc32(string(doc_id)) % {FOLDS} <=> {fold}")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% ``held_out`` fold."""
    docs = read_texts(spark, data_dir).withColumn("held_out", in_fold(0))
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def edit_distance_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents within an edit distance of 10% of their length or 16 characters."""
    return cluster_by_edit_distance(read_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an attention model and a unigram baseline.

    Both models are trained on all but the 20% ``held_out`` fold.
    """
    docs = read_texts(spark, data_dir).withColumn("held_out", in_fold(1))
    vocabulary = PieceModel.load()
    counts = count_words(docs.filter("NOT held_out"))
    baseline = unigram_scores(docs, counts)
    release(counts.table)
    tokenized = snapshot(
        with_tokens(docs, vocabulary).select(
            "doc_id", "held_out", text_digest(), "tokens"
        )
    )
    model = fit_attention(
        tokenized.filter("NOT held_out").select("doc_id", "tokens"), vocabulary
    )
    return join_lookup(
        score_tokens(tokenized, model).drop("tokens"), baseline, ["digest"]
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{counts.tokens}L AS train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_by_jaccard(
        read_texts(spark, data_dir), words=4, threshold=0.85
    ).drop("n_rows")


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and decode them back to text."""
    model = PieceModel.load()
    return decode(encode(read_texts(spark, data_dir), model), model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core PII types."""

    def serialize_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(serialize_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    contamination_df = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of near-equal byte size.

    Adding a shard under the ``bytes`` strategy requires a full reshard, so ``grown_shard`` is null.
    """
    docs = read_texts(spark, data_dir).selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
