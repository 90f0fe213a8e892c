import hashlib
import os
import re

import duckdb
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from connsift.llm import queries, queries_sql
from connsift.llm.subwords import MODEL_FILE


def with_documents(result_df, data_dir):
    return pd.read_parquet(f"{data_dir}/documents.parquet").merge(
        result_df.toPandas(), "outer", "doc_id"
    )


@pytest.mark.parametrize("name", ["shingle_classes", "benchmark_overlap"])
def test_exact_queries_match_reference_sql(spark, tiny_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{tiny_dir}/{table}.parquet'")
        expected = conn.execute(getattr(queries_sql, name.upper())).fetchall()
    assert sorted(
        map(tuple, getattr(queries, name)(spark, tiny_dir).collect())
    ) == sorted(expected)


def test_language_identification_is_accurate_on_held_out_data(spark, small_dir):
    held_out_pdf = with_documents(
        queries.document_languages(spark, small_dir), small_dir
    ).query("held_out")
    assert (
        len(held_out_pdf) > 100
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
    )


def test_subword_digests_match_sentencepiece(spark, tiny_dir):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    for row in with_documents(
        queries.subword_round_trip(spark, tiny_dir), tiny_dir
    ).itertuples():
        ids = tokenizer.encode(row.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), tokenizer.decode(ids))
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_held_out_scores_are_close_to_training_scores(spark, small_dir):
    totals_pdf = (
        queries.language_model_scores(spark, small_dir)
        .toPandas()
        .groupby("held_out")
        .sum()
    )
    training_score, held_out_score = totals_pdf.score / totals_pdf.n_subwords
    assert training_score > -2.2 and held_out_score == pytest.approx(
        training_score, rel=0.05
    )


def test_extracts_article_from_every_page(spark, tiny_dir):
    pages_pdf = pd.read_parquet(f"{tiny_dir}/pages.parquet").merge(
        queries.page_main_texts(spark, tiny_dir).toPandas()
    )
    assert len(pages_pdf) > 10
    for page in pages_pdf.itertuples():
        article = re.sub(
            "<[^>]*>|&[a-z]+;",
            " ",
            re.search("<article>.*</article>", page.html, re.DOTALL)[0],
        )
        assert re.findall(r"\w+", page.text) == re.findall(
            r"\w+", article
        ) and page.n_chars == len(page.text)


def test_pii_counts_match_spans(spark, small_dir):
    pii_pdf = queries.personal_data_spans(spark, small_dir).toPandas()
    for kind in ("email", "ip", "card", "phone"):
        assert pii_pdf[f"n_{kind}"].sum() > 0
        assert (
            pii_pdf[f"n_{kind}"].tolist()
            == pii_pdf.spans.str.count(rf"\b{kind}:").tolist()
        )


def test_shards_are_balanced(spark, small_dir):
    shard_sizes = (
        queries.balanced_shards(spark, small_dir)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert (
        shard_sizes.index.tolist() == list(range(24))
        and shard_sizes.max() < 1.001 * shard_sizes.min()
    )


def test_identical_texts_share_edit_distance_cluster(spark, tiny_dir):
    clusters_pdf = with_documents(
        queries.edit_distance_clusters(spark, tiny_dir), tiny_dir
    )
    assert clusters_pdf.groupby("text").component_id.nunique().max() == 1
