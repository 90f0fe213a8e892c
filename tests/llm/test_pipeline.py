import pyarrow as pa

import corpus_pipeline
from connsift.sources.tables import create_small_dataframe
from tests.llm.texts import collect_sorted, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, ids string"


def write_tables(spark, data_dir, rows):
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(
        spark, [(1, generate_text(900, 30))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, vocabulary, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(10)} | {
        10: generate_text(10, 50_000)
    }
    dropped_texts = {
        20: None,
        21: "",
        22: "12 34",
        23: clean_texts[0],
        24: f"{clean_texts[1]} more",
    }
    dropped_texts[25] = f"{generate_text(25, 99)} {generate_text(900, 12)}"
    # The email address is synthetic.
    pii_texts = {30: f"{generate_text(30, 80)} someone@mail.example"}
    rows = [
        (doc_id, text, "xx", None, None, "kept", "x")
        for doc_id, text in (clean_texts | dropped_texts | pii_texts).items()
    ]
    rows += [rows[2], (None, generate_text(31, 80), None, "a", 1, "kept", None)]

    result = collect_sorted(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    )
    expected = [
        *clean_texts.items(),
        (30, f"{generate_text(30, 80)} [EMAIL]"),
        (None, generate_text(31, 80)),
    ]
    assert [(row.doc_id, row.text) for row in result] == expected
    assert vocabulary.decode(pa.array([row.ids for row in result])) == [
        text for _, text in expected
    ]
    assert all(row.n_tokens == len(row.ids) and row.score == "kept" for row in result)
    assert result[-2].n_chars == len(result[-2].text)


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_dfs = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.collect() for df in result_dfs] == [[]] * 5
    assert [df.dtypes for df in result_dfs[:-1]] == [docs_df.dtypes] * 4
