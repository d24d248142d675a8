"""Test the corpus pipeline end to end. The password used here is a dummy value."""

import corpus_pipeline
from quayside.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_corpus_df,
    make_rows,
    text,
)

BENCHMARK_ITEM = text("item", 20)


def write_input_dataset(spark, data_dir, rows):
    make_corpus_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages(spark, tmp_path, tokenizer):
    clean_text = text(1, 200)
    secret_prefix = text(2, 60)
    texts = [
        clean_text,
        text(3, 10),
        f"{clean_text} more",
        f"{text(4, 60)} {BENCHMARK_ITEM}",
    ]
    rows = (
        make_rows([*texts, f"{secret_prefix} password=hunter2hunter2"]) + EDGE_CASE_ROWS
    )
    actual = corpus_pipeline.run(
        spark, write_input_dataset(spark, tmp_path, rows)
    ).collect()
    expected = [
        (0, clean_text),
        (4, f"{secret_prefix} [SECRET]"),
        (9006, text("long", 30_000)),
        (9009, text("repeated", 70)),
        (9009, text("same id", 70)),
        (None, text("no id", 70)),
    ]
    assert sorted_rows(
        (row.doc_id, tokenizer.decode(row.ids)) for row in actual
    ) == sorted_rows(expected)
    assert all(row.n_tokens == len(row.ids) for row in actual)


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_input_dataset(spark, tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert not any(result.collect() for result in results)
