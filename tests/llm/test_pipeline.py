"""End-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from logscope.workspace import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents_df, replace_words, generate_text


def test_each_stage_removes_expected_content(spark, odd_corpus):
    texts = [f"{generate_text(seed, 300)}\nAll rights reserved." for seed in range(12)]
    contaminated = f"{generate_text(20)} {generate_text(1_003, 30)}"
    texts += [
        generate_text(21).upper(),
        None,
        replace_words(texts[0], 50),
        texts[1],
        contaminated,
    ]
    docs = make_documents_df(spark, texts)
    docs = docs.union(docs.filter("doc_id = 2"))
    colliding_cols = [
        "kept",
        "n_words",
        "kept_text",
        "n_dropped",
        "class_id",
        "n_hit",
        "original",
    ]
    docs = docs.withColumns(dict.fromkeys([*colliding_cols, "token_ids"], lit("own")))

    input_cols, ids_by_stage = docs.columns, []
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, odd_corpus))
        assert docs.columns == input_cols
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    clean_ids = list(range(12))
    ids_before_dedup = sorted([*clean_ids, 2, 14, 15, 16])
    assert ids_by_stage == [
        ids_before_dedup,
        ids_before_dedup,
        [*clean_ids, 16],
        clean_ids,
    ]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars", *colliding_cols) == [
        (
            seed,
            generate_text(seed, 300),
            len(generate_text(seed, 300)),
            *["own"] * len(colliding_cols),
        )
        for seed in clean_ids
    ]
    assert (
        collect_sorted_rows(tokenize(spark, docs, odd_corpus), "decodes_to_text")
        == [(True,)] * 12
    )


@pytest.mark.parametrize(("tables", "count"), [("odd_corpus", 11), ("empty_corpus", 0)])
def test_run_returns_tokenized_documents(spark, request, tables, count):
    tokens = corpus_pipeline.run(spark, request.getfixturevalue(tables))
    assert (
        collect_sorted_rows(
            tokens.selectExpr("decodes_to_text AND n_tokens > 0 AS good")
        )
        == [(True,)] * count
    )
