"""Tests for the quality rules. All low-quality text here is synthetic."""

import math

import pytest
from pyspark.sql.functions import avg, col, lit

from logscope.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    profile_texts,
)
from logscope.llm.queries import quality_verdicts
from logscope.llm.sql_specs import QUALITY_BASE_COUNTS
from logscope.llm.tables import read_corpus_table
from tests.builders import collect_sorted_rows, table
from tests.compare import assert_tables_equal
from tests.llm.corpora import (
    collect_column_by_id,
    make_documents_df,
    generate_text,
    run_sql,
)


def test_base_counts_match_sql_spec(spark, corpus):
    expected = run_sql(corpus, QUALITY_BASE_COUNTS)
    assert_tables_equal(
        quality_verdicts(spark, corpus)[expected.column_names].toArrow(), expected
    )


def test_text_profiles_match_hand_computed_values(spark):
    nine_words = "a b c d e f g h i"
    texts = [
        "The  É1 #東.\n \nof,\nof,",
        f"{nine_words} x {nine_words}",
        "z " * 9,
        "z " * 8,
    ]
    profiles = profile_texts(make_documents_df(spark, texts), {"en": ["the", "of"]})
    assert "Python" not in profiles._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(profiles.drop("text", "lang", "source", "n_chars")) == [
        (0, 5, 14, 1, 1, 0, [7, 7, 2, 1, 3, 1], [2, 1, 2]),
        (1, 19, 19, 0, 0, 18, [19, 18, 0, 0, 0, 0], [0, 0, 19]),
        (2, 9, 9, 0, 0, 9, [9, 9, 0, 0, 0, 0], [0, 0, 9]),
        (3, 8, 8, 0, 0, 0, [8, 8, 0, 0, 0, 0], [0, 0, 8]),
    ]


def test_jensen_shannon_distance_matches_hand_computed_values(spark):
    cases = [[3, 0], [0, 3], [2, 2], [0, 0]]
    distances = [jensen_shannon_distance(lit(counts), [1, 0]) for counts in cases]
    actual = spark.range(1).select(*distances).first()
    assert actual[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert actual[3] is None


def test_histogram_rules_reject_low_quality_text_unless_exempt(spark):
    text = generate_text(99, 300)
    keywords = " ".join(word for word in text.split() if len(word) > 4)
    cases = [
        (text.upper(), "en", False),
        (text.replace(" ", " ### "), "en", False),
        (keywords, "en", False),
        (keywords, None, False),
        (keywords, "fi", True),
        (" ".join(keywords.split()[:30]), "en", True),
        (text, "de", True),
        (generate_text(98, 20), "en", True),
        (generate_text(98, 19), "en", False),
        *((generate_text(seed, 200), "en", True) for seed in range(40)),
    ]
    rows = [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    verdicts_df = apply_quality_rules(
        table(spark, rows, "doc_id int, text string, lang string")
    )
    assert collect_column_by_id(verdicts_df, "kept") == [
        should_keep for _, _, should_keep in cases
    ]


def test_verdicts_agree_with_labels(spark, sample_tables):
    labels = read_corpus_table(spark, sample_tables, "labels")
    labeled_df = (
        quality_verdicts(spark, sample_tables)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.25
