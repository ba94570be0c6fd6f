"""Pipeline that turns raw documents into training tokens using the `logscope.llm` operators.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages but the last preserve the input columns, including any extra ones. Each result is
materialized as Parquet in the shared directory, so losing an executor recomputes at most part of
one stage. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from logscope.llm import bpe
from logscope.llm.columns import select_with_original, text_or_empty
from logscope.llm.decontamination import drop_contaminated
from logscope.llm.line_dedup import remove_shared_lines
from logscope.llm.near_dedup import drop_near_duplicates
from logscope.llm.quality_rules import drop_low_quality
from logscope.llm.tables import read_corpus_table
from logscope.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more rows and update `n_chars` for the affected rows.

    All rows are kept, even if no text remains. Rows with no lines removed, such as those with null
    text, are unchanged.
    """
    original = col("original")
    kept_text = col("kept_text")
    cleaned_doc = original.withField("text", kept_text)
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField("n_chars", length(kept_text))
    output_doc = when(col("n_dropped") > 0, cleaned_doc).otherwise(original)
    deduplicated = remove_shared_lines(select_with_original(docs, text="text"))
    return deduplicated.select(output_doc.alias("original")).select("original.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group.

    Null and empty texts are treated as a single duplicate group.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text is treated as empty."""
    return bpe.encode_and_decode(docs, bpe.load_vocabulary()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` in order to the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
