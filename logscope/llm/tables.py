"""Schemas and reader for the Parquet tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from logscope.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table expected to have the columns in `SCHEMAS`, preserving any extra columns."""
    if name not in SCHEMAS:
        raise ValueError(f"{name} is none of the corpus tables {', '.join(SCHEMAS)}")
    return spark.read.parquet(table_path(tables_dir, name))
