"""Queries that run each operator over a full table, with digests for comparing runs.

Each query takes a Spark session and the directory containing the tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from logscope.llm import bpe
from logscope.llm.columns import make_struct
from logscope.llm.decontamination import find_contamination
from logscope.llm.html_extraction import extract_main_text
from logscope.llm.line_dedup import remove_shared_lines
from logscope.llm.near_dedup import near_duplicate_classes
from logscope.llm.pii import PII_TYPES, pseudonymize
from logscope.llm.quality_classifier import score_quality
from logscope.llm.quality_rules import apply_quality_rules
from logscope.llm.secret_scan import GENERIC_RULES, find_secrets
from logscope.llm.tables import read_corpus_table
from logscope.llm.url_filter import apply_url_rules

PSEUDONYM_KEY_SETTING = "spark.logscope.pseudonymSecret"
_TRIAL_KEY = "public key for trial runs"

# Host, path and verdict of each rule that `url_verdicts` applies.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, tables_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, keyed by its lowest ID."""
    clusters = near_duplicate_classes(read_corpus_table(spark, tables_dir, "documents"))
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return clusters.select("doc_id", "class_id", is_duplicate.alias("is_duplicate"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, plus replacement counts per PII type.

    The key is read from the session's `PSEUDONYM_KEY_SETTING`. If it is unset, a public key is used
    and anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _TRIAL_KEY)
    docs = pseudonymize(read_corpus_table(spark, tables_dir, "documents"), key)
    return docs.select(
        "doc_id",
        col("pseudonymized").alias("text"),
        _size(col("pii_kinds")).alias("n_replaced"),
        *(
            _count_occurrences(col("pii_kinds"), kind).alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the generic-rule matches."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("secrets", lambda span: span["kind"].isin(generic_kinds))
    return find_secrets(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            _count_occurrences(col("secrets.kind"), kind).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(serialize_spans(generic_spans), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out a third of the labels for testing."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    train_labels = read_corpus_table(spark, tables_dir, "labels").filter(~held_out)
    return score_quality(
        read_corpus_table(spark, tables_dir, "documents"), train_labels
    ).select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page."""
    rule_structs = [
        make_struct(host=lit(h), path=lit(p), verdict=lit(v)) for h, p, v in URL_RULES
    ]
    rules = spark.range(0, 1, numPartitions=1).select(inline(array(*rule_structs)))
    evaluated = apply_url_rules(read_corpus_table(spark, tables_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, t) for t in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size(col("item_ids")).alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the lines that deduplication removes from each document, and hash the remaining text."""
    docs = remove_shared_lines(read_corpus_table(spark, tables_dir, "documents"))
    kept_digest = sha2("kept_text", 256).alias("kept_sha256")
    return docs.select("doc_id", "n_lines", "n_dropped", kept_digest, "max_line_docs")


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token IDs and the decoded text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode_and_decode(docs, bpe.load_vocabulary()).select(
        "doc_id",
        _size(col("token_ids")).alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    evaluated = apply_quality_rules(
        read_corpus_table(spark, tables_dir, "documents"), ["doc_id"]
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def _size(values: Column) -> Column:
    return size(values).cast("bigint")


def _count_occurrences(values: Column, target: str) -> Column:
    return _size(values) - _size(array_remove(values, target))
