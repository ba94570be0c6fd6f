"""Small test corpora. All texts, numbers and credentials are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logscope.llm.quality_rules import COMMON_WORDS
from logscope.llm.tables import SCHEMAS
from tests.builders import make_arrow_table, table

_SYLLABLES = "ka lo mi ren tus va pe dor shi nel ub gra fen zo".split()


def generate_text(seed: int, word_count: int = 120) -> str:
    """Generate one line of pseudo-English. Texts from different seeds share no phrases."""
    rng, words = random.Random(seed), []
    for i in range(word_count):
        random_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS["en"][:8]) if i % 3 == 1 else random_word
        words.append({0: word.title(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(words)


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the words at the given zero-based positions with `mark`."""
    return " ".join(
        mark if i in positions else word for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "?!",
    "İSTANBUL Straße ΟΔΟΣ 東京 😀\x00\u00a0\u2028end",
    "x" * 30_000,
    "again " * 3_000,
    generate_text(1_000, 12_000),
    *[f"{generate_text(1_001)}\r\n  ALL Rights Reserved \n"] * 2,
    *(f"all rights reserved\n{generate_text(seed)}" for seed in range(1_002, 1_012)),
]
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/net/",
    "://",
    "http://net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/a?next=http://x.org/fr/",
    "http://example.net/EN/",
    "http://example.net:80/en/",
    "http://badexample.com/de/",
    "http://a..org/fr/\U0010ffff#top",
    "http://İ.org?/fr/",
    "http://" + "a." * 2_000 + "net/" + "p" * 5_000,
]


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a `documents` DataFrame from `texts`, with IDs starting at 0."""
    return table(spark, _make_document_rows(texts), SCHEMAS["documents"])


def collect_column_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect one column as a list, ordered by `id_column`."""
    return (
        df.select(id_column, column).toArrow().sort_by(id_column).column(1).to_pylist()
    )


def write_corpus(tables_dir: Path, odd: bool) -> str:
    """Write all corpus tables, with edge-case rows if `odd` is true and empty otherwise."""
    texts = EDGE_CASE_TEXTS if odd else []
    items = (
        [
            None,
            "",
            "ONE",
            "again again",
            generate_text(1_003, 30),
            generate_text(1_003, 14),
        ]
        if odd
        else []
    )
    rows_by_table = {
        "documents": _make_document_rows(texts),
        "pages": [
            (i, url, text) for i, (url, text) in enumerate(zip(EDGE_CASE_URLS, texts))
        ],
        "benchmark": [(i * 2, text) for i, text in enumerate(items)],
        "labels": [(i, None if i == 3 else int(i > 8), 0) for i in range(len(texts))],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the corpus tables in `tables_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def read_document_texts(tables_dir: str) -> list[str]:
    """Read document texts ordered by `doc_id`, replacing nulls with empty strings."""
    documents = pq.read_table(f"{tables_dir}/documents.parquet").sort_by("doc_id")
    return [text or "" for text in documents["text"].to_pylist()]


def _make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            None if text is None else "en",
            "web",
            len(text) if text else None,
        )
        for doc_id, text in enumerate(texts)
    ]
