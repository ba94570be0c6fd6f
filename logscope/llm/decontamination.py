"""Detect and remove benchmark contamination in training documents, using only built-in functions.

Benchmark n-grams are hashed to 64-bit integers and broadcast. Each document's n-grams are probed
against those hashes during the scan, so only candidate matches are shuffled. The candidates are
then verified by joining on the n-gram text, which also identifies the matching benchmark items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logscope.llm.columns import (
    ASCII_SEPARATORS,
    let,
    lower_ascii,
    one_based_range,
    make_struct,
    select_with_original,
    text_digest,
    text_or_empty,
    left_join_lookup,
)
from logscope.operators.joins import lookup_join
from logscope.workspace import materialize

# A word consists of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = f"[^{ASCII_SEPARATORS}]+"
_WINDOW_WORDS = 10
_MAX_BROADCAST_HASHES = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = _WINDOW_WORDS,
    max_broadcast_hashes: int = _MAX_BROADCAST_HASHES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each document with the word spans that match benchmark n-grams.

    Matching ignores ASCII punctuation, whitespace and case. Null and empty texts on either side
    have no words and never match. Every row is annotated, even if its ID is null or duplicated.

    Args:
        benchmark: Benchmark items with `item_id` and `text` columns. An item with a null ID still
            matches but is omitted from `item_ids`.
        window_words: N-gram size in words. Shorter items must match in full.
        max_broadcast_hashes: Maximum number of n-gram hashes to broadcast. Larger benchmarks use
            a shuffle join.

    Returns:
        `docs` with `n_words`; `hit_spans`, the 1-based `first` and `last` word positions of each
        matched span; `n_hit`, the number of matched words; and the sorted matching `item_ids`.
    """
    doc_key = make_struct(id=col(doc_id), digest=text_digest(text))
    tokenized = docs.select(doc_key.alias("document"), _words(text))
    matches = _find_verified_matches(
        tokenized, benchmark, window_words, max_broadcast_hashes
    )
    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(text), lit(_WORD_PATTERN))
    )
    return left_join_lookup(
        with_counts, doc_key, _aggregate_matches_by_document(matches)
    ).withColumns(
        {
            "n_words": col("n_words").cast("bigint"),
            "hit_spans": coalesce("hit_spans", array()),
            "n_hit": coalesce("n_hit", lit(0)).cast("bigint"),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = _WINDOW_WORDS,
    max_broadcast_hashes: int = _MAX_BROADCAST_HASHES,
    text: str = "text",
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, with all columns unchanged.

    Document text is shuffled only if the number of distinct contaminated texts exceeds
    `max_broadcast_hashes`.
    """
    keyed_docs = select_with_original(docs, text=text).withColumn(
        "document", text_digest("text")
    )
    tokenized = keyed_docs.select("document", _words("text"))
    matches = _find_verified_matches(
        tokenized, benchmark, window_words, max_broadcast_hashes
    )
    contaminated = materialize(matches.select("document").distinct(), "contaminated")
    if contaminated.count() <= max_broadcast_hashes:
        contaminated = broadcast(contaminated)
    return keyed_docs.join(contaminated, "document", "anti").select("original.*")


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Remove the words matched by `find_contamination` from each text, keeping all rows.

    Each word is removed along with its trailing separators. Texts without a match, including
    nulls, are unchanged.
    """
    annotated = find_contamination(
        select_with_original(docs, doc_id=doc_id, text=text), benchmark, **options
    )
    prefix = regexp_extract("text", f"^[{ASCII_SEPARATORS}]*", 0)
    tokens = regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{ASCII_SEPARATORS}]*"), 0)
    clean_starts = concat(
        array(lit(1)), transform("hit_spans.last", lambda last: last + 1)
    )
    clean_ends = concat("hit_spans.first", array(col("n_words").cast("int") + 1))

    def select_clean_words(words: Column) -> Column:
        return flatten(
            zip_with(
                clean_starts,
                clean_ends,
                lambda start, end: F.slice(words, start, end - start),
            )
        )

    clean_text = when(
        col("n_hit") > 0, concat_ws("", prefix, let(tokens, select_clean_words))
    )
    updated_row = col("original").withField(text, coalesce(clean_text, "text"))
    return annotated.select(updated_row.alias("original")).select("original.*")


def _find_verified_matches(
    tokenized: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_broadcast_hashes: int,
) -> DataFrame:
    """Return each benchmark n-gram match with its `document`, `first`, `width` and `item_id`."""
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, not {window_words}")
    ngrams = materialize(_benchmark_ngrams(benchmark, window_words), "benchmark-ngrams")
    ngram_count, widths = ngrams.agg(count("*"), collect_set("width")).first()
    hashes = ngrams.select("hash")
    if ngram_count <= max_broadcast_hashes:
        hashes = broadcast(hashes)
    candidates = _document_ngrams(tokenized, sorted(widths)).join(
        hashes, "hash", "semi"
    )
    return lookup_join(candidates.drop("hash", "width"), ngrams.drop("hash"), ["ngram"])


def _words(text: str) -> Column:
    return regexp_extract_all(
        lower_ascii(text_or_empty(text)), lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_ngrams(tokenized: DataFrame) -> DataFrame:
    """Explode `words` into one row per n-gram of size `width`, with `first`, `hash` and `ngram`."""
    starts = tokenized.withColumn(
        "first", explode(one_based_range(size("words") - col("width") + 1))
    )
    window = F.slice("words", col("first"), col("width"))
    ngram_columns = {"hash": xxhash64(window), "ngram": array_join(window, " ")}
    return starts.withColumns(ngram_columns).drop("words")


def _benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words("text")).filter(size("words") > 0)
    with_width = items.withColumn("width", least(size("words"), lit(window_words)))
    return _explode_ngrams(with_width).drop("first").distinct()


def _document_ngrams(documents: DataFrame, widths: list[int]) -> DataFrame:
    return _explode_ngrams(
        documents.withColumn("width", explode(lit(widths).cast("array<int>")))
    )


def _aggregate_matches_by_document(matches: DataFrame) -> DataFrame:
    """Merge matches into spans, returning one row per document.

    Row size is bounded by the document's word count and the number of benchmark IDs.
    """
    positions = sequence("first", col("first") + col("width") - 1)
    doc_matches = (
        matches.select("document", "item_id", explode(positions).alias("word"))
        .groupBy("document")
        .agg(
            sort_array(collect_set("word")).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~get("hit", i + step).eqNullSafe(pos + step)
        )

    spans = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: make_struct(first=a, last=b),
    )
    return doc_matches.withColumns({"hit_spans": spans, "n_hit": size("hit")}).drop(
        "hit"
    )
