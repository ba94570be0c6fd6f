"""Column helpers shared by the corpus operators.

Operators pass through all input columns, regardless of name. An input column is overwritten only
if it has the same name as one of the operator's documented output columns.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from logscope.operators.joins import lookup_join

# All non-alphanumeric ASCII characters, for use in a character class. Listed individually because
# Java uses a lookup table for single characters but tests ranges sequentially, which is 10x slower.
ASCII_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A-Z so that results don't depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, treating null as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` or its lambdas use it."""
    return transform(array(value), lambda x: body(x))[0]


def one_based_range(count: Column) -> Column:
    """Return the array 1..`count`, empty if `count` < 1 (where `sequence` would count down)."""
    return when(count > 0, sequence(lit(1), count)).otherwise(array())


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add every field of `struct_expr` as a top-level column.

    Wrapping the struct in a generator (`explode`) stops Spark from inlining the expression into
    downstream filters and projections, which would evaluate it multiple times.
    """
    struct_col = unique_column_name(rows, "result")
    return _flatten_struct(
        rows.withColumn(struct_col, explode(array(struct_expr))), struct_col
    )


def left_join_lookup(rows: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join `lookup` where its first column equals `key`, adding its remaining columns."""
    join_key = unique_column_name(rows, "lookup_key")
    struct_col = unique_column_name(rows, "lookup_row")
    key_col, *value_cols = lookup.columns
    packed = lookup.select(
        col(key_col).alias(join_key), struct(*value_cols).alias(struct_col)
    )
    return _flatten_struct(
        lookup_join(rows.withColumn(join_key, key), packed, [join_key], "left").drop(
            join_key
        ),
        struct_col,
    )


def select_with_original(rows: DataFrame, **columns_by_alias: str) -> DataFrame:
    """Select the given columns under their aliases, plus the full row as the struct `original`.

    After filtering, callers can restore the input columns unchanged with `select("original.*")`.
    """
    aliased_cols = (
        col(column).alias(alias) for alias, column in columns_by_alias.items()
    )
    return rows.select(struct("*").alias("original"), *aliased_cols)


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )
