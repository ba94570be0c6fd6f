"""Mine message templates from logs, detecting both numeric and non-numeric variables.

Every line of a message is used, including stack traces. Words that contain a digit are always
variables; masking them turns a line into a *shape*. Other variables are detected in three steps:

1. Mask words that are infrequent within a call site. Constants appear in all of its shapes, while
   each variable value appears in only a few. This detects correlated variables.
2. Iteratively merge templates that differ in a single word, if that word has enough distinct
   values. This detects variables that are constant within a call site but vary across sites.
3. Replace a template with a more general learned template that matches it. This handles rare
   messages.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logscope.functions.messages import WILDCARD
from logscope.operators.counting import deduplicate_lines
from logscope.operators.joins import lookup_join, with_group_totals
from logscope.operators.ranking import top_k
from logscope.sources.tables import CALL_SITE_KEY, LINE_KEY
from logscope.workspace import materialize

_SEPARATOR = r"[,:;]?[ \t]+|[=/]"


def learn_templates(
    entries: DataFrame, min_site_variants: int = 3, min_variants: int = 5
) -> DataFrame:
    """Learn a `template` for each distinct line `shape`.

    A word becomes a variable if it has at least `min_site_variants` distinct values at one call
    site, or `min_variants` across all sites. A template always keeps at least one constant word.
    """
    site = xxhash64(*CALL_SITE_KEY)
    line = explode(split("message", "\n"))
    lines = entries.select(site.alias("site"), line.alias("line"))
    site_shapes = materialize(
        lines.select("site", _shape(col("line"))).distinct(), "shapes"
    )
    templates = materialize(
        _with_site_templates(site_shapes, min_site_variants), "templates"
    )
    while not (
        generalizations := _generalize_one_word(
            templates, min_site_variants, min_variants
        )
    ).isEmpty():
        templates = materialize(
            _apply_generalizations(templates, generalizations), "templates"
        )
    templates = _apply_generalizations(
        templates, _match_learned_templates(templates, min_variants)
    ).drop("site")
    return top_k(templates, ["shape"], [_count_constant_words("template"), "template"])


def assign_templates(entries: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign a template to each entry. `templates` must have been learned from the same entries.

    An entry's template has one line per message line. Substituting `parameters` for the wildcards
    reconstructs the full message; `variable_positions` holds their 1-based word positions.
    """
    line = struct("index", "template", _words("line").alias("words"))
    wildcard_positions = transform(
        flatten(transform("lines.template", lambda template: _words(template))),
        lambda word, i: when(word == WILDCARD, i + 1),
    )
    entry_columns = {
        "template": array_join("lines.template", "\n"),
        "variable_positions": array_compact(wildcard_positions),
        "parameters": array_compact(
            zip_with(
                flatten("lines.words"),
                wildcard_positions,
                lambda word, pos: when(pos > 0, word),
            )
        ),
    }
    return (
        deduplicate_lines(entries, "message")
        .select(*LINE_KEY, posexplode(split("message", "\n")).alias("index", "line"))
        .select("*", _shape(col("line")))
        .transform(lookup_join, materialize(templates, "assignments"), ["shape"])
        .groupBy(*LINE_KEY)
        .agg(sort_array(collect_list(line)).alias("lines"))
        .withColumns(entry_columns)
        .select(
            *LINE_KEY,
            substring(sha2("template", 256), 1, 16).alias("template_id"),
            *entry_columns,
        )
    )


def _with_site_templates(site_shapes: DataFrame, min_variants: int) -> DataFrame:
    """Add an initial `template` that masks words occurring in few of the call site's shapes."""
    word_hashes = _explode_word_hashes(
        site_shapes.withColumn("template", col("shape")), "site"
    ).filter("is_constant")
    shape_window = Window.partitionBy("site", "id")
    is_variable = F.max("shapes").over(shape_window) >= min_variants * col("shapes")
    candidates = (
        with_group_totals(word_hashes, ["site", "place"], shapes=count("*"))
        .withColumn("varies", is_variable)
        .groupBy("site", "id")
        .agg(
            collect_set(when(col("varies"), col("index"))).alias("blanks"),
            bit_xor(when(col("varies"), col("blanking"))).alias("blanking"),
        )
        .filter("blanking IS NOT NULL")
        .withColumn("wider_id", col("id").bitwiseXOR(col("blanking")))
    )
    candidates = with_group_totals(
        materialize(candidates), ["site", "wider_id"], shapes=count("*")
    )
    confirmed = candidates.filter(col("shapes") >= min_variants)
    template = _mask_variables(col("shape"), lambda _, i: array_contains("blanks", i))
    return (
        site_shapes.withColumn("id", _template_id("shape"))
        .join(confirmed, ["site", "id"], "left")
        .select("site", "shape", template.alias("template"))
    )


def _generalize_one_word(
    site_templates: DataFrame, min_site_variants: int, min_variants: int
) -> DataFrame:
    """Map each `template` to a generalization (`wider`) that masks one more word, where possible.

    Among the words with enough distinct values, the one with the highest cardinality is masked.
    """
    eligible = (
        site_templates.select("site", "template")
        .filter(_count_constant_words("template") > 1)
        .distinct()
    )
    word_hashes = _explode_word_hashes(eligible, "site").filter("is_constant")
    word_hashes = word_hashes.withColumn(
        "wider_id", col("id").bitwiseXOR(col("blanking"))
    )
    cardinalities = word_hashes.groupingSets(
        [["wider_id"], ["wider_id", "site"]], "wider_id", "site"
    ).agg(count_distinct("id").alias("values"))
    meets_threshold = col("values") >= when(isnull("site"), min_variants).otherwise(
        min_site_variants
    )
    variables = (
        cardinalities.filter(meets_threshold)
        .groupBy("wider_id")
        .agg(F.max("values").alias("values"))
    )
    candidates = lookup_join(word_hashes, variables, ["wider_id"]).select(
        "id", "index", "values"
    )
    generalized = _mask_variables(col("template"), lambda _, i: i == col("index"))
    return materialize(
        _distinct_templates_with_ids(eligible)
        .join(top_k(candidates, ["id"], [-col("values"), "index"]), "id")
        .select("template", generalized.alias("wider")),
        "widenings",
    )


def _match_learned_templates(site_templates: DataFrame, min_variants: int) -> DataFrame:
    """Map each `template` to the most general learned template (`wider`) that matches it, if any.

    Learned templates are first generalized at each word where their near matches have enough
    distinct values. This handles pairs of variables that occur in only a few combinations.
    """
    templates = materialize(_distinct_templates_with_ids(site_templates), "templates")
    learned = site_templates.filter("template <> shape").select("template")
    mismatch_index = get("misfits", 0).alias("index")
    generalized = (
        _match_patterns(
            templates, learned.filter(_count_constant_words("template") > 1), misfits=1
        )
        .groupBy("wider", mismatch_index)
        .agg(
            count_distinct(get(_words("template"), mismatch_index)).alias(
                "other_values"
            )
        )
        .filter(col("other_values") + 1 >= min_variants)
        .select(
            _mask_variables(col("wider"), lambda _, i: i == col("index")).alias(
                "template"
            )
        )
    )
    matches = _match_patterns(
        templates, materialize(learned.union(generalized).distinct()), misfits=0
    )
    return top_k(
        matches.drop("misfits"), ["template"], [_count_constant_words("wider"), "wider"]
    )


def _match_patterns(
    templates: DataFrame, patterns: DataFrame, misfits: int
) -> DataFrame:
    """Pair each `template` with the patterns (`wider`) it matches, allowing `misfits` mismatches.

    Any match must have one of the pattern's `misfits + 1` rarest words at the same position, so
    only those words are used as join keys (prefix filtering).
    """
    word_hashes = (
        _explode_word_hashes(templates).filter("is_constant").select("id", "place")
    )
    pattern_words = lookup_join(
        _explode_word_hashes(patterns.distinct()),
        word_hashes.groupBy("place").count(),
        ["place"],
    )
    rarest_words = top_k(pattern_words, ["id"], ["count", "place"], misfits + 1).join(
        _distinct_templates_with_ids(patterns), "id"
    )
    word_matches = zip_with(
        _words("template"), _words("wider"), lambda a, b: (a == b) | (b == WILDCARD)
    )
    mismatch_indices = array_compact(
        transform(word_matches, lambda is_match, i: when(~is_match, i))
    )
    return (
        lookup_join(
            word_hashes,
            rarest_words.selectExpr("place", "template AS wider"),
            ["place"],
        )
        .join(templates, "id")
        .select("template", "wider", mismatch_indices.alias("misfits"))
        .filter(size("misfits") <= misfits)
    )


def _apply_generalizations(
    site_templates: DataFrame, generalizations: DataFrame
) -> DataFrame:
    joined = lookup_join(site_templates, generalizations, ["template"], "left")
    return joined.select(
        "site", "shape", coalesce("wider", "template").alias("template")
    )


def _distinct_templates_with_ids(templates: DataFrame) -> DataFrame:
    return (
        templates.select("template")
        .distinct()
        .withColumn("id", _template_id("template"))
    )


def _explode_word_hashes(templates: DataFrame, *keys: str) -> DataFrame:
    """Explode templates into one row per word, with hashes instead of text.

    `place` is a hash of the word, its `index` and the line's separators. A template's `id` is the
    XOR of these hashes, so `id` XOR `blanking` is the id of the template with that word masked.
    """
    separator_hash = col("layout")
    index = col("index")
    word = col("word")
    word_hash = xxhash64(separator_hash, index, word)
    return (
        templates.withColumns(
            {"id": _template_id("template"), "layout": _separator_hash("template")}
        )
        .select(
            *keys,
            "id",
            separator_hash,
            posexplode(_words("template")).alias("index", "word"),
        )
        .select(
            *keys,
            "id",
            index,
            word_hash.alias("place"),
            word_hash.bitwiseXOR(xxhash64(separator_hash, index, lit(WILDCARD))).alias(
                "blanking"
            ),
            _is_constant(word).alias("is_constant"),
        )
    )


def _template_id(template: str) -> Column:
    def xor_word_hashes(separator_hash: Column) -> Column:
        word_hashes = transform(
            _words(template), lambda word, i: xxhash64(separator_hash, i, word)
        )
        return aggregate(
            word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    return transform(array(_separator_hash(template)), xor_word_hashes)[0]


def _shape(line: Column) -> Column:
    masked = _mask_variables(
        line, lambda word, _: word.rlike("[0-9]") | word.contains(WILDCARD)
    )
    return masked.alias("shape")


def _mask_variables(
    line: Column, is_variable: Callable[[Column, Column], Column]
) -> Column:
    """Replace each word for which `is_variable(word, index)` is true with a wildcard."""
    words = transform(
        _words(line),
        lambda word, i: when(is_variable(word, i), WILDCARD).otherwise(word),
    )
    segments = zip_with(
        words, _separators(line), lambda word, sep: concat_ws("", word, sep)
    )
    return array_join(segments, "")


def _words(line: Column | str) -> Column:
    return split(line, _SEPARATOR)


def _separators(line: Column | str) -> Column:
    return regexp_extract_all(line, lit(_SEPARATOR), 0)


def _separator_hash(line: str) -> Column:
    return xxhash64(_separators(line))


def _is_constant(word: Column) -> Column:
    return ~word.isin("", WILDCARD)


def _count_constant_words(template: str) -> Column:
    return size(F.filter(_words(template), _is_constant))
