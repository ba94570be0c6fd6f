"""Judging documents by how far they diverge from their language, with built-in functions only.

`profile_texts` reads every text once, for some base counts and two histograms: of character classes
and of common words. `fit_references` averages those into a reference for each language, and
`judge_profiles` measures each document's Jensen-Shannon distance to the nearest one. Symbol noise,
shouting and tables stand out in the first histogram; keyword lists and gibberish in the second.
"""

import math
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from logscope.llm.columns import (
    let,
    make_struct,
    select_with_original,
    text_digest,
    text_or_empty,
    with_struct_fields,
)
from logscope.operators.joins import lookup_join
from logscope.workspace import materialize

# The most frequent words of each language that can have a reference.
COMMON_WORDS = {
    "en": "the of and to a in is that it was for on with as by at this be are from".split(),
    "de": (
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()
    ),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
}

_WORD = r"\S+"
_SYMBOLS = r"#*$%&|<>"
# Classes besides lower-case or caseless letters, white space and the rest.
_RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:?'"()\-‐-‧«»¿、。，""")
_REPEAT_WINDOW = 8
_FIXED_POINT_SCALE = 1_000_000


class QualityThresholds(NamedTuple):
    """When a document is rejected.

    Attributes:
        min_words, max_repeat_percent: The base rules.
        char_distance, word_distance: How far a very long text may be from its nearest reference.
        char_noise, word_noise: A short text diverges by chance, so the squared limits are raised by
            these over its number of characters or words.
        min_chars_judged, min_words_judged: A histogram of fewer items isn't held against a text.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    char_distance: float = 0.12
    word_distance: float = 0.3
    char_noise: float = 14.0
    word_noise: float = 4.5
    min_chars_judged: int = 100
    min_words_judged: int = 50


class ReferenceDistribution(NamedTuple):
    """The usual shares of the character classes and of the common words in one language."""

    char_shares: Sequence[float]
    word_shares: Sequence[float]


def apply_quality_rules(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    limits: QualityThresholds = QualityThresholds(),
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Judge every row, repeated or not, against references fitted on `docs` itself.

    Returns the columns to `carry` along, by default all, with those of `profile_texts` and
    `judge_profiles`. The profiles are written down once, and no text is shuffled.
    """
    rows = select_with_original(docs, text=text, lang=lang)
    if carry is not None:
        wanted = (col("original")[name].alias(name) for name in carry)
        rows = rows.withColumn("original", struct(*wanted))
    judged = _evaluate_quality(rows, limits, common_words).drop("lang")
    results = judged.columns[1:]
    carried = [
        name for name in judged.schema[0].dataType.names if name.lower() not in results
    ]
    return judged.select(
        *(col("original")[name].alias(name) for name in carried), *results
    )


def drop_low_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The rows that `apply_quality_rules` keeps, with all their columns unchanged.

    Verdicts find their rows by a digest, so no copy of the texts is left in the shared folder.
    """
    rows = select_with_original(docs, text=text, lang=lang).withColumn(
        "digest", text_digest("text")
    )
    judged = _evaluate_quality(rows.drop("original"), limits, common_words)
    # The rejects grow with the corpus, so they aren't broadcast. Hashing them spares sorting texts.
    rejected = (
        judged.filter("NOT kept")
        .select("digest", "lang")
        .distinct()
        .hint("shuffle_hash")
    )
    return lookup_join(rows, rejected, rejected.columns, "anti").select("original.*")


def profile_texts(
    docs: DataFrame,
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the counts by which each whole text is judged. For a null or empty text all are 0.

    Words are separated by ASCII white space. The columns are `n_words`; `word_chars`, the code
    points in words; `n_symbols`, those among `#*$%&|<>`; `n_dup_lines`, the lines with a word that
    equal an earlier line; `n_repeat_words`, the words in any run of eight that occurs twice; and
    the histograms `char_counts` and `word_counts`, whose last bins hold whatever the others don't.
    """
    vocabulary = sorted({word for words in common_words.values() for word in words})

    def profile(
        whole: Column, words: Column, rarer: Column, word_chars: Column
    ) -> Column:
        lines = F.filter(split(whole, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_matching_chars(rarer, _SYMBOLS),
            "n_dup_lines": let(
                lines, lambda all_: F.size(all_) - F.size(array_distinct(all_))
            ),
            "n_repeat_words": _repeated_words(words),
        }
        classes = [word_chars - length(rarer), length(whole) - word_chars]
        classes += [
            _count_matching_chars(rarer, members) for members in _RARE_CHAR_CLASSES
        ]
        return make_struct(
            **{name: count.cast("bigint") for name, count in counts.items()},
            char_counts=_append_remainder(array(*classes), length(whole)),
            word_counts=_word_counts(words, vocabulary),
        )

    def of_text(whole: Column) -> Column:
        # Lower-case letters and spaces go in one pass, and leave little for the other classes.
        rarer = regexp_replace(whole, rf"[ {string.ascii_lowercase}]+", "")
        rarer = regexp_replace(rarer, r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")
        parts = make_struct(words=regexp_extract_all(whole, lit(_WORD), 0), rarer=rarer)
        return let(
            parts,
            lambda cut: let(
                length(array_join(cut["words"], "")),
                lambda word_chars: profile(
                    whole, cut["words"], cut["rarer"], word_chars
                ),
            ),
        )

    return with_struct_fields(docs, let(text_or_empty(text), of_text))


def fit_references(
    profiles: DataFrame,
    languages: Sequence[str] = tuple(COMMON_WORDS),
    limits: QualityThresholds = QualityThresholds(),
    lang: str = "lang",
) -> dict[str, ReferenceDistribution]:
    """Each language's mean histograms, over all its documents that pass the base rules.

    The mean is taken twice, the second time without the documents that the first would reject, so
    that junk doesn't become part of the reference. A language without documents gets none.
    """
    usable = profiles.filter(col(lang).isin(*languages) & ~_fails_base_rules(limits))
    rough = _mean_distributions(usable, lang)
    return rough | _mean_distributions(
        evaluate_profiles(usable, rough, limits, lang).filter("kept"), lang
    )


def evaluate_profiles(
    profiles: DataFrame,
    references: Mapping[str, ReferenceDistribution],
    limits: QualityThresholds = QualityThresholds(),
    lang: str = "lang",
) -> DataFrame:
    """Add `base_failed`, `char_distance`, `word_distance` and the verdict, `kept`.

    A distance, from 0 to 1, is to the nearest reference, so a wrong or null `lang` does no harm. It
    is null, and no reason to reject, if the text is too short for it or there are no references.
    Words aren't judged either in a language that has no reference. A tie with a limit passes.
    """

    def distance(counts: str, shares: list[Sequence[float]], judged: Column) -> Column:
        to_each = array(
            *(jensen_shannon_distance(col(counts), each) for each in shares)
        )
        return when(judged, array_min(to_each.cast("array<double>")))

    def verdict(found: Column) -> Column:
        odd_chars = _exceeds_threshold(
            found["chars"], limits.char_distance, limits.char_noise, chars
        )
        odd_words = _exceeds_threshold(
            found["words"], limits.word_distance, limits.word_noise, words
        )
        return make_struct(
            base_failed=_fails_base_rules(limits),
            char_distance=found["chars"],
            word_distance=found["words"],
            kept=~(_fails_base_rules(limits) | odd_chars | odd_words),
        )

    chars = _array_sum(col("char_counts"))
    words = _array_sum(col("word_counts"))
    has_words = isnull(lang) | col(lang).isin(*references)
    char_shares, word_shares = (
        [each[at] for each in references.values()] for at in range(2)
    )
    distances = make_struct(
        chars=distance("char_counts", char_shares, chars >= limits.min_chars_judged),
        words=distance(
            "word_counts", word_shares, has_words & (words >= limits.min_words_judged)
        ),
    )
    return with_struct_fields(profiles, let(distances, verdict))


def jensen_shannon_distance(counts: Column, shares: Sequence[float]) -> Column:
    """The distance, in base 2, between a histogram and reference shares; null if it is empty."""

    def term(p: Column, q: Column) -> Column:
        return when(p > 0, p * ln(2 * p / (p + q))).otherwise(0.0)

    def to_shares(own: Column) -> Column:
        terms = zip_with(
            own, _double_array_literal(shares), lambda p, q: term(p, q) + term(q, p)
        )
        return sqrt(F.abs(_array_sum(terms)) / (2 * math.log(2)))

    return let(_normalize_counts(counts), to_shares)


def _evaluate_quality(
    rows: DataFrame, limits: QualityThresholds, common_words: Mapping
) -> DataFrame:
    profiles = materialize(
        profile_texts(rows, common_words).drop("text"), "text-profiles"
    )
    return evaluate_profiles(
        profiles, fit_references(profiles, list(common_words), limits), limits
    )


def _fails_base_rules(limits: QualityThresholds) -> Column:
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < limits.min_words) | repetitive


def _exceeds_threshold(
    distance: Column, limit: float, noise: float, items: Column
) -> Column:
    return coalesce(distance**2 > limit**2 + try_divide(lit(noise), items), lit(False))


def _count_matching_chars(text: Column, members: str) -> Column:
    return length(regexp_replace(text, f"[^{members}]+", ""))


def _repeated_words(words: Column) -> Column:
    """Sorting the windows by hash brings equal ones together. Texts without any are spared that."""

    def window(entry: Column) -> Column:
        # Inside a lambda, `slice` would copy all words for every window.
        return array(
            *(get(words, entry["start"] + step) for step in range(_REPEAT_WINDOW))
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before, after = (
                (other["hash"] == entry["hash"]) & (window(other) == window(entry))
                for other in (get(ordered, at - 1), get(ordered, at + 1))
            )
            return before | after

        return sort_array(F.filter(ordered, has_twin)["start"])

    def words_covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, at: get(starts, at + 1) - start)
        return aggregate(
            gaps, lit(0), lambda n, gap: n + least(gap, lit(_REPEAT_WINDOW))
        )

    def count(hashes: Column) -> Column:
        ordered = sort_array(
            transform(hashes, lambda one, at: make_struct(hash=one, start=at))
        )
        covered = let(let(ordered, repeated_starts), words_covered)
        return when(F.size(array_distinct(hashes)) < F.size(hashes), covered).otherwise(
            0
        )

    def doubled(hashes: Column, width: int) -> Column:
        """From the hashes of all windows of `width` words, those of the windows twice as wide."""
        count = greatest(F.size(hashes) - width, lit(0))
        halves = F.slice(hashes, 1, count), F.slice(hashes, width + 1, count)
        return zip_with(*halves, lambda left, right: xxhash64(left, right))

    fours = let(doubled(words, 1), lambda twos: doubled(twos, 2))
    return let(let(fours, lambda bound: doubled(bound, 4)), count)


def _word_counts(words: Column, vocabulary: list[str]) -> Column:
    """A common word counts when capitalized too, and before a full stop or comma."""
    cased = [*vocabulary, *map(str.title, vocabulary)]
    forms = [word + ending for word in cased for ending in ("", ".", ",")]

    def histogram(common: Column) -> Column:
        listed = split(lit(" ".join(vocabulary)), " ")
        size = F.size(common)
        return transform(listed, lambda word: size - F.size(array_remove(common, word)))

    common = F.filter(words, lambda word: word.isin(forms))
    plain = transform(common, lambda word: lower(rtrim(word, lit(".,"))))
    return _append_remainder(let(plain, histogram), F.size(words))


def _mean_distributions(
    profiles: DataFrame, lang: str
) -> dict[str, ReferenceDistribution]:
    """Shares are summed as integers, so the result doesn't depend on the order of the rows."""
    histograms = array(
        _normalize_counts(col("char_counts")), _normalize_counts(col("word_counts"))
    )
    sums = (
        profiles.select(lang, posexplode(histograms))
        .toDF("lang", "histogram", "shares")
        .select("lang", "histogram", posexplode("shares").alias("bin", "share"))
        .groupBy("lang", "histogram", "bin")
        .agg(F.sum(floor(col("share") * _FIXED_POINT_SCALE)))
    )
    parts: dict[str, tuple[list[int], list[int]]] = {}
    for language, histogram, _, total in sorted(
        sums.collect(), key=lambda row: row[:3]
    ):
        parts.setdefault(language, ([], []))[histogram].append(total or 0)
    return {
        language: ReferenceDistribution(
            *([part / max(sum(bins), 1) for part in bins] for bins in both)
        )
        for language, both in parts.items()
    }


def _double_array_literal(values: Sequence[float]) -> Column:
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts, lambda some: array_append(some, (total - _array_sum(some)).cast("int"))
    )
