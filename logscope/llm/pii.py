"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is validated, parsed into digits, passed through a keyed Feistel permutation, and
rendered in its original format. Pseudonyms therefore stay valid: card numbers pass the Luhn check,
IBANs pass the mod-97 check, and dates are real calendar dates. For a given key, equal values get
equal pseudonyms across documents regardless of formatting, and distinct values get distinct ones.
No lookup table or shuffle is needed.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from logscope.llm.columns import let, make_struct, with_struct_fields
from logscope.llm.feistel import permute

# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Supported date formats and their regexes. An ambiguous date uses the first format that parses.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "MM-dd-yyyy": r"\d\d-\d\d-\d{4}",
    "dd-MM-yyyy": r"\d\d-\d\d-\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} \d{{4}}",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# One- and two-digit country calling codes; all others have three digits.
_SHORT_CODES = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_CALLING_CODE = rf"^(?:\+(?:{_SHORT_CODES}|\d\d\d)|1[ -])?"


class _PiiType(NamedTuple):
    """A PII regex, parser and formatter. `read` returns `digits` and `radices`, or null if invalid."""

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Add `pseudonymized`, the full text with its PII replaced, and `pii_kinds`.

    `pii_kinds` lists the type of each replaced value in order of appearance: `email` (local part
    only), `iban`, `card`, `ssn`, `ip`, `date` (1900 to 2099) or `phone`. Matches that fail
    validation are left unchanged. Null text stays null and has no PII types; duplicate rows are
    preserved. As with any permutation, a value maps to itself with probability about 1/domain size.

    Args:
        key: The secret key. Anyone who has it can reverse the pseudonyms, and it appears in query
            plans unless redacted by `spark.sql.redaction.string.regex`.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    pattern = (
        r"(?<![\w+])(?:"
        + "|".join(pii_type.pattern for pii_type in PII_TYPES.values())
        + ")"
    )
    prefiltered_text = when(col(text).rlike("[0123456789@]"), col(text)).otherwise("")
    matches = regexp_extract_all(prefiltered_text, lit(pattern), 0)

    def build_result(replacements: Column) -> Column:
        replaced_text = _replace_symbols(col(text), replacements["value"], pattern)
        output_text = when(size(replacements) > 0, replaced_text).otherwise(col(text))
        return make_struct(
            pseudonymized=output_text, pii_kinds=array_compact(replacements["kind"])
        )

    return with_struct_fields(
        docs,
        let(
            transform(matches, lambda value: _pseudonymize_value(value, key)),
            build_result,
        ),
    )


def _pseudonymize_value(value: Column, key: str) -> Column:
    """Return the pseudonym (`value`) and PII type (`kind`), or the original and null if invalid."""

    def dispatch_by_type(
        type_name: Column, build_expr: Callable[[_PiiType], Column]
    ) -> Column:
        return coalesce(
            *(
                when(type_name == name, build_expr(pii_type))
                for name, pii_type in PII_TYPES.items()
            )
        )

    def build_replacement(type_name: Column, parsed: Column) -> Column:
        digits = permute(parsed["digits"], parsed["radices"], key, type_name)
        pseudonym = let(
            digits,
            lambda permuted: dispatch_by_type(
                type_name, lambda pii_type: pii_type.write(value, permuted)
            ),
        )
        unchanged = make_struct(value=value, kind=lit(None).cast("string"))
        return when(parsed.isNull(), unchanged).otherwise(
            make_struct(value=pseudonym, kind=type_name)
        )

    def parse_and_replace(type_name: Column) -> Column:
        return let(
            dispatch_by_type(type_name, lambda pii_type: pii_type.read(value)),
            lambda parsed: build_replacement(type_name, parsed),
        )

    type_matches = [
        when(value.rlike(f"^(?:{pii_type.pattern})$"), name)
        for name, pii_type in PII_TYPES.items()
    ]
    return let(coalesce(*type_matches), parse_and_replace)


def _mixed_radix_struct(digits: Column, radices: Column) -> Column:
    return make_struct(
        digits=digits.cast("array<bigint>"), radices=radices.cast("array<bigint>")
    )


def _base10_struct(digits: Column) -> Column:
    return _mixed_radix_struct(digits, array_repeat(lit(10), size(digits)))


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<bigint>")


def _replace_symbols(value: Column, symbols: Column, pattern: str = r"\d") -> Column:
    """Replace each match of `pattern` in `value` with the corresponding element of `symbols`."""
    segments = zip_with(
        split(value, pattern), symbols, lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


def _luhn_sum(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            get(doubled, digit.cast("int"))
        ),
    )
    return aggregate(terms, lit(0).cast("bigint"), lambda total, term: total + term)


def _parse_card(value: Column) -> Column:
    """Parse the inner digits; the network digit (2 to 6) is preserved and the check digit recomputed."""
    digits = _extract_digits(value)
    is_valid = digits[0].between(2, 6) & (_luhn_sum(digits) % 10 == 0)
    return when(is_valid, _base10_struct(F.slice(digits, 2, size(digits) - 2)))


def _format_card(value: Column, digits: Column) -> Column:
    payload = array_prepend(digits, _extract_digits(value)[0])
    check_digit = pmod(
        -_luhn_sum(array_append(payload, lit(0).cast("bigint"))), lit(10)
    )
    return _replace_symbols(value, array_append(payload, check_digit))


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(
        regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder
    )


def _parse_iban(value: Column) -> Column:
    return when(
        _iban_remainder(value) == 1,
        _base10_struct(_extract_digits(substr(value, lit(5)))),
    )


def _format_iban(value: Column, digits: Column) -> Column:
    country = left(value, lit(2))
    account = _replace_symbols(substr(value, lit(5)), digits)
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return concat(country, format_string("%02d", check_digits), account)


def _parse_ssn(value: Column) -> Column:
    """Parse an SSN. All parts must be nonzero, and the area must be below 900 and not 666."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(is_valid, _mixed_radix_struct(ranks, lit([898, 99, 9999])))


def _format_ssn(_: Column, ranks: Column) -> Column:
    area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)


def _parse_ip(value: Column) -> Column:
    """Rank each octet among those with the same number of digits, to preserve its length."""
    octets = split(value, r"\.")
    ranks = transform(
        octets, lambda octet: octet.cast("int") - _select_by_length(octet, 0, 10, 100)
    )
    return _mixed_radix_struct(
        ranks, transform(octets, lambda octet: _select_by_length(octet, 10, 90, 156))
    )


def _format_ip(value: Column, ranks: Column) -> Column:
    original_octets = split(value, r"\.")
    octets = zip_with(
        original_octets,
        ranks,
        lambda octet, rank: rank + _select_by_length(octet, 0, 10, 100),
    )
    return array_join(octets.cast("array<string>"), ".")


def _select_by_length(octet: Column, *choices: int) -> Column:
    return element_at(lit(list(choices)), length(octet))


def _national_number(phone: Column) -> Column:
    return regexp_replace(phone, _CALLING_CODE, "")


def _parse_phone(value: Column) -> Column:
    return when(
        size(_extract_digits(value)).between(8, 15),
        _base10_struct(_extract_digits(_national_number(value))),
    )


def _format_phone(value: Column, digits: Column) -> Column:
    calling_code = regexp_extract(value, _CALLING_CODE, 0)
    return concat(calling_code, _replace_symbols(_national_number(value), digits))


def _parse_date_by_layout(value: Column) -> dict[str, Column]:
    return {
        layout: when(value.rlike(f"^{pattern}$"), try_to_date(value, layout))
        for layout, pattern in _DATE_LAYOUTS.items()
    }


def _parse_date(value: Column) -> Column:
    high_radix, low_radix = _DAY_RADICES

    def to_mixed_radix(day_offset: Column) -> Column:
        digits = _mixed_radix_struct(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
        )
        return when(day_offset.between(0, high_radix * low_radix - 1), digits)

    return let(
        datediff(coalesce(*_parse_date_by_layout(value).values()), lit(_FIRST_DAY)),
        to_mixed_radix,
    )


def _format_date(value: Column, digits: Column) -> Column:
    new_date = date_add(
        lit(_FIRST_DAY), (digits[0] * _DAY_RADICES[1] + digits[1]).cast("int")
    )
    formatted = [
        when(parsed.isNotNull(), date_format(new_date, layout))
        for layout, parsed in _parse_date_by_layout(value).items()
    ]
    return coalesce(*formatted)


def _local_part_codes(address: Column) -> Column:
    local_part = substring_index(address, "@", 1)
    return transform(
        regexp_extract_all(local_part, lit("[A-Za-z0-9]"), 0), lambda c: F.ascii(c)
    )


def _char_class_start(code: Column) -> Column:
    return coalesce(
        *(when(code >= ord(first_char), ord(first_char)) for first_char in "aA0")
    )


def _parse_email(value: Column) -> Column:
    codes = _local_part_codes(value)
    radices = transform(codes, lambda code: when(code <= ord("9"), 10).otherwise(26))
    return _mixed_radix_struct(
        transform(codes, lambda code: code - _char_class_start(code)), radices
    )


def _format_email(value: Column, digits: Column) -> Column:
    symbols = zip_with(
        _local_part_codes(value), digits, lambda c, d: char(_char_class_start(c) + d)
    )
    local_part = _replace_symbols(
        substring_index(value, "@", 1), symbols, "[A-Za-z0-9]"
    )
    return concat_ws("@", local_part, substring_index(value, "@", -1))


# Listed in order of match precedence. All quantifiers are bounded, so scans run in linear time.
PII_TYPES = {
    "email": _PiiType(
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,16}[A-Za-z]{2,63}",
        _parse_email,
        _format_email,
    ),
    "iban": _PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)\b",
        _parse_iban,
        _format_iban,
    ),
    "card": _PiiType(
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})\b",
        _parse_card,
        _format_card,
    ),
    "ssn": _PiiType(r"\d{3}-\d\d-\d{4}\b", _parse_ssn, _format_ssn),
    "ip": _PiiType(
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}\b(?!\.\d)", _parse_ip, _format_ip
    ),
    "date": _PiiType(
        rf"(?:{'|'.join(_DATE_LAYOUTS.values())})(?!\d)", _parse_date, _format_date
    ),
    "phone": _PiiType(
        r"(?:(?:\+1[ .-]?|1[ -])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,13})\b",
        _parse_phone,
        _format_phone,
    ),
}
