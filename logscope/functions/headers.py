"""Parsing and validation of the header line that starts a log entry.

    [04-01-25 10:00:01:250 IST] [main] [10.0.0.1] [a1] ERROR app.Db:77 - failed
    date      time         zone thread ip         account    tail

Fields are parsed by position: the line is split on its first six spaces, and the brackets are not
validated. As a result, a level that isn't padded to five characters drops the first letter of the
class name, and a space in a thread name shifts the later fields. The parse quality report counts
such entries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    instr,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_like,
    size,
    split,
    startswith,
    substr,
    substring,
    substring_index,
    when,
)

from logscope.functions.messages import strip_quotes

HEADER_FIELDS = (
    "ts_text",
    "zone_name",
    "thread",
    "ip",
    "account_id",
    "log_level",
    "class_name",
    "class_line",
    "message",
)

# Header format.
_HEADER_PREFIX = "["
_HEADER_PART_COUNT = 7
_LEVEL_WIDTH = 5
_MESSAGE_SEPARATOR = " - "
_HEADER_PATTERN = (
    r"(?s)\A\[[^ ]*+ [^ ]*+ [^ ]++ [^ ]{2,}+ [^ ]{2,}+ [^ ]{2,}+ (?=[^:]{6,}+:).*? - "
)

# Matches a field, excluding leading and trailing spaces and ASCII control characters.
_TRIM_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"


def is_header(line: Column | str = "line_text") -> Column:
    """Check whether a line has every header field. The timestamp value is not validated."""
    return ~is_free_text(line) & regexp_like(line, lit(_HEADER_PATTERN))


def is_free_text(line: Column | str = "line_text") -> Column:
    """Check whether a line lacks the header prefix and can therefore be a continuation line."""
    return ~startswith(line, lit(_HEADER_PREFIX))


def is_malformed(line: Column | str = "line_text") -> Column:
    """Check whether a line has the header prefix but doesn't match the header format."""
    return ~is_free_text(line) & ~regexp_like(line, lit(_HEADER_PATTERN))


def split_header(line: Column | str = "line_text") -> Column:
    """Split a line on its first six spaces, keeping empty parts."""
    return split(line, " ", _HEADER_PART_COUNT)


def rejection_reason(parts: Column | str) -> Column:
    """Return the first validation rule that a split header fails, or null if it is valid."""
    zone, thread, ip, account, tail = (
        get(parts, index) for index in range(2, _HEADER_PART_COUNT)
    )
    min_bracketed_length = least(length(thread), length(ip), length(account))
    colon_pos = instr(tail, ":")
    return (
        when(size(parts) < _HEADER_PART_COUNT, "too_few_fields")
        .when((zone == "") | (min_bracketed_length < 2), "short_field")
        .when(colon_pos == 0, "no_colon")
        .when(colon_pos <= _LEVEL_WIDTH + 1, "early_colon")
        .when(~tail.contains(_MESSAGE_SEPARATOR), "no_separator")
    )


def header_fields(parts: Column | str) -> dict[str, Column]:
    """Extract the nine string fields from the parts of a valid header."""
    date, time, zone, thread, ip, account, tail = (
        get(parts, i) for i in range(_HEADER_PART_COUNT)
    )
    before_colon = substring_index(tail, ":", 1)
    return {
        "ts_text": concat(substr(date, lit(2)), lit(" "), time),
        "zone_name": left(zone, length(zone) - 1),
        "thread": _strip_brackets(thread),
        "ip": _strip_brackets(ip),
        "account_id": _strip_brackets(account),
        "log_level": _trim(substring(tail, 1, _LEVEL_WIDTH)),
        "class_name": _trim(substr(before_colon, lit(_LEVEL_WIDTH + 2))),
        "class_line": _trim(
            substring_index(_substring_after(tail, ":"), _MESSAGE_SEPARATOR, 1)
        ),
        "message": strip_quotes(_substring_after(tail, _MESSAGE_SEPARATOR)),
    }


def _substring_after(text: Column, delimiter: str) -> Column:
    return substr(text, instr(text, delimiter) + len(delimiter))


def _strip_brackets(part: Column) -> Column:
    return substr(part, lit(2), length(part) - 2)


def _trim(text: Column) -> Column:
    return regexp_extract(text, _TRIM_PATTERN, 0)
