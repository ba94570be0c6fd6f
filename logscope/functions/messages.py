"""Log message parsing: templates, stack traces, numeric fields, and task and lock events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
)

WILDCARD = "<*>"

_WORD_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
_EXCEPTION_LINE = r"\n(?:Caused by: )?([A-Za-z0-9_$.]*(?:Exception|Error))(?=[:\n]|\z)"
_FRAME_LINE = r"\n[ \t]++at ([^ (\n]++)\("
_NUMERIC_FIELD = r"(?<![^ ])[A-Za-z_]++=[0-9]{1,9}+(?![^ ])"

# Patterns for task, wait and lock events. Each must match the entire message.
TASK_BEGIN = r"\Abegin task=([A-Za-z0-9]+)(?: parent=([A-Za-z0-9]+))?\z"
TASK_END = r"\Aend task=([A-Za-z0-9]+) status=([A-Za-z0-9]+)\z"
TASK_WAIT = r"\Atask=([A-Za-z0-9]+) waits for task=([A-Za-z0-9]+)\z"
LOCK_EVENT = r"\Alock ([A-Za-z0-9-]+) (acquired|released)\z"
LOCK_WAIT_EVENT = r"\Alock ([A-Za-z0-9-]+) (requested|acquired|refused)\z"


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes so that messages differing only in quoting compare equal."""
    return replace(text, lit('"'), lit(""))


def headline(message: Column | str = "message") -> Column:
    """Return the first line of a message, dropping any stack trace or dump."""
    return substring_index(message, "\n", 1)


def mask_variables(text: Column | str) -> Column:
    """Replace every ASCII word containing a digit, such as a count or an ID, with a wildcard."""
    return regexp_replace(text, _WORD_WITH_DIGIT, WILDCARD)


def exception_chain(message: Column | str = "message") -> Column:
    """Extract the exception types in a stack trace, from the outermost to the root cause."""
    return regexp_extract_all(message, lit(_EXCEPTION_LINE), 1)


def stack_frames(message: Column | str = "message") -> Column:
    """Extract the methods from a stack trace's `at ...` lines, keeping order and duplicates."""
    return regexp_extract_all(message, lit(_FRAME_LINE), 1)


def numeric_fields(text: Column | str) -> Column:
    """Extract space-delimited key-value pairs of the form `name=123`."""
    return regexp_extract_all(text, lit(_NUMERIC_FIELD), 0)


def extract_group(pattern: str, group: int) -> Column:
    """Extract a capture group from `message`, or null if the group is unmatched or empty."""
    return nullif(regexp_extract("message", pattern, group), lit(""))
