"""Secret scanning for credentials in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's regex only runs
where one of its keywords starts, and a match is only reported if it passes the rule's validation,
such as the checksum that some tokens embed. This prefilter keeps non-matching rules cheap.
"""

import base64
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from logscope.llm.columns import text_or_empty

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_MIN_HEX_DIGITS = 24
_HEX_LOOKUP_TABLE = bytes(chr(byte) in "0123456789abcdef" for byte in range(256))
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Attributes:
        keywords: Lowercase prefixes that a match can start with. A rule without keywords is
            tried at the start of every long run of hexadecimal digits.
        pattern: Regex anchored at the start of the keyword. Non-ASCII characters appear as `?`.
        is_valid: Returns whether a match is a secret. An invalid match still suppresses this
            rule's matches inside its span.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


def _has_crc32_suffix(match: re.Match) -> bool:
    """Return whether the token ends in the base62-encoded CRC-32 of its random part."""
    checksum = 0
    for digit in match["checksum"]:
        checksum = checksum * 62 + _BASE62.index(digit)
    return checksum == zlib.crc32(match["random"].encode())


def _has_jwt_alg_header(match: re.Match) -> bool:
    header = match["header"]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")


_CHECKSUM_TOKEN_PATTERN = (
    r"(?P<random>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
)

# Secrets detected only by context or a generic pattern.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", (), r"[0-9a-f]+"),
)
# Secrets that follow a provider's published format.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rf"gh[pousr]_{_CHECKSUM_TOKEN_PATTERN}",
        _has_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), rf"npm_{_CHECKSUM_TOKEN_PATTERN}", _has_crc32_suffix),
    SecretRule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])(?P<header>eyJ[\w-]++)\.[\w-]++\.[\w-]++",
        _has_jwt_alg_header,
    ),
    SecretRule("slack", ("xoxb-", "xoxp-"), r"\bxox[bp]-\d{8,}+-[A-Za-z0-9-]{16,}"),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]{32,}+-----END \1-----",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    text: str = "text",
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every secret in the full text.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start,
    then by rule order. Each kind yields its leftmost non-overlapping matches; different kinds may
    overlap. A null or empty text has no spans. Every row, including duplicates, is scanned
    independently, without a shuffle.
    """

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        return pa.array([scanner.spans(value.as_py()) for value in texts], _SPANS_TYPE)

    return docs.withColumn("secrets", scan(text_or_empty(text)))


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._hex_rules = [
            rule_idx for rule_idx, rule in enumerate(rules) if not rule.keywords
        ]
        self._keywords = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords}:
            rule_indices = [
                rule_idx
                for rule_idx, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Encode each code point as one byte to preserve offsets.
        ascii_bytes = text.encode("ascii", "replace")
        text = ascii_bytes.decode()
        resume_at = [0] * len(self._rules)
        findings = []
        for start, rule_idx in sorted(
            [*self._keyword_hits(text), *self._hex_hits(ascii_bytes)]
        ):
            if start >= resume_at[rule_idx] and (
                match := self._patterns[rule_idx].match(text, start)
            ):
                resume_at[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    findings.append((self._rules[rule_idx].kind, start, match.end()))
        return findings

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        if len(self._keywords):
            for end_idx, (length, rule_indices) in self._keywords.iter(text.lower()):
                yield from (
                    (end_idx + 1 - length, rule_idx) for rule_idx in rule_indices
                )

    def _hex_hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield (start, rule index) for long hex runs, using substring search on a hex-digit mask."""
        hex_mask = b"\0" + ascii_bytes.translate(_HEX_LOOKUP_TABLE)
        run_prefix = b"\0" + b"\1" * _MIN_HEX_DIGITS
        start = hex_mask.find(run_prefix)
        while start >= 0:
            yield from ((start, rule_idx) for rule_idx in self._hex_rules)
            start = hex_mask.find(run_prefix, start + 1)
