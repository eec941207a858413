"""SQL expressions for strings."""

import string
from collections.abc import Iterable

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# A dollar sign is escaped because Spark expands ${...} in SQL text.
_LITERAL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})
_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


def literal(value: str) -> str:
    """Quote a Python string as a SQL literal."""
    return f"'{value.translate(_LITERAL_ESCAPES)}'"


def sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def trim_whitespace(text: str) -> str:
    """Trim Unicode whitespace from both ends of ``text``. ASCII spaces are trimmed first, which is much cheaper."""
    return f"btrim(trim({text}), {literal(WHITESPACE)})"


def split_lines(text: str) -> str:
    """Split ``text`` into an array of lines, dropping the LF or CRLF line endings."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def regex_fullmatch(text: str, pattern: str) -> str:
    """Check whether all of ``text``, including any trailing newline, matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def matches_glob(text: str, pattern: str) -> str:
    """Check whether ``text`` matches a glob pattern, where ``*`` matches any string and ``?`` one character."""
    return (
        "true"
        if pattern == "*"
        else f"({text} LIKE {literal(pattern.translate(_GLOB_TO_LIKE))})"
    )


def ends_with(text: str, *suffixes: str) -> str:
    """Check whether ``text`` ends with any of the literal suffixes."""
    return (
        "("
        + " OR ".join(f"endswith({text}, {literal(suffix)})" for suffix in suffixes)
        + ")"
    )


def strip_suffix(text: str, suffix: str) -> str:
    """Remove ``suffix`` from ``text``, which must end with it."""
    return f"left({text}, length({text}) - {len(suffix)})"


def is_ascii(text: str) -> str:
    """Check whether ``text`` contains only single-byte (ASCII) characters."""
    return f"(length({text}) = octet_length({text}))"


def ascii_upper(text: str) -> str:
    """Uppercase the ASCII letters in ``text``, leaving other characters unchanged."""
    uppercased = (
        f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    return f"if({text} RLIKE '[a-z]', {uppercased}, {text})"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def upper_case(text: str) -> str:
    """Uppercase ``text`` like ``upper``, but avoid loading the JVM's Unicode case tables for ASCII input."""
    return f"if({is_ascii(text)}, {ascii_upper(text)}, upper({text}))"
