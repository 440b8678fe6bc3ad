"""Column expressions for splitting and trimming strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"(?:\r\n|\r|\n)"

# Every character up to and including the space, which is what the JVM's String.trim removes.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def split_lines(text: Column) -> Column:
    """Split text into lines. As with a line reader, a trailing newline adds no empty line."""
    trimmed = F.regexp_replace(text, LINE_END + r"\z", "")
    return F.when(text == "", F.array()).otherwise(F.split(trimmed, LINE_END))


def split_words(line: Column) -> Column:
    """Split a line on single spaces, matching the JVM's ``split(" ")``.

    Empty tokens are kept, except trailing ones. An empty line yields one empty token, and a line
    of only spaces yields none.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )


def error_headline(text: Column) -> Column:
    """Return the trimmed first line of an error message."""
    return trim_blanks(F.substring_index(text, "\n", 1))


def error_traceback(text: Column) -> Column:
    """Return all lines of an error message after the first, preserving line endings."""
    return F.regexp_extract_all(text, F.lit(r"(?<=\n)(?:[^\n]*+\n|[^\n]++)"), 0)


def substring_before_last(text: Column, separator: str) -> Column:
    """Return the substring before the last ``separator``; null if the separator is not found."""
    suffix_length = F.length(F.substring_index(text, separator, -1)) + len(separator)
    return F.when(
        text.contains(separator), F.left(text, F.length(text) - suffix_length)
    )


def lower_hex(data: Column) -> Column:
    return F.lower(F.hex(data))


def unchunked_base64(text: Column) -> Column:
    """Encode as padded, single-line Base64. Spark's ``base64`` wraps lines at 76 characters."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"), F.lit(""))
