"""Text parsing that follows the JVM's ``String`` rules.

The raw export formats are defined by JVM parsing with ``String.split``,
``String.trim`` and ``Integer.parseInt``.  Spark's own
``split``, ``trim`` and casts differ in small ways (trailing empty fields,
tabs, surrounding spaces), so these expressions close those gaps while
staying inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer field: an optional sign and ASCII digits, nothing else.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

# Characters that String.trim removes: U+0000 to U+0020 at either end.
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

_DELIMITER_PATTERNS = {"\t": "\t", ",": ",", " ": " "}


def _delimiter_pattern(delimiter: str) -> str:
    try:
        return _DELIMITER_PATTERNS[delimiter]
    except KeyError:
        raise ValueError(f"unsupported delimiter {delimiter!r}") from None


def jvm_split(line: Column, delimiter: str) -> Column:
    """Split ``line`` on a one-character delimiter as ``String.split`` does.

    Trailing empty fields are removed; a blank line gives one empty field and
    a line made only of delimiters gives no fields.  Leading and inner empty
    fields are kept.
    """
    pattern = _delimiter_pattern(delimiter)
    stripped = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def jvm_trim(text: Column) -> Column:
    """Remove characters up to U+0020 (tabs included) from both ends."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def valid_int32_text(text: Column) -> Column:
    """True when ``text`` is a sign and digits that fit a 32-bit int."""
    return F.coalesce(text.rlike(INT_TEXT_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def parse_int32(text: Column) -> Column:
    """The int value of ``text``, or null when it is not a valid integer field."""
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast("int"))


# A number field as Double.parseDouble reads it: decimal, with an exponent, NaN or Infinity.
DOUBLE_TEXT_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def parse_double(text: Column) -> Column:
    """The double value of ``text``, spaces around it ignored, or null when it is not a number."""
    trimmed = jvm_trim(text)
    return F.when(trimmed.rlike(DOUBLE_TEXT_PATTERN), trimmed.try_cast("double"))


def with_fields(lines: DataFrame, delimiter: str, column: str = "_fields") -> DataFrame:
    """Add the ``jvm_split`` fields of ``line`` as an array column, computed once per line.

    The split sits in a one-element generator, so the optimizer cannot inline it
    into every filter and projection that reads a field; without that barrier a
    validity check over several fields would split the line once per reference.
    """
    return lines.select("*", F.explode(F.array(jvm_split(F.col("line"), delimiter))).alias(column))
