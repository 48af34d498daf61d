"""Cleaning of manually entered text: whitespace, labels and numbers with a decimal comma."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.functions.sql import literal

# The code points that have the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ALL_DIGITS_PATTERN = r"^\p{N}++\z"


def _trim_sql(text: str) -> str:
    # Trimming by a character set is slow, so skip it for text that starts and ends in visible ASCII.
    last_byte = f"substring(binary({text}), -1)"
    is_trimmed = (
        f"{text} >= '!' AND {text} < '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
    )
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def trim_whitespace(text: str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.expr(_trim_sql(text))


def second_word(text: str) -> Column:
    """Split on single spaces and return the second token, or null if there is none."""
    return F.expr(f"get(split({text}, ' '), 1)")


def rewrite_label(text: str, pattern: str, replacement: str) -> Column:
    """Trim the text and replace every match of ``pattern``; ``$1`` refers to a capture group."""
    return F.expr(
        f"regexp_replace({_trim_sql(text)}, {literal(pattern)}, {literal(replacement)})"
    )


def is_all_digits(text: str) -> Column:
    """Check whether the text is non-empty and every character is a Unicode number."""
    return F.expr(f"coalesce({text} RLIKE {literal(_ALL_DIGITS_PATTERN)}, FALSE)")


def parse_decimal(text: str) -> Column:
    """Parse a number written with a decimal comma or point; return null for any other text.

    Stricter than a cast, which also accepts ``1d``, ``NaN`` and hexadecimal notation. An exponent
    beyond the range of a double overflows to infinity.
    """
    # Fast path: nearly all values start and end in a digit. Except for hexadecimal, the cast is exact for those.
    last_byte = f"substring(binary({text}), -1)"
    has_decimal_prefix = (
        f"({text} >= '0' AND {text} < '0X' OR {text} >= '1' AND {text} < ':')"
    )
    is_safe_to_cast = (
        f"{has_decimal_prefix} AND {last_byte} BETWEEN binary('0') AND binary('9')"
    )
    trimmed = f"btrim({text}, {literal(WHITE_SPACE)})"
    cleaned = f"CASE WHEN {is_safe_to_cast} THEN {text} WHEN {trimmed} RLIKE {literal(_NUMBER_PATTERN)} THEN {trimmed} END"
    return F.expr(f"try_cast(replace({cleaned}, ',', '.') AS DOUBLE)")


def valid_measurement_or_null(number: str) -> Column:
    """Return the number if it is a valid lab result (finite and non-negative), otherwise null."""
    return F.expr(
        f"IF({number} >= 0 AND {number} < double('inf'), abs({number}), NULL)"
    )
