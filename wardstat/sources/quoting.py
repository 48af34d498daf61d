"""Quote handling for a line of delimited text, parsed standalone or as the continuation of a quoted field.

Every method takes a SQL string expression and returns a SQL expression. A quote opens a quoted field only
at the start of the field, so a stray inch mark is literal. Inside a quoted field, quotes are escaped by doubling.
"""

from wardstat.functions.sql import literal

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


class QuotingRules:
    """SQL expression builders for parsing quoted fields with a given separator."""

    def __init__(self, separator: str):
        self.separator = separator
        self._mark = f"\\x{{{ord(separator):x}}}"
        self._whole_values = (
            f'\\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{self._mark}]*+{self._mark})*+'
        )

    @staticmethod
    def continuing(text_expr: str) -> str:
        """Prepend a quote so the text parses as the continuation of a quoted field."""
        return f"""('"' || {text_expr})"""

    def ends_inside(self, text_expr: str) -> str:
        """Check whether the text ends inside a quoted field."""
        return _has_quote_and_matches(
            text_expr, f'{self._whole_values}"{_QUOTED_TEXT_PATTERN}\\z'
        )

    def cannot_continue(self, text_expr: str) -> str:
        """Check whether the first unescaped quote is not at the end of a field, and so cannot close one."""
        return _has_quote_and_matches(
            text_expr, f'\\A{_QUOTED_TEXT_PATTERN}"(?!{self._mark}|\\r?\\z)'
        )

    def separators(self, text_expr: str, *, unclosed_is_text: bool = False) -> str:
        """Count the separators outside quoted fields."""
        quoted_pattern = literal(
            f'(?<![^{self._mark}])"{_QUOTED_TEXT_PATTERN}"'
            + ("" if unclosed_is_text else "?")
        )
        unquoted_expr = f"""IF(contains({text_expr}, '"'), regexp_replace({text_expr}, {quoted_pattern}, ''), {text_expr})"""
        return self.all_separators(unquoted_expr)

    def all_separators(self, text_expr: str) -> str:
        """Count all separators, including those inside quoted fields."""
        removed_bytes = f"octet_length({text_expr}) - octet_length(replace({text_expr}, {literal(self.separator)}, ''))"
        return f"int(({removed_bytes}) DIV {len(self.separator.encode())})"

    def with_unclosed_quote_as_text(self, text_expr: str) -> str:
        """Escape text matching ``ends_inside`` so that the unclosed quote and all later quotes parse as literals."""
        prefix = f"regexp_extract({text_expr}, {literal(self._whole_values)}, 0)"
        escaped = (
            f"""replace(substring({text_expr}, length({prefix}) + 1), '"', '""')"""
        )
        requoted = f"""replace({escaped}, {literal(self.separator)}, {literal(f'"{self.separator}"')})"""
        return f"""concat({prefix}, '"', {requoted}, '"')"""


def _has_quote_and_matches(text_expr: str, pattern: str) -> str:
    return f"""(contains({text_expr}, '"') AND {text_expr} RLIKE {literal(pattern)})"""
