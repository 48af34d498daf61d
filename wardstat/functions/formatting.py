"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed_point_sql(number: str, decimals: int | str) -> str:
    return f"IF({number} IS NULL, NULL, format_string('%.' || ({decimals}) || 'f', {number}))"


def format_thousands(count: str) -> Column:
    """Format a count with a dot as the thousands separator: ``1.234``."""
    return F.expr(f"translate(format_number({count}, 0), ',', '.')")


def format_fixed_point(number: str, decimals: int) -> Column:
    """Format a double to a fixed number of decimal places, rounding half up."""
    return F.expr(_fixed_point_sql(number, decimals))


def format_count_with_percent(count: str, pct: str) -> Column:
    """Format the count and percentage of a category: ``412 (57.5)``."""
    return F.expr(
        f"concat({count}, coalesce(concat(' (', {_fixed_point_sql(pct, 1)}, ')'), ''))"
    )


def format_median_with_quartiles(
    median: str, q1: str, q3: str, decimals: int | str
) -> Column:
    """Format a median and quartiles: ``68 [54,80]``. ``decimals`` is an integer or a column name."""
    median_sql, q1_sql, q3_sql = (
        _fixed_point_sql(number, decimals) for number in (median, q1, q3)
    )
    return F.expr(f"concat({median_sql}, ' [', {q1_sql}, ',', {q3_sql}, ']')")


def format_p_value(p_value: str) -> Column:
    """Format a p-value to three decimal places, or as ``<0.001``."""
    return F.expr(f"IF({p_value} < 0.001D, '<0.001', {_fixed_point_sql(p_value, 3)})")
