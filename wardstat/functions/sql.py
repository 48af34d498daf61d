"""Quoting and escaping of identifiers and literals in Spark SQL expressions.

The tables here are wide, and one SQL expression costs a single call to the JVM where a chain of
``Column`` methods costs dozens. Operators therefore build most expressions as SQL strings.
"""

import datetime
import numbers
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python or NumPy value as a SQL literal; a sequence becomes an array."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return str(int(value))
    if isinstance(value, numbers.Real):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")
