"""Spark SQL expression builders.

Each takes column names or other SQL expressions and returns a SQL string for ``selectExpr``, ``where``
or ``F.expr``. A string needs a single JVM call, whereas a ``Column`` tree needs several per node.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in ``agg``."""
    return [F.expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_string_list(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quoted, values))


def set_fingerprint(member: str) -> str:
    """Build an aggregate that fingerprints a set of distinct members by its size and a 128-bit hash."""
    return f"struct(count(*) AS size, bit_xor(xxhash64(1, {member})) AS high, bit_xor(xxhash64(2, {member})) AS low)"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a pushdown barrier so that downstream filters don't re-evaluate it."""
    return f"explode(array({expression}))"
