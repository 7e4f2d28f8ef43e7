"""Helpers for building wide projections from SQL strings.

A model or a subscriber file has a hundred columns. Writing their expressions as SQL strings costs one
JVM call per column instead of one per operator, which keeps query planning fast.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Escape dollar signs because Spark substitutes ${...} even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | float | datetime | None) -> str:
    """Format a Python value as a SQL literal. Safe for strings taken from input data."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, int):
        return str(value)
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names taken from input data."""
    return f"`{column.replace('`', '``')}`"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    return f"struct({', '.join(f'{value} AS {quote_identifier(name)}' for name, value in fields.items())})"


def is_in(value: str, allowed: Iterable) -> str:
    in_list = ", ".join(map(literal, allowed))
    return f"{value} IN ({in_list})" if in_list else "false"


def lookup(key: str, mapping: Mapping[str, str | float]) -> str:
    """Look up a key in a small constant map, returning null if it is missing."""
    entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"map({entries})[{key}]" if entries else "NULL"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first matching (condition, result) pair."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def all_matches(cases: Iterable[tuple[str, str]]) -> str:
    """Build an array of the results of all matching (condition, result) pairs, in order."""
    return f"array_compact({array(f'if({condition}, {result}, NULL)' for condition, result in cases)})"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from SQL expressions keyed by output name."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions keyed by output name."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})
