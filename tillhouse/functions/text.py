"""String column helpers for codes and names."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, upper, when

# Company codes and month names have three letters, so they expand to eight case variants.
_MAX_CASE_EXPANSION_LENGTH = 3


def equals_ignore_case(column: str, code: str) -> Column:
    """Check whether ``column`` equals ``code``, ignoring case.

    A predicate on ``upper(column)`` cannot be pushed down to Parquet, but an IN list of case variants can,
    which enables row group skipping.
    """
    if len(code) > _MAX_CASE_EXPANSION_LENGTH:
        return upper(column) == code.upper()
    return col(column).isin(
        sorted(
            {"".join(letters) for letters in product(*zip(code.upper(), code.lower()))}
        )
    )


def default_if_blank(text: Column, fallback: Column) -> Column:
    """Return ``text`` unchanged, or ``fallback`` if it is null, empty or all spaces."""
    return when(trim(text) != "", text).otherwise(fallback)


def yes_no_flag(condition: Column) -> Column:
    """Return ``'Y'`` if the condition is true, or ``'N'`` if it is false or null."""
    return when(condition, "Y").otherwise("N")
