"""Text forms of feature values, shared by vocabularies, hashing and crosses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def value_text(col: Column | str, null_text: str | None = None) -> Column:
    """String form of a value: integers in decimal, text unchanged.

    NULL stays NULL unless ``null_text`` is given.
    """
    text = as_column(col).cast("string")
    if null_text is None:
        return text
    return F.coalesce(text, F.lit(null_text))


def decimal_number(text: Column) -> Column:
    """A decimal number such as ``-1.5`` or ``2e-3`` as a double; NULL for any other text.

    A plain cast would also take type suffixes (``1d``) and hexadecimal forms.
    """
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
