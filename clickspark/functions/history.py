"""Behaviour histories: comma-joined id strings to fixed-length id arrays.

A history string holds earlier item (or category) ids, oldest first.  Models
read the most recent ``L`` of them, left-padded with the padding id 0, plus the
number of real entries.  All steps are built-in array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickspark.functions.text import as_column
from clickspark.spec import HISTORY_LENGTH


def _is_empty(text: Column) -> Column:
    trimmed = F.trim(text)
    return text.isNull() | (trimmed == F.lit("")) | (trimmed == F.lit("0"))


def history_ids(col: Column | str) -> Column:
    """All ids of a history string as array<bigint>, oldest first.

    Tokens are split on commas and trimmed.  NULL, '' and '0' mean an empty
    history.  A token that is not an integer fails the job (ANSI cast).
    """
    text = as_column(col)
    tokens = F.split(F.trim(text), r"\s*,\s*")
    ids = F.transform(tokens, lambda t: F.trim(t).cast("bigint"))
    return F.when(_is_empty(text), F.array().cast("array<bigint>")).otherwise(ids)


def history_pad(col: Column | str, length: int = HISTORY_LENGTH) -> Column:
    """The last ``length`` ids, left-padded with 0 to exactly ``length``."""
    padded = F.concat(F.array_repeat(F.lit(0).cast("bigint"), length), history_ids(col))
    return F.slice(padded, -length, length)


def history_length(col: Column | str, length: int = HISTORY_LENGTH) -> Column:
    """Number of real ids, capped at ``length``; 0 for NULL, '' and '0'."""
    return F.least(F.size(history_ids(col)), F.lit(length)).cast("int")
