"""Missing-value handling: fill with the sentinel, zero it, or impute a mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions.text import as_column
from clickspark.spec import SENTINEL

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def fill_value(col: Column | str, dtype: T.DataType, sentinel: float = SENTINEL) -> Column:
    """NULL (and NaN for floating types) become the sentinel.

    Narrow integer types are widened to bigint first so that the sentinel fits.
    """
    c = as_column(col)
    if isinstance(dtype, _FRACTIONAL):
        return F.when(c.isNull() | F.isnan(c), F.lit(float(sentinel)).cast(dtype)).otherwise(c)
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return F.coalesce(c.cast("bigint"), F.lit(int(sentinel)).cast("bigint"))
    if isinstance(dtype, _INTEGRAL):
        return F.coalesce(c, F.lit(int(sentinel)).cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.coalesce(c, F.lit(sentinel).cast(dtype))
    return c


def fill_missing(df: DataFrame, columns: list[str] | None = None,
                 sentinel: float = SENTINEL) -> DataFrame:
    """Replace NULL and NaN by the sentinel in numeric columns, in one projection.

    Text and boolean columns are left alone and may stay NULL.  ``columns``
    restricts the fill to a subset; by default every numeric column is filled.
    """
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        numeric = isinstance(field.dataType, _INTEGRAL + _FRACTIONAL + (T.DecimalType,))
        if numeric and (wanted is None or field.name in wanted):
            out.append(fill_value(F.col(field.name), field.dataType, sentinel).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def sentinel_to_zero(col: Column | str, sentinel: float = SENTINEL) -> Column:
    """The sentinel becomes 0.0; every other value is kept as a double."""
    c = as_column(col).cast("double")
    return F.when(c == F.lit(float(sentinel)), F.lit(0.0)).otherwise(c)


def impute(col: Column | str, value: float | None, sentinel: float = SENTINEL) -> Column:
    """The sentinel becomes ``value`` (a fitted mean); other values are kept."""
    c = as_column(col).cast("double")
    return F.when(c == F.lit(float(sentinel)), F.lit(value).cast("double")).otherwise(c)


def is_valid_number(col: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = as_column(col)
    return c.isNotNull() & ~F.isnan(c.cast("double"))
