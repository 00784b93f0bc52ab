"""Array and vector helpers: packing, concatenation, one-hot and list lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickspark.functions.text import as_column


def pack_columns(cols: Sequence[Column | str], element_type: str = "double") -> Column:
    """Scalars to one array in the given order."""
    return F.array(*[as_column(c).cast(element_type) for c in cols])


def concat_arrays(cols: Sequence[Column | str]) -> Column:
    """Arrays concatenated in order (NULL in gives NULL)."""
    return F.concat(*[as_column(c) for c in cols])


def _literal_array(values: Sequence) -> Column:
    return F.array(*[F.lit(v) for v in values])


def list_position(col: Column | str, values: Sequence) -> Column:
    """0-based position of the value in a fixed list; -1 when absent or NULL."""
    pos = F.array_position(_literal_array(values), as_column(col)) - F.lit(1)
    return F.coalesce(pos, F.lit(-1)).cast("int")


def onehot_by_value(col: Column | str, values: Sequence, element_type: str = "float") -> Column:
    """0/1 array against a fixed value list; all zeros when absent or NULL."""
    c = as_column(col)
    return F.transform(_literal_array(values),
                       lambda v: F.when(v == c, F.lit(1.0)).otherwise(F.lit(0.0)).cast(element_type))


def onehot_by_index(col: Column | str, dim: int, begin_index: int = 0,
                    element_type: str = "float") -> Column:
    """One-hot array of length ``dim`` with 1 at ``col - begin_index``.

    An id outside ``[begin_index, begin_index + dim)`` or NULL fails the job.
    """
    pos = as_column(col).cast("bigint") - F.lit(begin_index)
    onehot = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(dim - 1).cast("bigint")),
                         lambda k: F.when(k == pos, F.lit(1.0)).otherwise(F.lit(0.0)).cast(element_type))
    bad = pos.isNull() | (pos < 0) | (pos >= dim)
    message = F.concat(F.lit(f"one-hot index outside [{begin_index}, {begin_index + dim}): "),
                       F.coalesce(as_column(col).cast("string"), F.lit("NULL")))
    return F.when(bad, F.raise_error(message).cast(f"array<{element_type}>")).otherwise(onehot)


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def array_to_vector(col: Column | str) -> Column:
    """array<double> to an MLlib dense vector."""
    from pyspark.ml.functions import array_to_vector as to_vector

    return to_vector(as_column(col))


def vector_to_columns(df, col: str, names: Sequence[str], element_type: str = "double"):
    """One named column per vector element (dense or sparse vectors)."""
    from pyspark.ml.functions import vector_to_array

    values = vector_to_array(F.col(col))
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, *[F.get(values, i).cast(element_type).alias(n) for i, n in enumerate(names)])


def assemble_vector(df, cols: Sequence[str], out: str = "features"):
    """Columns to one vector in field order (MLlib's assembler; may yield sparse vectors)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)
