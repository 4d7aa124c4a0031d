"""Column-level cleaning helpers used by the marts and offered to report authors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.functions.text import recode, strip_whitespace, to_integer


def select_positions(df: DataFrame, *positions: int | range) -> DataFrame:
    """Keep columns by 1-based position; a ``range`` keeps a span (end inclusive, as R's ``j:k``)."""
    names = []
    for p in positions:
        if isinstance(p, range):
            names.extend(df.columns[i - 1] for i in range(p.start, p.stop + 1))
        else:
            names.append(df.columns[p - 1])
    return df.select(*names)


def map_columns(df: DataFrame, fn: Callable[[Column], Column], columns: Sequence[str] | None = None,
                of_type: type[T.DataType] | None = None) -> DataFrame:
    """Apply ``fn`` to the chosen columns (by name, or all columns of a type), keeping order."""
    chosen = set(columns or [])
    if of_type is not None:
        chosen |= {f.name for f in df.schema.fields if isinstance(f.dataType, of_type)}
    return df.withColumns({c: fn(F.col(c)) for c in df.columns if c in chosen})


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove every ASCII whitespace character from the named string columns."""
    return map_columns(df, strip_whitespace, columns)


def recode_column(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact matches in one column, leaving other values alone."""
    return df.withColumn(column, recode(column, mapping))


def cast_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to integer the forgiving way: '3.7' -> 3 and bad text -> NULL."""
    return map_columns(df, to_integer, columns)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULL (and NaN in doubles) in the named columns only."""
    return df.fillna(dict(values))


def relabel_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the columns display names by position."""
    return df.toDF(*names)
