"""Text column expressions: whitespace removal, recodes, R-style substrings and pastes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters (space, tab, LF, VT, FF, CR). U+00A0 and other Unicode
# spaces are deliberately not included: the report's cleaning leaves them in place.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"

# Exact-match recodes applied by the report before whitespace is stripped.
SERVICE_TYPE_RECODES = {"tire change": "Tire change", "oil service": "Oil service"}
FUEL_TYPE_RECODES = {"diesle": "Diesel", "Petol": "Petrol"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Delete every ASCII whitespace character anywhere in the text, inner ones too."""
    return F.regexp_replace(_col(c), ASCII_WHITESPACE, "")


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Replace values that equal a key exactly; every other value (and NULL) is kept."""
    x = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(x == F.lit(old), F.lit(new)) if expr is None
                else expr.when(x == F.lit(old), F.lit(new)))
    return x if expr is None else expr.otherwise(x)


def substring_between(c, start: int, stop: int) -> Column:
    """1-based slice with an inclusive end position, like R's ``substr(x, start, stop)``."""
    return F.substring(_col(c).cast("string"), start, stop - start + 1)


def paste(*cols, sep: str = " ") -> Column:
    """Join values with ``sep``, printing NULL as ``NA`` the way R's ``paste`` does."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def to_integer(c) -> Column:
    """Text or number to integer like R's ``as.integer``: '3.7' -> 3, bad text -> NULL."""
    return _col(c).try_cast("double").try_cast("int")


def month_label(month_name, year) -> Column:
    """Short month label such as ``Jan'21`` from the stored month name and the year."""
    return F.concat(substring_between(month_name, 1, 3), F.lit("'"), substring_between(year, 3, 4))
