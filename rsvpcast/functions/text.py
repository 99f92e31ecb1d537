"""Splitting of comma-separated lines.

Lines are split on every comma with empty fields kept; there is no quoting, so
a quoted comma splits like any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","
WORD_SEPARATOR = "|"


def split_fields(value: Column | str) -> Column:
    """All comma-separated fields of a line, empty ones included; NULL stays NULL."""
    return F.split(F.col(value) if isinstance(value, str) else value, SEPARATOR, -1)


def field_count(fields: Column) -> Column:
    """Number of fields, NULL for a NULL line."""
    return F.when(fields.isNotNull(), F.size(fields))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based); NULL when the line is shorter."""
    return F.get(fields, F.lit(index))


def pack_common_words(value: Column | str, start: int = 9) -> Column:
    """Join the fields of a line from ``start`` (0-based) onward with ``|``.

    Empty fields before the first non-empty one are skipped; later empty fields
    are kept, so ``,,0,,5`` packs to ``0||5``. No such field gives ``''``.
    The line is cut after its ``start``-th comma, leading commas are dropped
    and the remaining commas become ``|``: one pass of compiled regular
    expressions, with no per-element array work.
    """
    line = F.col(value) if isinstance(value, str) else value
    tail = F.regexp_extract(line, r"(?s)^(?:[^,]*,){%d}(.*)$" % start, 1)
    return F.translate(F.regexp_replace(tail, r"^,+", ""), SEPARATOR, WORD_SEPARATOR)
