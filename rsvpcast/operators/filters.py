"""Key requirements of the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, not_null: list[str], not_blank: list[str] | None = None) -> DataFrame:
    """Drops rows with a NULL in ``not_null`` or an empty string in ``not_blank``."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in not_blank or []:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.filter(cond)
