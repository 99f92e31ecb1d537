"""Wide-column store dumps: one row per cell version.

A dump has ``row_key``, ``family``, ``qualifier``, ``value`` and ``version``
(the greatest is current). ``cells_to_table`` maps cells to typed columns in one
grouped aggregation over the row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.functions.profile import strict_int

# Column -> (family, qualifier, type) of the user profile mapping.
USER_CELL_MAPPING = {
    "birth_year": ("profile", "birth_year", "int"),
    "gender": ("profile", "gender", "string"),
    "locale": ("region", "locale", "string"),
    "location": ("region", "location", "string"),
    "time_zone": ("region", "time_zone", "string"),
    "joined_at": ("registration", "joined_at", "string"),
}


def cells_to_table(
    cells: DataFrame, mapping: dict[str, tuple[str, str, str]], key_name: str = "row_key"
) -> DataFrame:
    """One row per row key; each column is the current value of its cell, NULL if missing.

    ``int`` columns read the text as an integer (NULL when it is not one). Cells
    outside the mapping are ignored, but a row key with only such cells still
    gives a row.
    """
    aggs = []
    for name, (family, qualifier, _) in mapping.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(F.when(hit, F.struct("version", "value"))).alias(name))
    grouped = cells.groupBy(F.col("row_key").alias(key_name)).agg(*aggs)
    cols = [F.col(key_name)]
    for name, (_, _, kind) in mapping.items():
        value = F.col(f"{name}.value")
        cols.append((strict_int(value) if kind == "int" else value).alias(name))
    return grouped.select(*cols)


def users_from_cells(cells: DataFrame) -> DataFrame:
    """Typed user profiles: user_id, birth_year int, gender, locale, location, time_zone, joined_at."""
    df = cells_to_table(cells, USER_CELL_MAPPING, "user_id")
    return df.select("user_id", "birth_year", "gender", "locale", "location", "time_zone", "joined_at")
