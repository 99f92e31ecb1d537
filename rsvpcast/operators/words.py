"""Event word-count vectors, the input of event clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.functions.text import split_fields
from rsvpcast.operators.latest import latest_lines

FIRST_COUNT = 9      # 0-based index of c_1
COUNT_FIELDS = 101   # c_1 .. c_100 and c_other
MIN_FIELDS = FIRST_COUNT + COUNT_FIELDS


# A whole line whose fields 10 to 110 are all numbers: nine fields, then 101
# numbers, then optionally more fields.
_NUMBER = r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
FULL_COUNTS_LINE = (
    r"(?s)^(?:[^,]*,){%d}(?:%s,){%d}%s(?:,.*)?\z" % (FIRST_COUNT, _NUMBER, COUNT_FIELDS - 1, _NUMBER)
)


def event_word_vectors(events_log: DataFrame) -> DataFrame:
    """Per event, the 101 word counts of its latest full line as ``array<double>``.

    Only lines with at least 110 fields are considered. Events whose chosen
    line has an empty or non-numeric count are left out. The check is one
    compiled regular expression over the line and the conversion one array
    cast, both inside generated code.
    """
    latest = latest_lines(events_log, MIN_FIELDS)
    counts = F.slice(split_fields("value"), FIRST_COUNT + 1, COUNT_FIELDS)
    return latest.filter(F.col("value").rlike(FULL_COUNTS_LINE)).select(
        F.col("key").alias("event_id"), counts.cast("array<double>").alias("words")
    )
