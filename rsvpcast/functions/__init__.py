"""Column expressions used by the decoders and the feature builder.

All are built from Spark SQL functions, so they run inside whole-stage codegen.
"""

from rsvpcast.functions.text import field, field_count, pack_common_words, split_fields
from rsvpcast.functions.times import (
    age,
    elapsed_days,
    invite_ahead_days,
    member_years,
    parse_invite_time,
    parse_start_time,
    start_ahead_days,
    start_facts,
)
from rsvpcast.functions.profile import (
    gender_code,
    location_similar,
    strict_int,
    truncated_number,
)

__all__ = [
    "age",
    "elapsed_days",
    "field",
    "field_count",
    "gender_code",
    "invite_ahead_days",
    "location_similar",
    "member_years",
    "pack_common_words",
    "parse_invite_time",
    "parse_start_time",
    "split_fields",
    "start_ahead_days",
    "start_facts",
    "strict_int",
    "truncated_number",
]
