"""Wire layouts of the record streams and names shared across the package.

Every stream message is one comma-separated line with no header and no quoting.
Fields are positional; the lists below give them in wire order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a message log, one row per message (a stream partition and offset).
MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

USER_FIELDS = ["user_id", "locale", "birth_year", "gender", "joined_at", "location", "time_zone"]
USER_FRIEND_FIELDS = ["user_id", "friend_id"]
# Events: the creator is sent second; word counts follow the ninth field.
EVENT_WIRE_FIELDS = [
    "event_id", "user_id", "start_time", "city", "state", "zip", "country", "latitude", "longitude",
]
# Stored order of an event row: the creator moves after the place fields.
EVENT_STORED_FIELDS = [
    "event_id", "start_time", "city", "state", "zip", "country", "latitude", "longitude",
    "user_id", "common_words",
]
EVENT_ATTENDEE_FIELDS = ["event_id", "user_id", "attend_type"]
TRAIN_FIELDS = ["user_id", "event_id", "invited", "time_stamp", "interested"]

WORD_COUNT_FIELDS = [f"c_{i}" for i in range(1, 101)] + ["c_other"]
# A scoring request carries the pair, the invitation and a copy of the event.
REQUEST_FIELDS = [
    "user_id", "event_id", "invited", "time_stamp", "event_creator", "start_time",
    "city", "state", "zip", "country", "latitude", "longitude",
] + WORD_COUNT_FIELDS

# topic -> (wire fields, minimum number of comma-split fields for a line to decode)
TOPICS = {
    "users": (USER_FIELDS, len(USER_FIELDS)),
    "user_friends": (USER_FRIEND_FIELDS, len(USER_FRIEND_FIELDS)),
    "events": (EVENT_WIRE_FIELDS, len(EVENT_WIRE_FIELDS)),
    "event_attendees": (EVENT_ATTENDEE_FIELDS, len(EVENT_ATTENDEE_FIELDS)),
    "train": (TRAIN_FIELDS, len(TRAIN_FIELDS)),
}
INGEST_TOPICS = list(TOPICS)

# RSVP kinds, as sent, and the flag column each one sets.
RSVP_KINDS = [
    ("invited", "invited"),
    ("yes", "attended"),
    ("no", "not_attended"),
    ("maybe", "maybe_attended"),
]
RSVP_FLAGS = [flag for _, flag in RSVP_KINDS]

# Popularity levels: the top 32 cities and the top 8 countries.
CITY_LEVELS = 32
COUNTRY_LEVELS = 8

# The 33 model inputs, in vector order.
FEATURE_COLUMNS = [
    "user_locale",
    "user_gender",
    "user_age",
    "user_time_zone",
    "user_member_years",
    "user_friend_count",
    "user_invite_ahead_days",
    "user_had_event_count",
    "user_invited_event_count",
    "user_attended_event_count",
    "user_not_attended_event_count",
    "user_maybe_attended_event_count",
    "user_invited",
    "user_invited_friends_count",
    "user_attended_friends_count",
    "user_not_attended_friends_count",
    "user_maybe_attended_friends_count",
    "user_invited_friends_percentage",
    "user_attended_friends_percentage",
    "user_not_attended_friends_percentage",
    "user_maybe_attended_friends_percentage",
    "event_start_ahead_days",
    "event_start_month",
    "event_start_dayofweek",
    "event_start_hour",
    "event_invited_user_count",
    "event_attended_user_count",
    "event_not_attended_user_count",
    "event_maybe_attended_user_count",
    "event_city_level",
    "event_country_level",
    "event_creator_is_friend",
    "location_similar",
]
LABEL_COLUMN = "user_interested"
