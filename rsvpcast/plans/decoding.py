"""Decoding jobs: the typed rows of each message log, the lookup and the store dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rsvpcast.operators import decode, latest
from rsvpcast.operators.words import event_word_vectors as word_vectors
from rsvpcast.plans.inputs import EventData
from rsvpcast.sources.cells import users_from_cells as cells_to_users
from rsvpcast.sources.locale import parse_locale_lines


def decode_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every users message decoded into its seven text fields; rejects left out."""
    return decode.decode_users(EventData(spark, source_dir).log("users"))


def decode_user_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every friend message decoded into one directed edge."""
    return decode.decode_user_friends(EventData(spark, source_dir).log("user_friends"))


def decode_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every events message decoded into nine fields and the packed word counts."""
    return decode.decode_events(EventData(spark, source_dir).log("events"))


def decode_event_attendees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attendee message decoded into one RSVP."""
    return decode.decode_event_attendees(EventData(spark, source_dir).log("event_attendees"))


def decode_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every train message decoded into a labelled pair."""
    return decode.decode_train(EventData(spark, source_dir).log("train"))


def read_locale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The locale lookup as (locale_id, locale) rows."""
    return parse_locale_lines(EventData(spark, source_dir).table("locale_lines"))


def users_from_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed profile per user from the wide-column dump."""
    return cells_to_users(EventData(spark, source_dir).table("user_cells"))


def latest_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current profile of each user."""
    return latest.latest_users(EventData(spark, source_dir).log("users"))


def latest_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current record of each event."""
    return latest.latest_events(EventData(spark, source_dir).log("events"))


def event_word_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 101 word counts of each event as doubles."""
    return word_vectors(EventData(spark, source_dir).log("events"))
