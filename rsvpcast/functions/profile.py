"""Lenient number reading, the gender code and the location match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with optional sign, white space around allowed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A decimal number: digits with an optional fraction and exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """The text as an int when it is an integer (white space around allowed), else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), F.trim(t).try_cast("int"))


def truncated_number(text: Column | str) -> Column:
    """A decimal number truncated toward zero to an int; NULL when not a number."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.trim(t).try_cast("double").try_cast("int"))


def gender_code(gender: Column | str) -> Column:
    """1 for exactly ``male``, 0 for exactly ``female``, -1 otherwise (NULL included)."""
    g = _col(gender)
    return F.when(g == "male", 1).when(g == "female", 0).otherwise(-1)


def location_similar(
    location: Column | str,
    city: Column | str,
    state: Column | str,
    country: Column | str,
    blank_matches: bool = True,
) -> Column:
    """1 when the lower-cased location contains the city, state or country, else 0.

    An empty place name is a substring of every location and so matches, unless
    ``blank_matches`` is False. NULL values never match.
    """
    loc = F.lower(_col(location))

    def mentions(place: Column | str) -> Column:
        p = _col(place)
        test = loc.contains(F.lower(p))
        if not blank_matches:
            test = test & (p != "")
        return F.coalesce(test, F.lit(False))

    return F.when(mentions(city) | mentions(state) | mentions(country), 1).otherwise(0)
