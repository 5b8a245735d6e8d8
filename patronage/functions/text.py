"""Cleaning rules for the free-text columns of raw delivery data.

Raw exports spell "no value" several ways: SQL NULL, an empty or all-space
string, or the word ``null`` in any case.  Measures carry units in many
spellings (``'12.0km'``, ``'3.2 km'``, ``'25 mins'``, ``'30 minute'``).  Every rule
here is a pure Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text spelling of a missing value, matched after trimming and in any case.
MISSING_WORD = "null"

# A whole number: digits only, no sign.
WHOLE_NUMBER = r"^[0-9]+$"

# Distance in kilometres: a decimal number, optionally followed by "km" in any
# case, with at most one space before the unit.
DISTANCE_PATTERN = r"(?i)^([0-9]+(?:\.[0-9]+)?) ?(?:km)?$"

# Duration in minutes: a whole number, optionally followed by "mins", "minute"
# or "minutes" in any case, with at most one space before the unit.
DURATION_PATTERN = r"(?i)^([0-9]+) ?(?:mins|minutes|minute)?$"

# Pickup time as exported: "yyyy-MM-dd HH:mm:ss".
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is NULL, blank after trimming, or the word 'null' in any case."""
    c = _col(c)
    t = F.trim(c)
    return c.isNull() | (t == "") | (F.lower(t) == MISSING_WORD)


def blank_to_null(c: Column | str) -> Column:
    """The original text, or NULL when it is a missing marker."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def trimmed_or_null(c: Column | str) -> Column:
    """The trimmed text, or NULL when it is a missing marker."""
    c = _col(c)
    return F.when(~is_missing(c), F.trim(c))


def list_tokens(c: Column | str) -> Column:
    """Comma-separated tokens, each trimmed; NULL text gives an empty array."""
    c = _col(c)
    return F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda t: F.trim(t))


def id_list(c: Column | str) -> Column:
    """Parse a raw id list into ``array<int>``.

    Missing markers give the empty list.  Otherwise tokens are split on commas
    and trimmed; tokens that are whole numbers become integers in list order,
    repeats kept; any other token is dropped.
    """
    whole = F.filter(list_tokens(c), lambda t: t.rlike(WHOLE_NUMBER))
    ints = F.transform(whole, lambda t: t.try_cast("int"))
    return F.filter(ints, lambda x: x.isNotNull()).cast("array<int>")


def id_list_is_valid(c: Column | str) -> Column:
    """True when a present list text has only whole-number tokens."""
    return F.forall(list_tokens(c), lambda t: t.rlike(WHOLE_NUMBER))


def distance_text(c: Column | str) -> Column:
    """The distance number exactly as written ('4.5 km' -> '4.5'), or NULL if it does not parse."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DISTANCE_PATTERN), F.regexp_extract(t, DISTANCE_PATTERN, 1))


def duration_text(c: Column | str) -> Column:
    """The duration digits ('25 mins' -> '25'), or NULL if it does not parse."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DURATION_PATTERN), F.regexp_extract(t, DURATION_PATTERN, 1))


def pickup_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text (after trimming) as ``timestamp_ntz``; anything else NULL.

    ``try_cast`` to ``timestamp_ntz`` reads the wall-clock time without any
    session time zone, and gives NULL for impossible dates instead of raising.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PICKUP_PATTERN), t.try_cast("timestamp_ntz"))


def distance_km(c: Column | str) -> Column:
    """Parsed distance text as a double."""
    return _col(c).try_cast("double")


def duration_minutes(c: Column | str) -> Column:
    """Parsed duration text as an int."""
    return _col(c).try_cast("int")
