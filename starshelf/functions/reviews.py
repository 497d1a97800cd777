"""Column expressions for parsing review votes and dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_like,
    substring,
    when,
)

from starshelf.functions.missing import nan_to_null

# A vote pair such as "[2, 3]": helpful votes, then total votes.
VOTE_PAIR_PATTERN = r"\A\[ *([0-9]{1,9}) *, *([0-9]{1,9}) *\]\z"

SECONDS_PER_DAY = 86_400
SECONDS_PER_COMMON_YEAR = 365 * SECONDS_PER_DAY


def is_vote_pair(helpful: Column | str) -> Column:
    """Return whether the text is a well-formed vote pair. Null input yields false."""
    return coalesce(regexp_like(helpful, lit(VOTE_PAIR_PATTERN)), lit(False))


def helpful_votes(helpful: Column | str) -> Column:
    """Extract the helpful vote count from a vote pair, or null if the pair is malformed."""
    return regexp_extract(helpful, VOTE_PAIR_PATTERN, 1).try_cast("int")


def total_votes(helpful: Column | str) -> Column:
    """Extract the total vote count from a vote pair, or null if the pair is malformed."""
    return regexp_extract(helpful, VOTE_PAIR_PATTERN, 2).try_cast("int")


def review_year(review_time: Column | str) -> Column:
    """Extract the year from a date string such as ``09 3, 2019``. Return null unless it ends in four digits."""
    suffix = substring(review_time, -4, 4)
    return when(suffix.rlike("[0-9]{4}"), suffix.try_cast("int"))


def epoch_year(seconds: Column | str) -> Column:
    """Return the year of a Unix timestamp assuming 365-day years, so late December can map to the next year."""
    return (floor(nan_to_null(seconds) / SECONDS_PER_COMMON_YEAR) + 1970).try_cast(
        "int"
    )


def epoch_day(seconds: Column | str) -> Column:
    """Convert a Unix timestamp to whole days since 1970-01-01."""
    return floor(nan_to_null(seconds) / SECONDS_PER_DAY)


def utc_date(seconds: Column | str) -> Column:
    """Convert a Unix timestamp to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(epoch_day(seconds).try_cast("int"))
