"""Parse numbers and timestamps from raw strings. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, overlay, raise_error, when

_PLAIN_DECIMAL = r"^\d{1,9}+(?:\.\d*+)?+\z"
_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

_DATE_AND_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_SECONDS_POSITION = len("yyyy-mm-ddThh:mm") + 1


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.

    A plain cast is too permissive: it also accepts 'NaN', 'inf', '1d' and hexadecimal floats.
    """
    number = text.try_cast("double")
    # Fast path: most values are plain decimals that cannot overflow, so skip the second cast
    # in `finite`.
    return when(text.rlike(_PLAIN_DECIMAL), number).when(
        text.rlike(_DECIMAL), finite(number)
    )


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, using its offset if present and UTC otherwise.

    The session time zone is ignored. With `strict`, malformed input fails the job.
    """
    with_seconds_and_zone = (
        when(text.rlike(rf"^{_DATE_AND_MINUTE}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE_AND_MINUTE}{_SECONDS}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_DATE_AND_MINUTE}\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"^{_DATE_AND_MINUTE}{_ZONE}\z"),
            overlay(text, lit(":00"), _SECONDS_POSITION, 0),
        )
    )
    parsed_ts = with_seconds_and_zone.try_cast("timestamp")
    if not strict:
        return parsed_ts
    parse_error = raise_error(concat(lit("Unreadable time: "), text))
    return coalesce(parsed_ts, when(text.isNotNull(), parse_error))
