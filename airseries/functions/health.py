"""Column expressions for PM2.5 health categories and station data freshness."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, lit, when

from airseries.functions.numeric import round_half_even

# Concentrations in µg/m³: the maximum plausible sensor reading, the pollution spike
# threshold, and the forecast peak above which an advisory is issued.
SENSOR_MAX = 500.0
SPIKE_THRESHOLD = 150.0
ADVISORY_THRESHOLD = 35.0

# Each scale maps a band to its inclusive upper bound in µg/m³.
STATUS_SCALE = {"Good": 12.0, "Moderate": 35.0, "Unhealthy": float("inf")}
CHART_SCALE = {
    "Healthy": 12.0,
    "Moderate": 35.4,
    "Unhealthy": 150.0,
    "Off scale": float("inf"),
}
INDEX_SCALE = {
    "Good": 50.0,
    "Satisfactory": 100.0,
    "Moderately polluted": 200.0,
    "Poor": 300.0,
    "Very Poor": 400.0,
    "Severe": 500.0,
}

# The advice shown with each status, and the outlook with and without an advisory.
ADVICE = {
    "Good": "Safe for all outdoor activities.",
    "Moderate": "Sensitive groups should reduce exertion.",
    "Unhealthy": "Avoid prolonged outdoor exposure.",
}
ADVISORY_OUTLOOK = "Advisory: PM2.5 is forecast to reach an unhealthy level."
CLEAR_OUTLOOK = "No advisory: PM2.5 is forecast to stay below the unhealthy level."

# Health impact description for each index band.
INDEX_IMPACT = {
    "Good": "Hardly any effect on health.",
    "Satisfactory": "Sensitive people may have slight trouble breathing.",
    "Moderately polluted": (
        "Lung and heart patients, children and older people may have trouble breathing."
    ),
    "Poor": "Heart patients may have trouble breathing, and so may anyone after long exposure.",
    "Very Poor": (
        "Long exposure may cause respiratory illness, and lung and heart patients fare worse."
    ),
    "Severe": (
        "Harms even healthy people, also during light activity, and is a serious danger to lung "
        "and heart patients."
    ),
}

# Data age in hours at which a feed is considered delayed or offline.
DELAYED_THRESHOLD_HOURS = 1.5
OFFLINE_THRESHOLD_HOURS = 3.0


def classify_bands(value: Column, scale: dict[str, float]) -> Column:
    """Return the first band whose upper bound is at least `value`, or null if none matches."""
    return coalesce(*(when(value <= bound, band) for band, bound in scale.items()))


def aqi_status(value: Column) -> Column:
    """Return the AQI status of a value rounded to two decimal places, as it is displayed."""
    return classify_bands(round_half_even(value, 2), STATUS_SCALE)


def advice(status: Column) -> Column:
    """Return the public health advice for a status."""
    return coalesce(*(when(status == name, text) for name, text in ADVICE.items()))


def health_impact(band: Column) -> Column:
    """Return the health impact description for an index band."""
    return coalesce(*(when(band == name, text) for name, text in INDEX_IMPACT.items()))


def freshness(age_hours: Column) -> Column:
    """Classify a station as 'Active', 'Delayed' or 'Offline' by the age of its latest hour."""
    return (
        when(age_hours < DELAYED_THRESHOLD_HOURS, "Active")
        .when(age_hours < OFFLINE_THRESHOLD_HOURS, "Delayed")
        .when(age_hours.isNotNull(), "Offline")
    )


def needs_advisory(peak: Column) -> Column:
    """Check whether a forecast peak, rounded to one decimal, exceeds the advisory threshold."""
    return round_half_even(peak, 1) > ADVISORY_THRESHOLD


def health_outlook(has_advisory: Column, current_advice: Column) -> Column:
    """Concatenate the forecast headline and the advice for current conditions."""
    headline = when(has_advisory, ADVISORY_OUTLOOK).when(~has_advisory, CLEAR_OUTLOOK)
    return concat(headline, lit(" "), current_advice)


def concentration_label(value: Column, decimals: int) -> Column:
    """Format a rounded concentration with its unit, such as '12.35 µg/m³'."""
    rounded = round_half_even(value, decimals)
    # Normalise negative zero so tiny negative values do not display as '-0.0'.
    return format_string(
        f"%.{decimals}f µg/m³", when(rounded == 0, 0.0).otherwise(rounded)
    )
