"""US air-quality index from PM2.5 and back, health categories and alert levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA PM2.5 breakpoints: (PM2.5 low, PM2.5 high, index low, index high), in µg/m³.
PM25_BREAKPOINTS = [
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
]

# Health categories by upper index bound (inclusive), with a display colour and a short tag.
CATEGORIES = [
    (50, "Good", "#00e400", "good"),
    (100, "Moderate", "#ffff00", "moderate"),
    (150, "Unhealthy for Sensitive Groups", "#ff7e00", "usg"),
    (200, "Unhealthy", "#ff0000", "unhealthy"),
    (300, "Very Unhealthy", "#8f3f97", "very_unhealthy"),
    (None, "Hazardous", "#7e0023", "hazardous"),
]
CATEGORY_NAMES = [name for _, name, _, _ in CATEGORIES]

# Alert levels by lower index bound (inclusive); the first three send alerts.
ALERT_LEVELS = [(300, "hazardous"), (200, "very_unhealthy"), (150, "unhealthy"), (100, "moderate")]
ALERTING_LEVELS = ["hazardous", "very_unhealthy", "unhealthy"]

# Advisory text per alerting level (our own wording).
ADVICE = {
    "hazardous": "Health warning of emergency conditions: everyone should avoid all outdoor activity.",
    "very_unhealthy": "Health alert: everyone should avoid prolonged outdoor exertion; sensitive groups stay indoors.",
    "unhealthy": "Everyone may feel effects: reduce prolonged outdoor exertion, sensitive groups avoid it.",
}


def aqi_from_pm25(pm25: Column, truncate: bool = False) -> Column:
    """Index from PM2.5 by linear interpolation inside its band, rounded half to even.

    Negative input counts as 0, input above the last band gives 500 and a value between two bands
    (such as 12.05) gives 0. ``truncate=True`` cuts the input to one decimal first, which closes
    those gaps. NULL stays NULL.
    """
    c = F.greatest(pm25, F.lit(0.0))
    if truncate:
        c = F.floor(c * 10) / 10
    expr = None
    for clo, chi, ilo, ihi in PM25_BREAKPOINTS:
        value = F.rint(F.lit(float(ihi - ilo)) / F.lit(chi - clo) * (c - F.lit(clo)) + F.lit(float(ilo)))
        cond = (c >= F.lit(clo)) & (c <= F.lit(chi))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    expr = expr.when(c > F.lit(500.4), F.lit(500.0)).otherwise(F.lit(0.0))
    return F.when(pm25.isNull(), F.lit(None)).otherwise(expr.cast("int"))


def pm25_from_aqi(aqi: Column) -> Column:
    """PM2.5 estimated from an index by inverse interpolation; outside every band gives 500.0."""
    expr = None
    for clo, chi, ilo, ihi in PM25_BREAKPOINTS:
        value = F.lit(chi - clo) / F.lit(float(ihi - ilo)) * (aqi - F.lit(ilo)) + F.lit(clo)
        cond = (aqi >= F.lit(ilo)) & (aqi <= F.lit(ihi))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    expr = expr.otherwise(F.lit(500.0))
    return F.when(aqi.isNull(), F.lit(None).cast("double")).otherwise(expr)


def _category_field(aqi: Column, pick: int) -> Column:
    expr = None
    for bound, *fields in CATEGORIES:
        value = F.lit(fields[pick])
        if bound is None:
            expr = expr.otherwise(value)
        else:
            cond = aqi <= F.lit(bound)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(aqi.isNull(), F.lit(None).cast("string")).otherwise(expr)


def aqi_category(aqi: Column) -> Column:
    """Health category name of an index (upper bounds inclusive; negative is Good)."""
    return _category_field(aqi, 0)


def category_colour(aqi: Column) -> Column:
    """Display colour of the index's health category."""
    return _category_field(aqi, 1)


def category_tag(aqi: Column) -> Column:
    """Short tag of the index's health category."""
    return _category_field(aqi, 2)


def category_band(aqi: Column) -> Column:
    """Position 1..6 of the index's health category."""
    expr = None
    for i, (bound, *_rest) in enumerate(CATEGORIES, start=1):
        if bound is None:
            expr = expr.otherwise(F.lit(i))
        else:
            cond = aqi <= F.lit(bound)
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def alert_level(aqi: Column) -> Column:
    """Alert level of an index (lower bounds inclusive): hazardous ... moderate, else good."""
    expr = None
    for bound, name in ALERT_LEVELS:
        cond = aqi >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(aqi.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("good")))


def advice_level(aqi: Column) -> Column:
    """Advice shown with current conditions (strict bounds): hazardous, very_unhealthy, unhealthy or NULL."""
    return (
        F.when(aqi > 300, F.lit("hazardous"))
        .when(aqi > 200, F.lit("very_unhealthy"))
        .when(aqi > 150, F.lit("unhealthy"))
        .otherwise(F.lit(None).cast("string"))
    )


def advice_text(level: Column) -> Column:
    """Advisory text of an alerting level, NULL for other levels."""
    expr = None
    for name, text in ADVICE.items():
        cond = level == F.lit(name)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr.otherwise(F.lit(None).cast("string"))


def alert_message(level: Column, aqi: Column) -> Column:
    """Alert message: the level, the whole-number index and the advisory text."""
    return F.format_string(
        "%s air quality (index %d). %s",
        F.initcap(F.replace(level, F.lit("_"), F.lit(" "))),
        F.rint(aqi).cast("int"),
        advice_text(level),
    )
