"""Alert levels derived from health scores and login trends."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from holdfast.settings import DEFAULT_SETTINGS, Settings

# From most to least urgent.
ALERT_LEVELS = ("high_risk", "watch", "healthy")


def alert_level(
    health_score: Column, slope: Column, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Classify usage as 'high_risk' (very low), 'watch' (low or declining) or 'healthy'. Nulls trigger no alert."""
    return (
        when(health_score < settings.high_risk_below, "high_risk")
        .when(
            (health_score < settings.watch_below) | (slope < settings.declining_below),
            "watch",
        )
        .otherwise("healthy")
    )


def risk_segment(
    is_churned: Column,
    health_score: Column,
    slope: Column,
    settings: Settings = DEFAULT_SETTINGS,
) -> Column:
    """Return 'churned' for churned customers, otherwise the alert level."""
    return when(is_churned, "churned").otherwise(
        alert_level(health_score, slope, settings)
    )
