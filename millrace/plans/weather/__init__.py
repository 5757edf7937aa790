"""Convert raw weather station reports into numeric features, with one row per station and day."""

from millrace.plans.weather.cleaning import weather_clean, weather_impute
from millrace.plans.weather.features import (
    weather_code_flags,
    weather_correlated_features,
    weather_features,
)

__all__ = [
    "weather_clean",
    "weather_code_flags",
    "weather_correlated_features",
    "weather_features",
    "weather_impute",
]
