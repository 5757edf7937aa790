"""Retail demand forecasting: feature tables, windows and forecasts built from daily unit sales and weather."""

from millrace.plans.demand.features import (
    demand_calendar_features,
    demand_sales_features,
)
from millrace.plans.demand.forecasts import (
    demand_baseline_metrics,
    demand_multi_horizon_forecast,
    demand_next_week_forecast,
    demand_weekly_forecast,
)
from millrace.plans.demand.preparation import (
    demand_cleaned_table,
    demand_modelling_table,
)
from millrace.plans.demand.sources import demand_daily_coverage, merge_csv_sources
from millrace.plans.demand.windows import (
    demand_dense_calendar,
    demand_multi_horizon_windows,
    demand_weekly_sequences,
)

__all__ = [
    "demand_baseline_metrics",
    "demand_calendar_features",
    "demand_cleaned_table",
    "demand_daily_coverage",
    "demand_dense_calendar",
    "demand_modelling_table",
    "demand_multi_horizon_forecast",
    "demand_multi_horizon_windows",
    "demand_next_week_forecast",
    "demand_sales_features",
    "demand_weekly_forecast",
    "demand_weekly_sequences",
    "merge_csv_sources",
]
