"""Demand forecasting models and naive baselines.

Both models are global linear autoregressions, shared by all series. They are fitted on all training windows
in a single pass, whereas a neural network would need many.
"""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, element_at, lit, size, when

from millrace.functions.numbers import ratio_or_zero
from millrace.models.linear import LinearModel, least_squares, mean_squared_errors
from millrace.models.metrics import regression_metrics
from millrace.models.moments import Moments
from millrace.operators.batches import total, with_arrays
from millrace.operators.frames import unpivot, union_by_name
from millrace.operators.ordering import with_row_number
from millrace.operators.series import fill_array_gaps
from millrace.plans.demand.features import SERIES_KEY, series_id
from millrace.plans.demand.windows import (
    HORIZON_LOOKBACK_DAYS,
    HORIZONS,
    MAX_HORIZON_DAYS,
    VALIDATION_FRACTION,
    DAYS_PER_WEEK,
    WEEKLY_LOOKBACK_DAYS,
    build_horizon_series,
    horizon_windows,
    build_active_series,
    week_total,
    build_weekly_series,
    build_weekly_windows,
)
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table
from millrace.workspace import materialize

RECENT_WEEKS = 4

# Ridge penalty as an equivalent number of windows: it stabilises small fits and is negligible in large ones.
PRIOR_WINDOWS = 100

# Fallback models for an empty training set; both forecast the mean of the history.
_WEEKLY_BASELINE_MODEL = LinearModel(np.zeros(1), np.zeros((WEEKLY_LOOKBACK_DAYS, 1)))
_HISTORY_MEAN_MODEL = LinearModel(
    np.zeros(MAX_HORIZON_DAYS),
    np.full((HORIZON_LOOKBACK_DAYS, MAX_HORIZON_DAYS), 1 / HORIZON_LOOKBACK_DAYS),
)


def demand_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two naive seven-day baseline forecasts: last week's total and the training mean."""
    series = build_weekly_series(read_table(spark, data_dir, "store_units"))
    train_total = aggregate("train_targets", lit(0.0), lambda acc, target: acc + target)
    windows = build_weekly_windows(
        series.withColumn(
            "train_mean", ratio_or_zero(train_total, size("train_targets"))
        )
    )
    forecasts = {
        "last_week": week_total(
            "values", col("window_nbr") + (WEEKLY_LOOKBACK_DAYS - DAYS_PER_WEEK)
        ).cast("double"),
        "train_mean": col("train_mean"),
    }
    return (
        unpivot(windows, forecasts, "baseline", "forecast", ["split_name", "y"])
        .groupBy("baseline", "split_name")
        .agg(count("*").alias("window_count"), *regression_metrics("y", "forecast"))
    )


def demand_weekly_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a model that forecasts a series' seven-day demand from its last 60 days."""
    series = build_weekly_series(read_table(spark, data_dir, "store_units"))
    windows = build_weekly_windows(series)
    is_train = col("split_name") == "train"

    def compute_moments(
        history: np.ndarray,
        target_min: np.ndarray,
        target_range: np.ndarray,
        target: np.ndarray,
    ) -> Moments:
        history_mean, deviations = _scale_and_center_history(
            history, target_min, target_range
        )
        return Moments.of(np.column_stack([deviations, target - history_mean]))

    train_moments = total(
        windows.where(is_train).select(
            "history", "target_min", "target_range", "y_scaled"
        ),
        compute_moments,
    )
    model = _fit_ridge(train_moments, 1) if train_moments else _WEEKLY_BASELINE_MODEL

    outputs = Outputs(spark, output_dir)
    outputs.save("weekly_model", asdict(model))
    outputs.publish(
        "weekly_scaling", series.select("unique_id", "target_min", "target_range")
    )
    held_out = windows.where(~is_train).withColumnRenamed("y", "y_true")
    predictions = _with_weekly_forecast(
        held_out, model, ["unique_id", "end_date", "split_name", "y_true"]
    )
    forecasts = outputs.publish("weekly_forecasts", predictions)
    metrics = (
        forecasts.groupBy("split_name")
        .agg(*regression_metrics("y_true", "y_pred"))
        .collect()
    )
    outputs.report("weekly_metrics", {row.split_name: row.asDict() for row in metrics})
    return forecasts


def forecast_week(histories: DataFrame, model_dir: str) -> DataFrame:
    """Add ``y_pred`` to rows with a ``unique_id`` and a 60-day ``history``, using the model saved in ``model_dir``."""
    outputs = Outputs(histories.sparkSession, model_dir)
    histories_with_scaling = histories.join(
        outputs.table("weekly_scaling").read(), "unique_id", "left"
    )
    model = LinearModel.from_document(outputs.load("weekly_model"))
    return _with_weekly_forecast(
        histories_with_scaling.fillna({"target_min": 0, "target_range": 1}),
        model,
        histories.columns,
    )


def demand_next_week_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the weekly model, then reload it to forecast the week that begins on each series' last day."""
    outputs = Outputs(spark, output_dir)
    demand_weekly_forecast(spark, data_dir, outputs.folder)
    forecasts = forecast_next_week(
        read_table(spark, data_dir, "store_units"), outputs.folder
    )
    return outputs.publish("next_week_forecasts", forecasts)


def forecast_next_week(units: DataFrame, model_dir: str) -> DataFrame:
    """Return the saved model's next-week forecast and the recent weekly average for each active series.

    Both are null for series shorter than the lookback window.
    """
    series = fill_array_gaps(build_active_series(units))
    series_length = size("values")
    latest_windows = series.select(
        series_id(),
        element_at("days", -1).alias("end_date"),
        series_length.cast("bigint").alias("day_count"),
        when(
            series_length >= WEEKLY_LOOKBACK_DAYS,
            F.slice("values", -WEEKLY_LOOKBACK_DAYS, WEEKLY_LOOKBACK_DAYS),
        ).alias("history"),
    )
    recent_total = sum(
        week_total("history", lit(-DAYS_PER_WEEK * weeks))
        for weeks in range(1, RECENT_WEEKS + 1)
    )
    latest_windows = materialize(latest_windows).withColumn(
        "recent_week", recent_total / RECENT_WEEKS
    )
    is_too_short = col("history").isNull()
    return union_by_name(
        [
            forecast_week(latest_windows.where(~is_too_short), model_dir),
            latest_windows.where(is_too_short),
        ]
    ).drop("history")


def demand_multi_horizon_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model for the 7-, 30- and 90-day horizons, holding out every fifth series for evaluation.

    Each future day has its own least-squares weights, which minimises all three horizons' errors at once.
    """
    series = with_row_number(
        build_horizon_series(read_table(spark, data_dir, "store_units")),
        "series_nbr",
        SERIES_KEY,
    )
    is_held_out = col("series_nbr") % VALIDATION_FRACTION.denominator == 0
    windows = horizon_windows(series.withColumn("held_out", is_held_out))

    def compute_moments(
        history: np.ndarray, targets: np.ndarray, held_out: np.ndarray
    ) -> dict[str, Moments]:
        values = np.hstack([history, targets])
        split_masks = {"train": ~held_out, "validation": held_out}
        return {
            name: Moments.of(values[mask])
            for name, mask in split_masks.items()
            if mask.any()
        }

    moments_by_split = (
        total(windows.select("history", "y_season", "held_out"), compute_moments) or {}
    )
    model = (
        _fit_ridge(moments_by_split["train"], MAX_HORIZON_DAYS)
        if "train" in moments_by_split
        else _HISTORY_MEAN_MODEL
    )
    outputs = Outputs(spark, output_dir)
    outputs.save("multi_horizon_model", asdict(model))
    outputs.report(
        "multi_horizon_mse",
        {
            name: _mse_by_horizon(moments, model)
            for name, moments in moments_by_split.items()
        },
    )

    def forecast(history: np.ndarray) -> list[np.ndarray]:
        daily_forecasts = model.predict(history)
        return [daily_forecasts[:, :days] for days in HORIZONS.values()]

    forecast_schema = ", ".join(f"pred_{name} array<double>" for name in HORIZONS)
    passthrough_columns = ["unique_id", "end_date", "y_season"]
    return with_arrays(
        windows.where("held_out"),
        forecast,
        ["history"],
        forecast_schema,
        passthrough_columns,
    )


def _mse_by_horizon(moments: Moments, model: LinearModel) -> dict[str, float]:
    daily_mse = mean_squared_errors(moments, model)
    return {name: daily_mse[:days].mean() for name, days in HORIZONS.items()}


def _fit_ridge(moments: Moments, num_targets: int) -> LinearModel:
    return least_squares(moments, num_targets, shrinkage=PRIOR_WINDOWS / moments.count)


def _scale_and_center_history(
    history: np.ndarray, target_min: np.ndarray, target_range: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rescale each history to its series' target scale and return its mean and the daily deviations from that mean.

    The model predicts the offset from the mean, so it generalises to series with scales not seen in training.
    """
    scaled = (DAYS_PER_WEEK * history - target_min[:, None]) / target_range[:, None]
    history_mean = scaled.mean(axis=1)
    return history_mean, scaled - history_mean[:, None]


def _with_weekly_forecast(
    windows: DataFrame, model: LinearModel, passthrough_columns: list[str]
) -> DataFrame:
    def forecast(
        history: np.ndarray, target_min: np.ndarray, target_range: np.ndarray
    ) -> np.ndarray:
        history_mean, deviations = _scale_and_center_history(
            history, target_min, target_range
        )
        return (
            history_mean + model.predict(deviations)[:, 0]
        ) * target_range + target_min

    return with_arrays(
        windows,
        forecast,
        ["history", "target_min", "target_range"],
        "y_pred double",
        passthrough_columns,
    )
