import math
import re
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from millrace.plans import demand, load_equivalent_sql
from millrace.plans.demand.forecasts import forecast_week
from millrace.plans.demand.sources import SOURCE_FORMATS, join_sources, read_sources
from millrace.sources.formats import FileFormat
from millrace.sources.outputs import Outputs
from millrace.sources.tables import WEATHER_READINGS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_cached_rdd_ids,
    get_physical_plan,
    with_read_counter,
    collect_tuples,
)


def write_extracts(directory: Path, sales_lines: list[str]) -> str:
    """Write the sales, store-to-station and weather CSV extracts and return their directory.

    Stores 1 and 2 map to station 7, which has one dated weather report. Store 3 has a null station, and one
    mapping has a null store.
    """
    missing_readings = ",M" * len(WEATHER_READINGS)
    extracts = {
        "store_units": ["sale_date,store_nbr,item_nbr,units", *sales_lines],
        "store_stations": ["store_nbr,station_nbr", "1,7", "2,7", "3,", ",7"],
        "station_weather": [
            ",".join(["station_nbr", "obs_date", *WEATHER_READINGS]),
            *(key + missing_readings for key in ("7,2013-01-01", "7,", ",2013-01-01")),
        ],
    }
    for name, lines in extracts.items():
        (directory / f"{name}.csv").write_text("\n".join(lines))
    return str(directory)


def test_csv_merge_preserves_values_except_empty_strings(spark, awkward_dir, tmp_path):
    sources = read_sources(spark, awkward_dir)
    for source_df, (name, file_format) in zip(sources, SOURCE_FORMATS.items()):
        file_format.write(source_df, str(tmp_path / f"{name}.csv"))
    assert_same_rows(
        collect_tuples(demand.merge_csv_sources(spark, str(tmp_path))),
        collect_tuples(join_sources(*sources).replace("", None)),
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_csv_merge_parses_sales_once_and_leaves_nothing_cached(
    spark, configure, monkeypatch, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    read_counter = spark.sparkContext.accumulator(0)
    original_read = FileFormat.read
    cached_before = get_cached_rdd_ids(spark)

    def read_with_counter(*args):
        df = original_read(*args)
        return with_read_counter(df, read_counter) if df.columns[-1] == "units" else df

    monkeypatch.setattr(FileFormat, "read", read_with_counter)
    extracts_dir = write_extracts(
        tmp_path, [f"2013-01-01,1,{item},5" for item in range(2000)]
    )
    assert (
        demand.merge_csv_sources(spark, extracts_dir).count()
        == read_counter.value
        == 2000
    )
    assert get_cached_rdd_ids(spark) <= cached_before


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_csv_merge_drops_null_join_keys_but_keeps_duplicates_and_other_nulls(
    spark, configure, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    matched_lines = ["2013-01-01,1,4,5", "2013-01-01,1,4,5", "2013-01-01,2,,"]
    unmatched_lines = [
        ",1,4,5",
        "2013-01-01,,4,5",
        "2013-01-01,3,4,5",
        "2013-01-01,9,4,5",
        "2013-01-02,1,4,5",
    ]
    merged_df = demand.merge_csv_sources(
        spark, write_extracts(tmp_path, matched_lines + unmatched_lines)
    )
    expected_weather = (7, *["M"] * len(WEATHER_READINGS))
    expected_sales = [(1, 4, 5), (1, 4, 5), (2, None, None)]
    assert_same_rows(
        collect_tuples(merged_df),
        [(date(2013, 1, 1), *sale, *expected_weather) for sale in expected_sales],
    )


def test_output_tables_include_code_indicators_and_one_hot_stations(
    spark, awkward_dir, tmp_path
):
    demand.demand_modelling_table(spark, awkward_dir, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    cleaned_df = outputs.table("cleaned").read()
    indicator_columns = [
        name for name in cleaned_df.columns if name.startswith("code_")
    ]
    assert all(
        sum(row[1:]) == len(row.codes)
        for row in cleaned_df.select("codes", *indicator_columns).collect()
    )
    stations = {
        (row.station_index, *row.station_one_hot)
        for row in outputs.table("modelling").read().collect()
    }
    assert stations == {(0, 1.0, 0.0), (1, 0.0, 1.0)}
    assert outputs.load("columns_out_of_range") == {}


def test_horizon_windows_hold_out_whole_series(spark, small_dir):
    windows_df = demand.demand_multi_horizon_windows(spark, small_dir)
    assert_matches_sql(
        windows_df.drop("split_name"),
        small_dir,
        load_equivalent_sql(demand, "horizon_windows"),
    )
    splits = collect_tuples(windows_df.select("unique_id", "split_name").distinct())
    assert len(dict(splits)) == len(splits)
    assert [split for _, split in splits].count("val") == math.ceil(len(splits) / 5)


def test_weekly_model_beats_naive_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    forecasts_df = demand.demand_weekly_forecast(spark, medium_dir, str(tmp_path))
    windows_df = demand.demand_weekly_sequences(spark, medium_dir).where(
        "split_name != 'train'"
    )
    rescored_df = forecast_week(windows_df, str(tmp_path)).withColumnRenamed(
        "y", "y_true"
    )
    assert_same_rows(
        collect_tuples(rescored_df.select(*forecasts_df.columns)),
        collect_tuples(forecasts_df),
    )

    test_rows = rescored_df.where("split_name = 'test'").collect()
    rmse = np.sqrt(np.mean([(row.y_pred - row.y_true) ** 2 for row in test_rows]))
    assert rmse < np.sqrt(
        np.mean([(7 * row.history[-1] - row.y_true) ** 2 for row in test_rows])
    )
    assert Outputs(spark, str(tmp_path)).load("weekly_metrics")["test"][
        "rmse"
    ] == pytest.approx(rmse)


def test_every_horizon_beats_naive_baseline_on_held_out_series(
    spark, medium_dir, tmp_path
):
    forecasts_df = demand.demand_multi_horizon_forecast(
        spark, medium_dir, str(tmp_path)
    )
    windows_df = demand.demand_multi_horizon_windows(spark, medium_dir)
    series_ids = sorted(
        (row.unique_id for row in windows_df.select("unique_id").distinct().collect()),
        key=lambda series_id: list(map(int, series_id.split("_"))),
    )
    joined_pdf = forecasts_df.join(
        windows_df.select("unique_id", "end_date", "history"), ["unique_id", "end_date"]
    ).toPandas()
    assert set(joined_pdf.unique_id) == set(series_ids[::5])

    y_true = np.stack(joined_pdf.y_season)
    last_observed = np.stack(joined_pdf.history)[:, -1:]
    reported_mse = Outputs(spark, str(tmp_path)).load("multi_horizon_mse")["validation"]
    for horizon, days in (("week", 7), ("month", 30), ("season", 90)):
        mse = ((np.stack(joined_pdf[f"pred_{horizon}"]) - y_true[:, :days]) ** 2).mean()
        assert (
            mse == pytest.approx(reported_mse[horizon])
            and mse < ((last_observed - y_true[:, :days]) ** 2).mean()
        )


def test_next_week_forecast_covers_every_series_with_enough_history(spark, medium_dir):
    daily_by_series = (
        demand.demand_dense_calendar(spark, medium_dir)
        .toPandas()
        .sort_values("sale_date")
        .groupby("unique_id")
    )
    expected = [
        (
            series_id,
            days.sale_date.iloc[-1],
            len(days),
            float(days.units[-28:].sum() / 4) if len(days) >= 60 else None,
        )
        for series_id, days in daily_by_series
        if days.units.sum()
    ]
    forecasts_df = demand.demand_next_week_forecast(spark, medium_dir)
    assert_same_rows(collect_tuples(forecasts_df.drop("y_pred")), expected)
    forecasts_pdf = forecasts_df.toPandas()
    assert (forecasts_pdf.y_pred.isna() == forecasts_pdf.recent_week.isna()).all()
    assert (
        forecasts_pdf.y_pred - forecasts_pdf.recent_week
    ).abs().sum() <= 0.3 * forecasts_pdf.recent_week.sum()


def test_daily_coverage_does_not_broadcast_weather_reports(spark, small_dir):
    plan = get_physical_plan(demand.demand_daily_coverage(spark, small_dir))
    assert re.findall(r"\) (\w+Join)\nLeft keys .*sale_date", plan) == ["SortMergeJoin"]
