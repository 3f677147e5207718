"""Physical plans: no Python on the row path, filters and column pruning reach the scan, broadcasts are bounded."""

from __future__ import annotations

import pytest

from metroflow import jobs
from metroflow.plans.fact_history import traffic_as_known, trusted_rows
from metroflow.plans.missing_hours import hidden_hour_errors
from metroflow.plans.station_health import repair_station_codes
from tests.test_search_and_dedupe import fact_df, r

FACT_JOBS = [
    "daily_station_totals", "avg_overall", "avg_grouped", "avg_rounded", "hourly_long", "yearly_trend",
    "top_stations", "top_stations_per_year", "hourly_pattern", "station_monthly_totals", "station_peak_hour",
    "net_flow_by_hour", "station_growth_yoy", "station_share_of_year", "rolling_7day_traffic",
    "weekend_weekday_ratio", "missing_direction_days", "weekday_hour_heatmap", "season_hour_profile",
    "am_pm_split_by_year", "key_lookup", "preview_limit", "first_row_per_key", "weekday_profile", "peak_seasons",
    "kpi_summary", "kpi_change", "filter_year_range", "station_search", "station_name_history",
    "duplicate_key_report", "period_totals", "calendar_attributes", "lookup_period_total", "join_weekday_names",
    "join_station_lines", "filter_by_line", "line_daily_traffic", "transfer_station_traffic", "unmatched_stations",
    "row_counts", "load_report", "header_slot_map", "csv_scan", "paged_json_scan", "station_key_violations",
    "station_feed_changes", "station_history", "late_delivery_report", "resent_file_groups",
    "approx_distinct_station_days", "approx_traffic_quantiles", "anomalous_station_days", "ridership_forecast",
    "station_hourly_share", "delivery_revision_diff", "daily_station_traffic", "station_hourly_profiles",
    "boarding_preview", "feed_run_report", "approx_top_stations", "traffic_as_known", "line_traffic_as_of",
    "line_opening_effect", "station_spelling_matches", "missing_hour_estimates", "traffic_cube", "traffic_sketches",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", FACT_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, data_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_date_filter_and_columns_reach_the_scan(spark, data_dir):
    p = plan(jobs.filter_service_date(spark, data_dir, "2010-06-01"))
    assert "PushedFilters: [IsNotNull(service_date), EqualTo(service_date,2010-06-01)]" in p
    p = plan(jobs.yearly_trend(spark, data_dir))
    assert "ReadSchema: struct<service_date:date,direction:string,h05:int" in p
    assert "source_file" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_aggregates_combine_map_side(spark, data_dir):
    p = plan(jobs.first_row_per_key(spark, data_dir))
    assert "partial_min" in p
    p = plan(jobs.top_stations(spark, data_dir))
    assert "TakeOrderedAndProject" in p


def test_weekday_names_join_is_broadcast(spark, data_dir):
    p = plan(jobs.join_weekday_names(spark, data_dir))
    assert "BroadcastHashJoin" in p


def test_load_report_parses_the_lines_in_one_scan(spark, data_dir):
    """The files and their headers are stored before, by one more scan."""
    p = plan(jobs.load_report(spark, data_dir))
    assert p.count("metro_raw_lines.parquet") == 1


@pytest.fixture(scope="module")
def few_rows(spark):
    return fact_df(spark, [r(code, "A", "승차", list(range(20))) for code in "1234"])


def test_hidden_hours_move_rows_by_the_keys_of_their_means_only(few_rows):
    p = plan(hidden_hour_errors(few_rows))
    assert "hashpartitioning(station_key" in p and "hashpartitioning(source_file" not in p


def test_code_repair_reads_each_row_once_and_leaves_it_in_place(few_rows):
    stations = few_rows.select("station_id", "station_name")
    p = plan(repair_station_codes(few_rows, stations, known=few_rows))
    assert sum("Scan" in line and "h24" in line for line in p.splitlines()) == 1
    assert "BroadcastHashJoin" in p and "Exchange hashpartitioning" not in p


def test_trusted_rows_move_once(few_rows):
    assert plan(trusted_rows(few_rows)).count("Exchange hashpartitioning") == 1


def test_traffic_as_known_compares_rows_after_they_moved(few_rows):
    """A task that compares rows as it reads them holds nearly all of them, since few repeat."""
    lines = plan(traffic_as_known(few_rows)).splitlines()
    first = max(i for i, line in enumerate(lines) if "HashAggregate(keys=" in line and "h05" in line)
    assert "Exchange hashpartitioning(source_file" in lines[first + 1]
