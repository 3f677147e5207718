"""Ready-made jobs: one function of ``(spark, data_dir)`` per ridership question.

``data_dir`` holds the stored tables as ``<name>.parquet``: ``metro_hourly``
(the hourly fact), ``metro_raw_lines`` (landed raw CSV files, one row per
line), ``station_pages`` (landed station-feed pages), ``total_requests``,
``search_terms``, ``line_changes`` and ``station_mentions``.  Every job reads whole tables and returns a DataFrame;
jobs that write tables write them to fresh folders under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroflow.operators import dedupe, headers, ingest, line_service, lookups, search, spelling, stations
from metroflow.plans import (
    analytics,
    calendar_effects as effects,
    cards,
    estimates,
    fact_history,
    missing_hours,
    models,
    pipelines,
    quality,
    reports,
    station_health,
    traffic_summaries,
)
from metroflow.schema import FACT_COLUMNS, STORED_FACT_COLUMNS
from metroflow.session import fresh_dir, staged
from metroflow.sinks import writes
from metroflow.sinks.snapshots import read_published
from metroflow.sources import raw_csv, station_feed, tables

# --- standard reports ------------------------------------------------------------------------


def daily_station_totals(spark: SparkSession, data_dir: str, date: str = "2008-01-01") -> DataFrame:
    """For one service date, each station's AM, PM and all-day boardings and alightings (first row per key)."""
    return reports.daily_station_totals(tables.fact(spark, data_dir), date)


def avg_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders in the 08:00 slot over every stored row (NULL cells skipped), with the count averaged."""
    return reports.avg_overall(tables.fact(spark, data_dir))


def avg_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders in the 08:00 slot over boarding rows."""
    return reports.avg_filtered(tables.fact(spark, data_dir))


def avg_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders in the 08:00 slot per station key."""
    return reports.avg_grouped(tables.fact(spark, data_dir))


def avg_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders in the 08:00 slot, rounded half away from zero to two decimals."""
    return reports.avg_rounded(tables.fact(spark, data_dir))


def avg_null_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders in the 08:00 slot with NULL cells counted as zero."""
    return reports.avg_null_as_zero(tables.fact(spark, data_dir))


def key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row projected onto its lookup key (date, code, name, direction)."""
    return reports.key_projection(tables.fact(spark, data_dir))


def morning_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarding rows with their key and the seven morning slots 05:00-12:00."""
    return reports.morning_slice(tables.fact(spark, data_dir))


def filter_service_date(spark: SparkSession, data_dir: str, date: str = "2008-01-01") -> DataFrame:
    """The stored rows of one service date."""
    return reports.filter_service_date(tables.fact(spark, data_dir), date)


def filter_year_range(spark: SparkSession, data_dir: str, first: int = 2008, last: int = 2021) -> DataFrame:
    """The stored rows whose service year lies in a range."""
    return reports.filter_year_range(tables.fact(spark, data_dir), first, last)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of one date, code, name and direction, text compared ignoring case, accents and trailing spaces."""
    return reports.key_lookup(tables.fact(spark, data_dir))


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 stored rows under a total order of all columns."""
    return reports.preview_limit(tables.fact(spark, data_dir))


def nameless_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact without station names."""
    return reports.nameless_fact(tables.fact(spark, data_dir))


def distinct_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (date, code, name) of the fact."""
    return reports.distinct_station_days(tables.fact(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's AM, PM and all-day totals."""
    return reports.period_totals(tables.fact(spark, data_dir))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service date with quarter, Korean year-quarter label, season and weekday."""
    return reports.calendar_attributes(tables.fact(spark, data_dir))


def join_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its Korean weekday name."""
    return reports.with_weekday_names(tables.fact(spark, data_dir))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic row per (date, code, name, direction); repeats are not summed."""
    return dedupe.first_row_per_key(tables.fact(spark, data_dir))


def lookup_period_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a batch of period-total requests (AM, PM or all day of the first matching row)."""
    return lookups.lookup_period_total(tables.total_requests(spark, data_dir), tables.fact(spark, data_dir))


def sql_period_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same answers through a SQL function period_total(date, code, name, direction, period)."""
    return lookups.sql_period_total(spark, tables.total_requests(spark, data_dir), tables.fact(spark, data_dir))


# --- written tables --------------------------------------------------------------------------


def seasonal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create (or replace) the seasonal table and return it."""
    path = fresh_dir(spark, "seasonal")
    pipelines.publish_table(reports.seasonal_rows(tables.fact(spark, data_dir)), path)
    return read_published(spark, path)


def daily_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily AM/PM/all-day totals of every station and date, partitioned by year."""
    path = fresh_dir(spark, "daily_totals")
    daily = reports.daily_totals_all_dates(tables.fact(spark, data_dir))
    pipelines.publish_table(writes.gathered_by_year(daily), path, ["year"])
    return read_published(spark, path).drop("year")


def station_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact partitioned by year, files clustered by station and date; return it."""
    path = fresh_dir(spark, "fact_clustered")
    writes.clustered_rewrite(tables.fact(spark, data_dir), path)
    return spark.read.parquet(path).select(*STORED_FACT_COLUMNS, "year")


def latest_delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact cleaned of reruns and resends (replacing any earlier copy) and return it."""
    path = fresh_dir(spark, "fact_latest")
    pipelines.publish_table(dedupe.latest_delivery(tables.fact(spark, data_dir)), path)
    return read_published(spark, path).select(*STORED_FACT_COLUMNS)


def trusted_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per station, day and direction, free of reruns, resends and missing codes."""
    path = fresh_dir(spark, "trusted_fact")
    pipelines.build_trusted_fact(tables.fact(spark, data_dir), _stations(spark, data_dir), path, fresh_dir(spark, "unusable_rows"))
    return read_published(spark, path)


def traffic_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's traffic as the stored fact showed it after every load that changed it."""
    return fact_history.traffic_as_known(tables.fact(spark, data_dir))


def report_export(spark: SparkSession, data_dir: str, first: int = 2008, last: int = 2021,
                  line: str = "all") -> DataFrame:
    """Write the fact rows of a year range and a line as a CSV report; return the report read back."""
    fact = tables.fact(spark, data_dir)
    rows = reports.filter_year_range(fact, first, last)
    if line != "all":
        rows = stations.filter_by_line(rows, stations.sync_stations(tables.station_pages(spark, data_dir)), line)
    path = fresh_dir(spark, "report")
    writes.export_report_csv(rows, path)
    return writes.read_report_csv(spark, path)


# --- ingest of landed raw files ---------------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every landed CSV line, quotes honoured."""
    return raw_csv.csv_fields(tables.raw_lines(spark, data_dir))


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files an ingest reads, with line count, header and arrival time."""
    return raw_csv.landed_files(tables.raw_lines(spark, data_dir))


def header_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every landed CSV file, the fact column each raw header feeds (NULL: dropped)."""
    return headers.header_slot_map(tables.raw_lines(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed batch; return the rejected lines from the quarantine folder."""
    result = pipelines.ingest_ridership(tables.raw_lines(spark, data_dir), fresh_dir(spark, "fact"),
                                       fresh_dir(spark, "quarantine"))
    return read_published(spark, result.quarantine_path)


def ingest_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed batch into a fresh year-partitioned fact and return it."""
    result = pipelines.ingest_ridership(tables.raw_lines(spark, data_dir), fresh_dir(spark, "fact"),
                                       fresh_dir(spark, "quarantine"), fresh_dir(spark, "load_report"))
    return pipelines.read_ingested(spark, result.fact_path)


def boarding_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` raw boarding lines of the landed batch, parsed, without writing anything."""
    return ingest.boarding_preview(tables.raw_lines(spark, data_dir), n)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines read, loaded, rejected, header lines, NULL-key rows, dropped columns, file error."""
    return ingest.load_report(tables.raw_lines(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable file: data lines and boarding lines left after dropping repeated headers."""
    return ingest.boarding_line_counts(tables.raw_lines(spark, data_dir))


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned batch as the Korean-header CSV export and return it read back."""
    path = fresh_dir(spark, "clean_csv")
    pipelines.publish_clean_csv(ingest.clean_rows(tables.raw_lines(spark, data_dir)), path)
    return pipelines.read_published_csv(spark, path)


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact year-partitioned, append the cleaned landed batch, return the result."""
    path = fresh_dir(spark, "fact_appended")
    writes.write_fact(tables.fact(spark, data_dir).select(*FACT_COLUMNS, "source_file"), path)
    writes.append_fact(ingest.clean_rows(tables.raw_lines(spark, data_dir)), path)
    return spark.read.parquet(path).select(*FACT_COLUMNS, "source_file", "year")


def reload_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact year-partitioned, then replace the years present in the cleaned landed batch."""
    path = fresh_dir(spark, "fact_reloaded")
    writes.write_fact(tables.fact(spark, data_dir).select(*FACT_COLUMNS, "source_file"), path)
    # Stored first, so that checking the batch and writing it parse the raw lines once.
    writes.reload_years(staged(ingest.clean_rows(tables.raw_lines(spark, data_dir)), "batch"), path)
    return spark.read.parquet(path).select(*FACT_COLUMNS, "source_file")


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the years in the landed batch: what a reload would replace, lose or add."""
    return quality.reload_impact(tables.fact(spark, data_dir), ingest.clean_rows(tables.raw_lines(spark, data_dir)))


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add landed files and station pages to a fresh warehouse of the stored fact; return its refreshed daily totals."""
    warehouse = fresh_dir(spark, "warehouse")
    writes.write_fact(tables.fact(spark, data_dir).select(*FACT_COLUMNS, "source_file"), f"{warehouse}/fact")
    path = pipelines.monthly_refresh(tables.raw_lines(spark, data_dir), tables.station_pages(spark, data_dir), warehouse)
    return read_published(spark, path).drop("year")


def resent_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose whole content equals another file's."""
    return quality.resent_file_groups(tables.raw_lines(spark, data_dir))


# --- stations ---------------------------------------------------------------------------------


def paged_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened station rows of the landed feed pages, each run stopped at its first rowless page.

    Why each run ended (end page, error page, unparseable body, cap) is
    written beside it as the feed run report.
    """
    pages = tables.station_pages(spark, data_dir)
    pipelines.publish_table(station_feed.run_report(pages), fresh_dir(spark, "feed_runs"), require_rows=False)
    rows = station_feed.feed_rows(pages)
    return rows.select("feed", "run_date", "page_id", "pos", "STATION_CD", "STATION_NM", "LINE_NUM", "FR_CODE")


def sync_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the station table (replacing the stored one only when it has rows), with run and key reports."""
    result = pipelines.sync_stations(tables.station_pages(spark, data_dir), fresh_dir(spark, "stations"),
                                     fresh_dir(spark, "feed_runs"), fresh_dir(spark, "station_key_violations"))
    return read_published(spark, result.table_path)


def station_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows the (code, line) key would refuse: NULL parts or repeats."""
    return stations.station_key_violations(tables.station_pages(spark, data_dir))


def station_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations added, removed or changed between each feed's two latest runs."""
    return stations.station_feed_changes(tables.station_pages(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of the station table across all fetch runs, the latest run merged into the history."""
    path = fresh_dir(spark, "station_history")
    pipelines.build_station_history(tables.station_pages(spark, data_dir), path)
    return read_published(spark, path).select(*stations.HISTORY_COLUMNS)


def repair_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact with missing station codes taken from unambiguous station names; return it."""
    return staged(station_health.repair_station_codes(tables.fact(spark, data_dir), _stations(spark, data_dir)), "fact_repaired")


def station_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days for which a station has no data."""
    return station_health.station_data_gaps(tables.fact(spark, data_dir))


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which each station's traffic moved to another level, and both levels."""
    return station_health.station_level_shifts(tables.fact(spark, data_dir))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.sync_stations(tables.station_pages(spark, data_dir))


def join_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with the sorted lines serving its station."""
    return stations.with_station_lines(tables.fact(spark, data_dir), _stations(spark, data_dir))


def filter_by_line(spark: SparkSession, data_dir: str, line: str = "1호선") -> DataFrame:
    """Fact rows of stations on one line (or all rows)."""
    return stations.filter_by_line(tables.fact(spark, data_dir), _stations(spark, data_dir), line)


def line_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic per line, each station counted toward every line it serves."""
    return stations.line_daily_traffic(tables.fact(spark, data_dir), _stations(spark, data_dir))


def station_hourly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, hour slot and station: riders and share of the line's riders in that slot."""
    return stations.station_hourly_share(tables.fact(spark, data_dir), _stations(spark, data_dir))


def transfer_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of stations served by two or more lines."""
    return stations.transfer_station_traffic(tables.fact(spark, data_dir), _stations(spark, data_dir))


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes only in the fact or only in the station table."""
    return stations.unmatched_stations(tables.fact(spark, data_dir), _stations(spark, data_dir))


def station_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each typed search term, the stations whose name or code contains it."""
    return search.station_search(tables.search_terms(spark, data_dir), tables.fact(spark, data_dir))


def station_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations that hand-typed names probably mean, in spite of slips."""
    return spelling.station_spelling_matches(tables.station_mentions(spark, data_dir), tables.fact(spark, data_dir))


def line_traffic_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly traffic per line, by the lines that served each station on the day of travel."""
    return line_service.line_traffic_as_of(tables.fact(spark, data_dir), tables.line_changes(spark, data_dir))


def line_opening_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders a station gained when a line began to serve it, beside the change at all other stations."""
    return line_service.line_opening_effect(tables.fact(spark, data_dir), tables.line_changes(spark, data_dir))


# --- dashboard analyses -----------------------------------------------------------------------


def hourly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact unpivoted to one row per hour slot, NULL cells kept."""
    return analytics.hourly_long(tables.fact(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly boardings, alightings and traffic."""
    return analytics.yearly_trend(tables.fact(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n busiest stations over all years, with their latest name."""
    return analytics.top_stations(tables.fact(spark, data_dir), n)


def top_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest stations of each year."""
    return analytics.top_stations_per_year(tables.fact(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders per hour slot for boardings and for alightings."""
    return analytics.hourly_pattern(tables.fact(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders per weekday and hour slot."""
    return analytics.weekday_hour_heatmap(tables.fact(spark, data_dir))


def season_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders per season, direction and hour slot."""
    return analytics.season_hour_profile(tables.fact(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per weekday and direction, with days and riders per day."""
    return analytics.weekday_profile(tables.fact(spark, data_dir))


def peak_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per day of each season of each year, with peak and off-peak flags."""
    return analytics.peak_seasons(tables.fact(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: traffic, mean row totals per direction, busiest slot."""
    return analytics.kpi_summary(tables.fact(spark, data_dir))


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary cards of every year and line choice and return them."""
    return staged(cards.dashboard_cards(tables.fact(spark, data_dir), _stations(spark, data_dir)), "dashboard_cards")


def kpi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year percent change of traffic, boardings and alightings."""
    return analytics.kpi_change(tables.fact(spark, data_dir))


def station_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly boardings and alightings per station."""
    return analytics.station_monthly_totals(tables.fact(spark, data_dir))


def station_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's busiest hour slot per direction."""
    return analytics.station_peak_hour(tables.fact(spark, data_dir))


def net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and slot, boardings minus alightings."""
    return analytics.net_flow_by_hour(tables.fact(spark, data_dir))


def station_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, traffic and percent change from the year before."""
    return analytics.station_growth_yoy(tables.fact(spark, data_dir))


def station_share_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's share of its year's traffic."""
    return analytics.station_share_of_year(tables.fact(spark, data_dir))


def rolling_7day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, daily traffic and its trailing seven-day sum."""
    return analytics.rolling_7day_traffic(tables.fact(spark, data_dir))


def weekend_weekday_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, mean weekend daily traffic over mean weekday daily traffic."""
    return analytics.weekend_weekday_ratio(tables.fact(spark, data_dir))


def missing_direction_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with rows for only one direction."""
    return analytics.missing_direction_days(tables.fact(spark, data_dir))


def am_pm_split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and direction, morning and afternoon sums and the morning share."""
    return analytics.am_pm_split_by_year(tables.fact(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each station carried, with first and last dates."""
    return analytics.station_name_history(tables.fact(spark, data_dir))


# --- quality, estimates, models ---------------------------------------------------------------


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once, with row, version and file counts."""
    return quality.duplicate_key_report(tables.fact(spark, data_dir))


def delivery_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells a resend revised: per resent file, latest vs previous delivery, one row per changed cell."""
    return quality.delivery_revision_diff(tables.fact(spark, data_dir))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery of each monthly file: rows, data month, days late, resend flag."""
    return quality.late_delivery_report(tables.fact(spark, data_dir))


def approx_distinct_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, a HyperLogLog estimate of distinct station-days."""
    return estimates.approx_distinct_station_days(tables.fact(spark, data_dir))


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, approximate median, 90th and 99th percentile of daily station traffic."""
    return estimates.approx_traffic_quantiles(tables.fact(spark, data_dir))


def approx_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations carrying at least one percent of all traffic."""
    return estimates.approx_top_stations(tables.fact(spark, data_dir))


def anomalous_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days far (over 5 MADs) from the station's weekday median."""
    return models.anomalous_station_days(tables.fact(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the shape of their hourly profiles (k-means)."""
    return models.station_profile_clusters(tables.fact(spark, data_dir))


def ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily boardings and alightings forecast per station for the next week."""
    return models.ridership_forecast(tables.fact(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """The forecast for the last days of the fact, made without them, beside their riders and a same-weekday guess."""
    return models.forecast_backtest(tables.fact(spark, data_dir), horizon)


def missing_hour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders of the hours that files left empty, estimated from the station's other days and the rest of the day."""
    return missing_hours.missing_hour_estimates(dedupe.latest_delivery(tables.fact(spark, data_dir)))


def hidden_hour_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far these estimates, and plain means, are from known cells hidden from them."""
    return missing_hours.hidden_hour_errors(dedupe.latest_delivery(tables.fact(spark, data_dir)))


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the effects of weekday, season and trend on its daily traffic, with standard errors."""
    return effects.calendar_effects(tables.fact(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by year, season and weekday with every subtotal."""
    return traffic_summaries.traffic_cube(tables.fact(spark, data_dir))


def traffic_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches; answer from them how many stations and what traffic every range of years had."""
    path = fresh_dir(spark, "monthly_sketches")
    pipelines.publish_table(traffic_summaries.monthly_sketches(tables.fact(spark, data_dir)), path)
    return traffic_summaries.traffic_of_year_ranges(read_published(spark, path))


# --- further views ----------------------------------------------------------------------------


def feed_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-feed fetch run: pages landed and kept, rows, and why the run ended."""
    return station_feed.run_report(tables.station_pages(spark, data_dir))


def daily_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station key and date: boardings, alightings and traffic over every stored row."""
    return analytics.daily_station_traffic(tables.fact(spark, data_dir)).select(
        "station_id", "service_date", "boardings", "alightings", "traffic")


def station_hourly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station key: the 20 boarding then 20 alighting hour shares the clustering uses."""
    return models.hourly_profiles(tables.fact(spark, data_dir))
