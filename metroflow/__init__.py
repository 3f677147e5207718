"""metroflow: subway ridership analytics on Apache Spark.

The package turns landed hourly boarding/alighting CSV files and paged
station-feed JSON into clean, year-partitioned tables and answers the
ridership questions asked of them (daily AM/PM totals, trends, busiest
stations, hourly/weekday/seasonal patterns, data-quality reports).

Every function takes and returns Spark DataFrames (or Columns); the caller
owns the SparkSession.  ``metroflow.jobs`` offers one ready-made job per
question, each a function of ``(spark, data_dir)``.
"""

__all__ = ["schema"]
