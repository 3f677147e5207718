"""Column names, slot lists and fixed vocabularies of the ridership data."""

from __future__ import annotations

from pyspark.sql import types as T

# Hour slots: h05 holds riders in the hour starting 05:00 ... h23 the hour
# starting 23:00, h24 riders after midnight kept on the same service date.
SLOT_HOURS: list[int] = list(range(5, 25))
SLOTS: list[str] = [f"h{h:02d}" for h in SLOT_HOURS]
AM_SLOTS: list[str] = [f"h{h:02d}" for h in range(5, 12)]   # 05:00 .. 11:59
PM_SLOTS: list[str] = [f"h{h:02d}" for h in range(12, 25)]  # 12:00 .. after midnight

KEY: list[str] = ["service_date", "station_id", "station_name", "direction"]

# The cleaned fact as written by the ingest (plus year as partition column).
FACT_COLUMNS: list[str] = ["service_date", "weekday", "station_id", "station_name", "direction", *SLOTS]
STORED_FACT_COLUMNS: list[str] = [*FACT_COLUMNS, "source_file", "loaded_at"]

# Direction values as they appear in the data.
BOARDING = "승차"
ALIGHTING = "하차"
DIRECTIONS: list[str] = [BOARDING, ALIGHTING]

# Korean weekday names, Monday (0) to Sunday (6).
WEEKDAY_NAMES: list[tuple[int, str]] = [
    (0, "월요일"), (1, "화요일"), (2, "수요일"), (3, "목요일"),
    (4, "금요일"), (5, "토요일"), (6, "일요일"),
]

# Seasons by calendar month: spring 3-5, summer 6-8, autumn 9-11, winter otherwise.
SPRING, SUMMER, AUTUMN, WINTER = "봄", "여름", "가을", "겨울"

# Column names of the cleaned CSV export, in order (Korean headers as the
# raw files use them): date, weekday, station code, station name, direction,
# then the 20 hour slots.
CLEAN_CSV_HEADERS: list[str] = [
    "날짜", "요일", "역번호", "역명", "구분",
    "05~06", "06~07", "07~08", "08~09", "09~10",
    "10~11", "11~12", "12~13", "13~14", "14~15",
    "15~16", "16~17", "17~18", "18~19", "19~20",
    "20~21", "21~22", "22~23", "23~24", "24~",
]

# Header words of the raw files: date, station code, station name, and the
# prefix of the direction (and station kind) columns.
HEADER_DATE = "날짜"
HEADER_STATION_ID = "역번호"
HEADER_STATION_NAME = "역명"
HEADER_DIRECTION_PREFIX = "구분"
HEADER_BEFORE = "이전"   # "before": the first slot
HEADER_AFTER = "이후"    # "after": the last slot(s)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("direction", T.StringType()),
        *[T.StructField(s, T.IntegerType()) for s in SLOTS],
    ]
)

STORED_FACT_SCHEMA = T.StructType(
    [*FACT_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

STATION_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("start_index", T.IntegerType()),
        T.StructField("end_index", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# JSON layout of one station-feed page.
STATION_ROW_TYPE = T.StructType(
    [
        T.StructField("STATION_CD", T.StringType()),
        T.StructField("STATION_NM", T.StringType()),
        T.StructField("LINE_NUM", T.StringType()),
        T.StructField("FR_CODE", T.StringType()),
    ]
)
_RESULT_TYPE = T.StructType([T.StructField("CODE", T.StringType()), T.StructField("MESSAGE", T.StringType())])
STATION_PAGE_TYPE = T.StructType(
    [
        T.StructField(
            "SearchSTNBySubwayLineInfo",
            T.StructType(
                [
                    T.StructField("list_total_count", T.LongType()),
                    T.StructField("RESULT", _RESULT_TYPE),
                    T.StructField("row", T.ArrayType(STATION_ROW_TYPE)),
                ]
            ),
        ),
        T.StructField("RESULT", _RESULT_TYPE),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("external_code", T.StringType()),
    ]
)
