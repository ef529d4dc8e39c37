"""Declared table schemas and the constants the analyses use by default."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

USERS_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("has_labels", BooleanType(), False),
    ]
)

ACTIVITIES_SCHEMA = StructType(
    [
        StructField("activity_id", LongType(), False),
        StructField("user_id", StringType(), False),
        StructField("transportation_mode", StringType(), True),
        StructField("start_date_time", TimestampNTZType(), True),
        StructField("end_date_time", TimestampNTZType(), True),
        StructField("source_file", StringType(), False),
    ]
)

TRACKPOINTS_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("activity_id", LongType(), False),
        StructField("seq", IntegerType(), False),
        StructField("lat", DoubleType(), True),
        StructField("lon", DoubleType(), True),
        StructField("altitude", IntegerType(), True),
        StructField("date_days", DoubleType(), True),
        StructField("date_time", TimestampNTZType(), True),
    ]
)

TABLE_SCHEMAS = {
    "users": USERS_SCHEMA,
    "activities": ACTIVITIES_SCHEMA,
    "trackpoints": TRACKPOINTS_SCHEMA,
}

# Raw dataset, one row per directory or delivered file.
DATA_DIRS_SCHEMA = StructType([StructField("path", StringType(), False)])
LABELED_IDS_SCHEMA = StructType([StructField("line", StringType(), False)])
RAW_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("content", StringType(), False),
        StructField("modified_at", TimestampType(), False),
    ]
)

RAW_SCHEMAS = {
    "data_dirs": DATA_DIRS_SCHEMA,
    "labeled_ids": LABELED_IDS_SCHEMA,
    "plt_files": RAW_FILES_SCHEMA,
    "label_files": RAW_FILES_SCHEMA,
}

# Trajectory files with more point lines than this are dropped at load.
MAX_POINTS = 2500
# Number of header lines at the top of a trajectory file.
TRAJECTORY_HEADER_LINES = 6
# Number of header lines at the top of a labels.txt file.
LABEL_HEADER_LINES = 1
# Altitude value that marks an invalid reading.
INVALID_ALTITUDE = -777
# A gap of this many seconds or more between consecutive points is a recording gap.
MIN_GAP_S = 300
# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
# Decimals of the location grid: a cell is lat and lon rounded to 3 decimals.
CELL_DECIMALS = 3
# Default landmark cell (the Forbidden City in Beijing).
LANDMARK_LAT = 39.916
LANDMARK_LON = 116.397
# Feet to metres, for reporting altitude gain in metres.
FEET_TO_METRES = 0.3048
