"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 91 measurement columns of a weather observation, in table order.
MEASURES = (
    "D1H dd dn dr dsd dx ff ffs fsd fx fxs gff gffs "
    "h h1 h2 h3 hc hc1 hc2 hc3 n n1 n2 n3 nc nc1 nc2 nc3 "
    "p0 pp pg pr ps pwc Q1H Q24H qg qgn qgx qnh "
    "R12H R1H R24H R6H rg rh rh10 "
    "Sav1H Sax1H Sax3H Sax6H sq ss Sx1H Sx3H Sx6H "
    "t10 ta tb tb1 Tb1n6 Tb1x6 tb2 Tb2n6 Tb2x6 tb3 tb4 tb5 td td10 "
    "tg tgn Tgn12 Tgn14 Tgn6 tn Tn12 Tn14 Tn6 tsd tx Tx12 Tx24 Tx6 "
    "vv W10 W10_10 ww ww_10 zm"
).split()

# Constant metadata columns carried as bytes.
METADATA_COLUMNS = ("iso_dataset", "product", "projection", "nhc", "za")

# Per-station columns of a snapshot besides the station code.
STATION_COLUMNS = ("wsi", "stationname", "lat", "lon", "height")

OBSERVATION_SCHEMA = StructType(
    [
        StructField("wsi", StringType()),
        StructField("stationname", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("height", DoubleType()),
        *[StructField(m, DoubleType()) for m in MEASURES],
        *[StructField(m, BinaryType()) for m in METADATA_COLUMNS],
        StructField("station", StringType()),
        StructField("time", LongType()),
        StructField("datetime", TimestampNTZType()),
    ]
)

SNAPSHOT_GRID_SCHEMA = StructType(
    [
        StructField("filename", StringType()),
        StructField("created", TimestampNTZType()),
        StructField("station", ArrayType(StringType())),
        StructField("stationname", ArrayType(StringType())),
        StructField("wsi", ArrayType(StringType())),
        StructField("lat", ArrayType(DoubleType())),
        StructField("lon", ArrayType(DoubleType())),
        StructField("height", ArrayType(DoubleType())),
        StructField("time", ArrayType(LongType())),
        *[StructField(m, ArrayType(ArrayType(DoubleType()))) for m in MEASURES],
        StructField("iso_dataset", BinaryType()),
    ]
)

FEED_FILE_SCHEMA = StructType(
    [
        StructField("filename", StringType()),
        StructField("size", LongType()),
        StructField("created", TimestampNTZType()),
        StructField("last_modified", TimestampNTZType()),
    ]
)

# Columns of a monthly trip file, in file order.
TRIP_COLUMNS = (
    "VendorID lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag RatecodeID "
    "PULocationID DOLocationID passenger_count trip_distance fare_amount extra mta_tax "
    "tip_amount tolls_amount ehail_fee improvement_surcharge total_amount payment_type "
    "trip_type congestion_surcharge"
).split()

RAW_TRIP_SCHEMA = StructType(
    [StructField("source_file", StringType())] + [StructField(c, StringType()) for c in TRIP_COLUMNS]
)

# Declared types of the trip columns.
TRIP_TYPES = {
    "VendorID": "tinyint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "RatecodeID": "tinyint",
    "PULocationID": "smallint",
    "DOLocationID": "smallint",
    "passenger_count": "tinyint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "tinyint",
    "trip_type": "tinyint",
    "congestion_surcharge": "double",
}

TAXI_ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", LongType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)
