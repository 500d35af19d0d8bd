"""Field lists and column orders of the feeds and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Station item fields, in the order the staged station table lists them.
STATION_FIELDS = [
    "notation", "RLOIid", "catchmentName", "dateOpened", "datumOffset", "downstageScale",
    "easting", "gridReference", "label", "lat", "long", "northing", "riverName", "stageScale",
    "stationReference", "status", "town", "wiskiID",
]

# Station fields that may arrive as a JSON scalar or a JSON array.
STATION_ARRAY_FIELDS = [
    "RLOIid", "catchmentName", "dateOpened", "easting", "label", "lat", "long", "northing", "status",
]

# Measure fields after staging; the station URL becomes a bare key and moves last.
MEASURE_FIELDS = [
    "notation", "datumType", "label", "parameter", "parameterName", "period", "qualifier",
    "stationReference", "unit", "unitName", "valueType", "station",
]

FACT_COLUMNS = ["dateTime", "measure", "value"]

# Published station dimension, in output order, with its contract types.
STATION_DIMENSION = StructType([
    StructField("notation", StringType()),
    StructField("RLOIid", StringType()),
    StructField("catchmentName", StringType()),
    StructField("dateOpened", DateType()),
    StructField("easting", IntegerType()),
    StructField("label", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("northing", IntegerType()),
    StructField("riverName", StringType()),
    StructField("stageScale", StringType()),
    StructField("stationReference", StringType()),
    StructField("status", StringType()),
    StructField("town", StringType()),
    StructField("wiskiID", StringType()),
    StructField("datumOffset", DoubleType()),
    StructField("gridReference", StringType()),
    StructField("downstageScale", StringType()),
])

# Measure attributes the wide table carries, with the renamed label.
MEASURE_ATTRIBUTES = [
    "datumType", "m_label", "parameter", "parameterName", "period", "qualifier", "unit",
    "unitName", "valueType", "station",
]

# Station attributes the wide table carries, with the renamed label.
STATION_ATTRIBUTES = [
    "RLOIid", "catchmentName", "dateOpened", "easting", "s_label", "latitude", "longitude",
    "northing", "riverName", "stageScale", "stationReference", "status", "town", "wiskiID",
    "datumOffset", "gridReference", "downstageScale",
]

READING_ITEM = StructType([
    StructField("dateTime", TimestampType()),
    StructField("measure", StringType()),
    StructField("value", StringType()),
])

# A landed poll of the latest-readings endpoint.
POLL_SCHEMA = StructType([
    StructField("poll_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("items", ArrayType(READING_ITEM)),
])
