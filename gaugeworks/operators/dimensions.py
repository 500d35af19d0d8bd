"""The published dimensions, derived from the open versions of the histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import compact_or_scalar, first_or_scalar
from gaugeworks.schemas import MEASURE_FIELDS, STATION_DIMENSION
from gaugeworks.operators.history import open_versions


def whole_number(c: Column) -> Column:
    """Text such as ``637679`` or ``637679.0`` as an INT; bad text fails under ANSI casts."""
    return F.round(F.trim(c).cast("double"), 0).cast("int")


def station_attributes(versions: DataFrame) -> list[Column]:
    """The 18 published station columns of a station version, in published order.

    Array-or-scalar fields that hold one value take the first element; the text fields
    keep an array as compact JSON. Empty arrays and null first elements give NULL.
    """
    typed = {
        "notation": F.col("notation"),
        "RLOIid": first_or_scalar("RLOIid"),
        "catchmentName": compact_or_scalar("catchmentName"),
        "dateOpened": F.to_date(first_or_scalar("dateOpened"), "yyyy-MM-dd"),
        "easting": whole_number(first_or_scalar("easting")),
        "label": compact_or_scalar("label"),
        "latitude": F.trim(first_or_scalar("lat")).cast("double"),
        "longitude": F.trim(first_or_scalar("long")).cast("double"),
        "northing": whole_number(first_or_scalar("northing")),
        "status": compact_or_scalar("status"),
    }
    return [typed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in STATION_DIMENSION.fields]


def station_dimension(history: DataFrame) -> DataFrame:
    """One row per open station version, typed as the dimension publishes it."""
    return open_versions(history).select(*station_attributes(history))


def measure_dimension(history: DataFrame) -> DataFrame:
    """One row per open measure version, its 12 staged fields unchanged."""
    return open_versions(history).select(*MEASURE_FIELDS)
