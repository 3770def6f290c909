"""Flatten snapshot documents into typed readings, pivot them by pollutant, and compute daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.documents import get_value_at_path
from lakemill.functions.numbers import parse_number
from lakemill.operators.flatten import flatten_array
from lakemill.operators.ordering import latest_per_key
from lakemill.operators.rollup import roll_up
from lakemill.plans.air_quality.raw import FORMAT, RECENCY

PLACES = ("country", "state", "city", "station")
COORDINATES = ("latitude", "longitude")
READINGS = ("pollutant_max", "pollutant_min", "pollutant_avg")

# Maps each pollutant column of the wide table to its source pollutant ID.
POLLUTANTS = {
    "pm25_avg": "PM2.5",
    "pm10_avg": "PM10",
    "so2_avg": "SO2",
    "no2_avg": "NO2",
    "nh3_avg": "NH3",
    "co_avg": "CO",
    "o3_avg": "OZONE",
}

CLEAN_COLUMNS = (
    "index_record_ts",
    "record_no",
    *PLACES,
    *COORDINATES,
    "pollutant_id",
    *READINGS,
    "stg_file_name",
)
WIDE_COLUMNS = ("index_record_ts", *PLACES, *COORDINATES, *POLLUTANTS)


def current_documents(documents: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest document per snapshot timestamp.

    Deduplicating before flattening avoids exploding the records of superseded documents.
    """
    return latest_per_key(documents, ["index_record_ts"], [*RECENCY, *tie_breakers])


def clean_readings(documents: DataFrame, fill_value: int | None = 0) -> DataFrame:
    """Flatten documents into one typed row per record, keeping the document-level columns.

    Underscores in location names are replaced with spaces. Readings are rounded to integers, and missing or
    non-numeric readings, such as ``NA``, are set to ``fill_value``. Non-numeric coordinates become null.
    """
    field_names = (*PLACES, *COORDINATES, "pollutant_id", *READINGS)
    schema = f"array<struct<{', '.join(f'{name}: string' for name in field_names)}>>"
    records = flatten_array(
        documents,
        get_value_at_path(F.col("document"), "$.records", schema),
        "record_no",
        "record",
    )
    text_cols = {name: FORMAT.tidy(F.col("record")[name]) for name in field_names}
    return records.withColumns(
        {
            **{
                name: F.replace(text_cols[name], F.lit("_"), F.lit(" "))
                for name in PLACES
            },
            **{
                name: parse_number(text_cols[name], "decimal(12,7)")
                for name in COORDINATES
            },
            "pollutant_id": text_cols["pollutant_id"],
            **{
                name: F.coalesce(
                    parse_number(text_cols[name], "bigint"), F.lit(fill_value)
                )
                for name in READINGS
            },
            "reading_date": F.to_date("index_record_ts"),
        }
    ).drop("document", "record")


def wide_readings(readings: DataFrame) -> DataFrame:
    """Pivot to one row per snapshot and station, with the maximum average for each pollutant, or 0 if missing."""
    pollutant_aggs = (
        F.zeroifnull(
            F.max(F.when(F.col("pollutant_id") == pollutant, F.col("pollutant_avg")))
        ).alias(column)
        for column, pollutant in POLLUTANTS.items()
    )
    return readings.groupBy(
        "reading_date", "index_record_ts", *PLACES, *COORDINATES
    ).agg(*pollutant_aggs)


def daily_fine_dust(pivoted_readings: DataFrame) -> DataFrame:
    """Compute daily mean and maximum PM2.5 by city, by state and overall."""
    per_station = pivoted_readings.groupBy(
        "reading_date", "state", "city", "station"
    ).agg(
        F.count("*").alias("readings"),
        F.sum(F.col("pm25_avg").cast("double")).alias("total"),
        F.max("pm25_avg").alias("highest"),
    )
    return roll_up(
        per_station,
        ["reading_date"],
        ["state", "city"],
        "grouping_level",
        F.sum("readings").alias("station_readings"),
        F.count_distinct("station").alias("stations"),
        (F.sum("total") / F.sum("readings")).alias("pm25_mean"),
        F.max("highest").alias("pm25_max"),
    )
