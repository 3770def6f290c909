"""Reference implementation of the air quality jobs, processing one file at a time."""

import re
from datetime import datetime

from tests.models.values import (
    at,
    documents,
    enumerate_array,
    group_rows,
    non_null_values,
    md5,
    select_columns,
    to_decimal,
    to_integer,
    to_trimmed_text,
    parse_whole_number,
)

STATION_KEY = (
    "index_record_ts",
    "country",
    "state",
    "city",
    "station",
    "latitude",
    "longitude",
)
POLLUTANTS = {
    "PM2.5": "pm25",
    "PM10": "pm10",
    "SO2": "so2",
    "NO2": "no2",
    "NH3": "nh3",
    "CO": "co",
    "OZONE": "o3",
}


def parse_snapshot_time(document):
    raw_timestamp = to_trimmed_text(at(document, "records", 0, "last_update")) or ""
    try:
        timestamp = datetime.strptime(raw_timestamp, "%d-%m-%Y %H:%M:%S")
    except ValueError:
        return None
    return (
        timestamp
        if re.fullmatch(r"\d\d-\d\d-\d{4} \d\d:\d\d:\d\d", raw_timestamp, re.ASCII)
        else None
    )


def fault(document):
    if parse_snapshot_time(document) is None:
        return "bad_time"
    return "no_version" if at(document, "version") is None else None


def find_rejects(files):
    rejects = []
    for file in files:
        parsed_docs = documents(file)
        reasons = (
            [(0, "bad_json")]
            if parsed_docs is None
            else [(n, fault(document)) for n, document in parsed_docs]
        )
        rejects += [
            {"stg_file_name": file["file_name"], "doc_no": n, "reason": reason}
            for n, reason in reasons
            if reason
        ]
    return rejects


def raw(files):
    return [
        {
            "stg_file_name": file["file_name"],
            "doc_no": doc_no,
            "index_record_ts": parse_snapshot_time(document),
            "json_data_records": parse_whole_number(at(document, "total")),
            "json_version": to_trimmed_text(document["version"]),
            "stg_file_load_ts": file["last_modified"],
            "stg_file_md5": md5(file),
            "document": document,
        }
        for file in files
        for doc_no, document in documents(file) or []
        if not fault(document)
    ]


def rank_snapshots(files, transform=list):
    rows = []
    for versions in group_rows(transform(raw(files)), "index_record_ts").values():
        versions.sort(
            key=lambda row: (
                row["stg_file_load_ts"],
                row["stg_file_name"],
                row["doc_no"],
            ),
            reverse=True,
        )
        rows += [
            row | {"latest_file_rank": rank} for rank, row in enumerate(versions, 1)
        ]
    return rows


def clean(files, transform=list):
    rows = []
    for latest in group_rows(rank_snapshots(files, transform), "latest_file_rank")[
        (1,)
    ]:
        for record_no, record in enumerate_array(latest["document"]["records"]):
            row = select_columns(latest, "index_record_ts", "stg_file_name") | {
                "record_no": record_no
            }
            row["pollutant_id"] = to_trimmed_text(at(record, "pollutant_id"))
            for name in ("country", "state", "city", "station"):
                location = to_trimmed_text(at(record, name))
                row[name] = location and location.replace("_", " ")
            for name in ("latitude", "longitude"):
                row[name] = to_decimal(to_trimmed_text(at(record, name)), 12, 7)
            for name in ("pollutant_max", "pollutant_min", "pollutant_avg"):
                row[name] = to_integer(to_trimmed_text(at(record, name))) or 0
            rows.append(row)
    return rows


def pivot_readings(files, transform=list):
    rows = []
    for readings in group_rows(clean(files, transform), *STATION_KEY).values():
        row = select_columns(readings[0], *STATION_KEY)
        for pollutant, column in POLLUTANTS.items():
            averages = [
                reading["pollutant_avg"]
                for reading in readings
                if reading["pollutant_id"] == pollutant
            ]
            row[f"{column}_avg"] = max(averages, default=0)
        rows.append(row)
    return rows


def snapshot_states(files):
    stations = group_rows(pivot_readings(files), "index_record_ts")
    return [
        select_columns(readings[0], "index_record_ts", "stg_file_name")
        | {
            "clean_rows": len(readings),
            "wide_rows": len(stations[snapshot]),
            "pm25_total": sum(non_null_values(stations[snapshot], "pm25_avg")),
        }
        for snapshot, readings in group_rows(clean(files), "index_record_ts").items()
    ]


def daily_rollup(files):
    rolled_up = {0: [], 1: ["city"], 3: ["city", "state"]}
    levels = [
        {"grouping_level": level} | dict.fromkeys(columns)
        for level, columns in rolled_up.items()
    ]
    expanded = [
        row | level | {"reading_date": row["index_record_ts"].date()}
        for row in pivot_readings(files)
        for level in levels
    ]
    group_cols = ("grouping_level", "reading_date", "state", "city")
    return [
        select_columns(rows[0], *group_cols)
        | {
            "station_readings": len(rows),
            "stations": len(set(non_null_values(rows, "station"))),
            "pm25_mean": sum(non_null_values(rows, "pm25_avg")) / len(rows),
            "pm25_max": max(non_null_values(rows, "pm25_avg")),
        }
        for rows in group_rows(expanded, *group_cols).values()
    ]
