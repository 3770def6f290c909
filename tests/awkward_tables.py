"""Small edge-case tables that exercise the boundary conditions of every rule.

All data is synthetic, including the people, their card and ID numbers, and the malformed files.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BOM = "\N{BYTE ORDER MARK}"


def august(day, hour=0):
    return datetime(2025, 8, day, hour)


def snapshot(timestamp, *records, **overrides):
    """Build an air-quality document whose records default to the given timestamp."""
    defaults = {
        "country": "Ardu_Vel",
        "state": "North",
        "city": "Kel",
        "station": "A",
        "last_update": timestamp,
    }
    defaults |= {
        "latitude": "1.5",
        "longitude": "2.5",
        "pollutant_id": "PM2.5",
        "pollutant_avg": "10",
    }
    return {
        "version": "1",
        "total": len(records),
        "records": [defaults | record for record in records],
    } | overrides


def ball(batter, runs=0, bowler="Bo", **overrides):
    extras = sum(overrides.get("extras", {}).values())
    runs_breakdown = {"batter": runs, "extras": extras, "total": runs + extras}
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": "Al",
        "runs": runs_breakdown,
    } | overrides


def match(match_number, *deliveries, **info_overrides):
    """Build a cricket match document in which the Reds face the given deliveries in one over."""
    defaults = {
        "match_type_number": match_number,
        "match_type": "T20",
        "overs": 20,
        "balls_per_over": 6,
        "dates": ["2024-02-27"],
        "venue": "Oval",
        "city": "Kel",
        "teams": ["Reds", "St. Blues"],
        "toss": {"winner": "Reds", "decision": "bat"},
        "outcome": {"winner": "Reds"},
        "officials": {"match_referees": ["Ref"], "umpires": ["Ump", "Ref"]},
        "players": {"Reds": ["Al", "Sam"], "St. Blues": ["Bo", "Sam"]},
    }
    innings = [{"team": "Reds", "overs": [{"over": 0, "deliveries": list(deliveries)}]}]
    return {
        "meta": {"revision": 1},
        "info": defaults | info_overrides,
        "innings": innings,
    }


def _air_quality_files():
    noon = "01-08-2025 12:00:00"
    evening = "01-08-2025 18:00:00"
    readings = [
        "12.5",
        "-12.5",
        "NA",
        "",
        " 7 ",
        3.49,
        None,
        "1e2",
        "9223372036854775808",
        True,
        "１２",
        {"a": 1},
    ]
    edge_case_records = [
        {"station": f"S_{n}", "pollutant_avg": value, "pollutant_min": value}
        for n, value in enumerate(readings)
    ]
    edge_case_records += [
        {
            "state": None,
            "city": " _Old_Town ",
            "latitude": "99999.99999995",
            "longitude": 12.12345675,
        },
        {
            "state": None,
            "city": None,
            "station": None,
            "latitude": "NA",
            "pollutant_id": "pm10",
        },
        {"pollutant_id": " OZONE ", "pollutant_avg": "-4", "last_update": "NA"},
        {"pollutant_id": "OZONE", "pollutant_avg": "-9"},
    ]
    bad_timestamps = [
        "31-02-2025 00:00:00",
        "1-08-2025 12:00:00",
        "01-08-2025 24:00:00",
        "01-08-2025 12:00:00\n",
        None,
    ]
    mixed_documents = [snapshot(timestamp, {}) for timestamp in bad_timestamps] + [
        snapshot(noon),
        snapshot(evening, {}, version=None),
        7,
        None,
        snapshot(" 09-03-2025 02:30:00 ", {}, total=" 12 ", version=2),
        snapshot("02-08-2025 00:00:00", {"station": "first"}, total=1.5),
        snapshot("02-08-2025 00:00:00", {"station": "second"}, total="many"),
    ]
    valid_json = json.dumps(snapshot(evening, {}, {"station": "B"}))
    return [
        (
            "aqi/odd.json",
            august(1),
            BOM + json.dumps(snapshot(noon, *edge_case_records), indent=1),
        ),
        ("aqi/mixed.json", august(10), json.dumps(mixed_documents)),
        ("aqi/a.json", august(2), valid_json),
        ("aqi/copy of a.json", august(2), valid_json),
        (
            "aqi/resent.json",
            august(26),
            json.dumps(snapshot(evening, {"pollutant_avg": 99})),
        ),
        ("aqi/empty.json", august(3), ""),
        ("aqi/no_documents.json", august(3), "[]"),
        ("aqi/null.json", august(3), "null"),
        ("aqi/cut.json", august(19), valid_json[:-9]),
        ("aqi/two_values.json", august(3), f"{valid_json}\n{valid_json}"),
        ("aqi/listed_values.json", august(3), f"{valid_json},{valid_json}"),
        ("aqi/closed_twice.json", august(3), f"[{valid_json}]]"),
        ("repeated_key.json", august(3), valid_json.replace('"city"', '"state"')),
    ]


def _match_files():
    run_out = {
        "player_out": "Al",
        "kind": "run out",
        "fielders": [{"name": " Bo "}, {"name": "Sam"}],
    }
    wickets = [run_out, {"kind": "retired"}]
    edge_case_match = match(
        2**40,
        ball("Al", 4),
        ball(" Sam ", 6, "Sam", extras={"wides": 1, "byes": 2}, wickets=wickets),
        ball("Stranger", 1, None, extras={}, wickets=[]),
        ball("null", 0, extras={"legbyes": 1}),
        {},
        city="\\n",
        season=2024,
        event={"name": "", "stage": " Final "},
        toss={"winner": "Greens", "decision": "FIELD first-up"},
        outcome={"result": "tie"},
    )
    edge_case_match["innings"] += [
        {
            "team": " St. Blues",
            "overs": [
                {"over": 0, "deliveries": []},
                {"over": 1, "deliveries": [ball("Sam", 4, "Al")]},
            ],
        },
        {
            "team": "Reds",
            "overs": [{"deliveries": [ball("Elsewhere", 2, extras={"noballs": 1})]}],
        },
        {"overs": [{"over": 0, "deliveries": [ball("Al", 1)]}]},
        {"team": "Greens", "overs": [{"over": 0, "deliveries": [ball("Al", 1)]}]},
        {"team": "Reds"},
    ]
    line_ups = {
        " Reds ": ["Elsewhere", "Elsewhere", " null ", None, "Ünal"],
        "Empty": [],
        "Guests": ["Al"],
    }
    mixed_documents = [
        match(
            3,
            outcome={"result": "no result"},
            dates=["2024-02-30"],
            players=line_ups,
            officials={},
        ),
        {"meta": [], "info": {}, "innings": []},
        {"meta": {"revision": 1.5}, "info": {"match_type_number": 4}, "innings": []},
        match(None, ball("Al", 6), dates=["2024-03-03"], outcome={"result": "draw"}),
        match(5) | {"innings": None},
        match(6, ball("Al", 1), event={"match_number": 12}, venue="Old Ground"),
        match(6, ball("Al", 2), venue="New Ground", city=None),
    ]
    return [
        (
            "cricket/first.json",
            august(1),
            json.dumps(match(1, ball("Al", 4), ball("Sam", 1)), indent=1),
        ),
        (
            "cricket/corrected.json",
            august(21),
            BOM + json.dumps(match(1, venue="Park")),
        ),
        ("cricket/eventful.json", august(20), json.dumps(edge_case_match)),
        ("cricket/several.json", august(2), json.dumps(mixed_documents)),
        ("cricket/cut.json", august(2), json.dumps(edge_case_match)[:200]),
    ]


def _feed_files():
    repairs = [
        "code,month,car",
        "A1,2025-08-01,ABC12345",
        "A1,2025-08-01,ABC12345",
        '"A1","2025-08-01","abc12345"',
        "",
        "A1,2025-08-01,ÖBC12345",
        "A1,2025-08-02,ABC12345",
        'a1,2025-08-01,"A,""B"""',
        'NULL,"null",""',
        "Zoë,2025-08-01,",
        "A1,2025-8-1,ABC12345",
        "A1,2025-02-30,much too long",
        "A1,2025-08-01, ABC12345",
        "A1,2025-08-01",
        "A1,bad,ABC12345,",
        "," * 30_000,
        " ",
    ]
    machines = [
        "type,cpus,price,note",
        "exactly.16.chars,4.5,0.00005,🌙 " + "x" * 28,
        "exactly.17.chars.,-4.5,999999.99994,short",
        'small,+2,1,"' + "é," * 16 + '"',
        'small,2,1,"' + '"",' * 30_000 + '"',
        "small,2,999999.99995,does not fit",
        "small,1e3,1,exponent",
        "small,2,.5,no digits first",
        "small,9223372036854775807.4,1,largest",
        "small,9223372036854775807.5,1,too large",
    ]
    sales = [
        '{"PRODUCT_ID": "7.5", "Sales_Amount": 1.005, "sales_date": "2024-02-29", "other": 1, "OTHER": 2}',
        '{"customer_info": {"name": " Ann ", "email": "ann@example.com"}, "sales_amount": "-2.675"}',
        '{"customer_info": {"Name": "Bob"}, "product_id": null, "sales_amount": 1e2}',
        '{"customer_info": "{\\"name\\": \\"Text\\"}"}',
        "{}",
        '{"product_id": 1, "Product_Id": 2}',
        '{"product_id": 1, "product_id": 1}',
        '{"product_id": true}',
        '{"sales_amount": 99999999.995}',
        '{"sales_date": "2023-02-29"}',
        '{"product_id": 1} {"product_id": 2}',
        "[1]",
        "null",
    ]
    purchases = [
        "[100, 200, 300]",
        '[400, "ABC", "500"]',
        '[null, 2.5, "-2.5", 1e3, 3037000500]',
        '["1e3"]',
        '[1, "", 2]',
        "[1, [2], 3]",
        "[1, true]",
        "[9223372036854775807, 9223372036854775808]",
        "[]",
        "",
        "[1, 2",
        "[1]]",
        '{"price": 1}',
    ]
    contents = {
        "repairs/export.csv": "\r\n".join(repairs),
        "repairs/export.CSV": "h\nA1,2025-08-01,ABC12345",
        "repairs/export_empty.csv": "",
        "repairs/export_header.csv": "code,month,car\n",
        "machines/prices.csv": "\n".join(machines),
        "vm_settings/a.csv": "h\n1\ts1\t4.4\n1\ts1\t4.5\n2\ts2\t501\n3\ts2\t500\n",
        "vm_settings/b.csv": "h\n\ts1\t0\n4\tS1\t0\n5\ts1\t\n6\ts2\t600\n",
        "vm_settings/done.csv": "h\n7\ts1\t-1\n",
        "vm_owners/a.csv": "20|001\n10|1\n10|1\n|2\n30|2\n40|+6\n50|six\n",
        "quarterly/a.csv": "t\nh\n1;10;2023_Q4\n2;-3.5;2023_Q4\n3;;2023_q4\n9;5;2023_Q1\n1;5;\n1;five;2023_Q2\n",
        "product_sales/a.json": "\n".join(sales),
        "purchases/a.json": "\n".join(purchases),
        "loose.txt": "x" * 1536,
    }
    return [
        (name, august(1 + index // 3), content)
        for index, (name, content) in enumerate(contents.items())
    ]


def _load_control():
    return [
        (
            1,
            "repairs/",
            "DB",
            "A",
            "CAR_REPAIRS",
            "csv",
            r".*\.csv",
            None,
            "CONTINUE",
            1,
            None,
            None,
            True,
        ),
        (
            2,
            "repairs/",
            "DB",
            "B",
            "CAR_REPAIRS",
            "CSV",
            r".*\.csv",
            ",",
            None,
            1,
            True,
            True,
            True,
        ),
        (
            3,
            "vm_settings/",
            "DB",
            "A",
            "VM_SETTINGS",
            "CSV",
            r".*\.csv",
            "\t",
            "ABORT",
            1,
            False,
            False,
            True,
        ),
        (
            4,
            "vm_settings/",
            "DB",
            "B",
            "VM_SETTINGS",
            "CSV",
            r".*done\.csv",
            "\t",
            "ABORT",
            1,
            False,
            False,
            True,
        ),
        (
            5,
            "product_sales/",
            "DB",
            "A",
            "PRODUCT_SALES",
            "Json",
            ".*",
            None,
            "CONTINUE",
            None,
            False,
            None,
            True,
        ),
        (
            6,
            "machines/",
            "DB",
            "A",
            "MACHINE_PRICES",
            "CSV",
            "prices",
            ",",
            "CONTINUE",
            1,
            False,
            False,
            True,
        ),
        (
            7,
            "machines/",
            "DB",
            "B",
            "MACHINE_PRICES",
            "XML",
            ".*",
            ",",
            "CONTINUE",
            1,
            False,
            False,
            True,
        ),
        (
            8,
            None,
            "DB",
            "C",
            "MACHINE_PRICES",
            "CSV",
            ".*",
            ",",
            "CONTINUE",
            1,
            False,
            False,
            True,
        ),
        (
            9,
            "machines/",
            "DB",
            "A",
            "UNHEARD_OF",
            "CSV",
            ".*",
            ",",
            "CONTINUE",
            1,
            False,
            False,
            True,
        ),
        (
            10,
            "machines/",
            "DB",
            "D",
            "MACHINE_PRICES",
            "CSV",
            ".*",
            ",",
            "CONTINUE",
            1,
            False,
            False,
            None,
        ),
        (
            11,
            "quarterly/",
            "DB",
            "../..",
            "QUARTERLY_SALES",
            "CSV",
            ".*",
            ";",
            "continue",
            2,
            False,
            False,
            True,
        ),
    ]


def _copy_history_rows():
    hashes = {
        name: md5(content.encode()).hexdigest()
        for name, _, content in _air_quality_files() + _feed_files()
    }
    raw_table = ("AQI_DB", "STAGING", "RAW_AQI_DATA")
    loaded_file = "vm_settings/done.csv"
    return [
        ("aqi/a.json", *raw_table, "Loaded", hashes["aqi/a.json"], august(3)),
        ("aqi/a.json", *raw_table, "Loaded", hashes["aqi/a.json"], august(3)),
        ("aqi/a.json", *raw_table, None, None, august(3)),
        ("aqi/odd.json", *raw_table, "Loaded", None, august(3)),
        ("aqi/odd.json", *raw_table, None, None, august(4)),
        ("aqi/mixed.json", *raw_table, "LOADED", hashes["aqi/mixed.json"], august(11)),
        (
            "aqi/resent.json",
            "AQI_DB",
            "TEST",
            "RAW_AQI_DATA",
            "Loaded",
            hashes["aqi/resent.json"],
            august(27),
        ),
        ("aqi/purged.json", *raw_table, "Loaded", "0" * 32, august(1)),
        *(
            (
                loaded_file,
                "DB",
                schema,
                "VM_SETTINGS",
                "Loaded",
                hashes[loaded_file],
                august(9),
            )
            for schema in "AB"
        ),
    ]


def _cardholders():
    return [
        (
            1,
            "F",
            "900-11-2222",
            "4000-0000-0000-0002",
            date(2025, 9, 1),
            "555-010-0199",
            "ny",
            "b",
            "1",
            Decimal(500),
        ),
        (
            2,
            None,
            "+*([-11-2222",
            " 400",
            date(2025, 8, 31),
            "１２３",
            "CA",
            "a",
            "1",
            None,
        ),
        (3, "M", "0123456789", "5🌙🌙🌙🌙", None, "", "TX", None, "1", Decimal(0)),
        (4, "X", "", "", date(2020, 1, 1), None, None, "Z", None, Decimal("-1.5")),
        (5, None, None, None, None, "5🌙5🌙5", "TX", "é", "", Decimal(1)),
        (6, "F", "123", "3", None, "12", " NY", "🌙", "", Decimal(1)),
        (7, "F", "123", "6011", None, "12", "TX", "ｚ", "", Decimal(1)),
    ]


def _device_events():
    def make_message(timestamp, *metrics, device_id="d1"):
        metric_records = [{"name": name, "value": value} for name, value in metrics]
        return json.dumps(
            {"device_id": device_id, "timestamp": timestamp, "metrics": metric_records}
        )

    cutoff = datetime(2025, 9, 6, 12)
    after_cutoff = datetime(2025, 9, 9)
    alert_message = make_message(
        "2025-09-06T10:00:00",
        ("temperature", 95.5),
        ("humidity", 80),
        ("Temperature", 99),
    )
    values = ["80.5", "n/a", None, "NaN", "1e999", 8.1e1, True, "1d"]
    return [
        (1, alert_message, cutoff),
        (1, alert_message, after_cutoff),
        (2, alert_message, cutoff - timedelta(microseconds=1)),
        (
            None,
            make_message(
                "2025-02-30", *(("humidity", value) for value in values), device_id=None
            ),
            cutoff,
        ),
        (3, make_message(None, (None, 1), device_id=""), None),
        (4, make_message("2025-09-07"), cutoff),
        (5, alert_message[:-3], cutoff),
        (6, None, cutoff),
        (7, '{"metrics": [null, 5], "timestamp": 20250907}', cutoff),
        (8, '{"metrics": {"name": "humidity", "value": 99}}', cutoff),
    ]


def _metering():
    def make_interval(warehouse_name, start, credits, minutes=60):
        return (
            warehouse_name,
            start,
            start + timedelta(minutes=minutes),
            None if credits is None else Decimal(credits),
        )

    def today_at(hour, minute=0):
        return datetime(2025, 9, 8, hour, minute)

    rows = [
        make_interval("exactly at factor", august(20), "2"),
        make_interval("exactly at factor", today_at(11, 30), "3", 30),
        make_interval("just above", august(20), "2"),
        make_interval("just above", today_at(11, 30), "3.000000001", 30),
        make_interval("idle %s", august(20), "0"),
        make_interval("idle %s", today_at(11, 2), "0.00005"),
        make_interval("edges", datetime(2025, 8, 8, 12, 2), "1"),
        make_interval("edges", datetime(2025, 8, 8, 12, 1), "1000"),
        make_interval("edges", today_at(10, 1), "0.005"),
        make_interval("edges", today_at(10, 2), "4"),
        make_interval("edges", today_at(10, 2), "4"),
        make_interval("edges", today_at(11, 3), "100"),
        make_interval("edges", today_at(11), None),
        make_interval("ends before it starts", august(20), "1"),
        make_interval("ends before it starts", today_at(14), "9", -180),
        make_interval(None, datetime(2025, 9, 7, 12), "12.5"),
        make_interval(None, datetime(2025, 9, 7, 11), "1"),
        make_interval("unbilled", datetime(2025, 9, 2), None),
        *(
            make_interval("month ends", datetime(2025, 2, day, 12), day)
            for day in (27, 28)
        ),
        *(
            make_interval("month ends", datetime(2025, 3, day, hr), day**3)
            for day in (9, 28, 30, 31)
            for hr in (1, 22)
        ),
    ]
    ingest_metrics = [
        (5243, Decimal("0.001664999")),
        (None, Decimal("0.000000001")),
    ] + [(None, None)] * (len(rows) - 2)
    return [(*row, *metrics) for row, metrics in zip(rows, ingest_metrics, strict=True)]


def _query_history():
    return [
        (
            "q1",
            "select *\nfrom CAR\nREPAIRS",
            "DB",
            "edges",
            "SUCCESS",
            august(1),
            1,
            0,
            None,
            1,
        ),
        (
            "q2",
            "car_repairs",
            "db",
            "edges",
            "FAIL",
            datetime(2025, 9, 1),
            2,
            -5,
            None,
            1,
        ),
        (
            "q3",
            "car🌙repairs",
            None,
            "EDGES",
            "FAIL",
            august(20),
            None,
            None,
            None,
            None,
        ),
        ("q4", "carrepairs", "DB", "edges", "SUCCESS", august(20), 4, 2**53, 3, 1),
        ("q5", "car_repairs", "DB", None, "SUCCESS", august(20), 1500, 7, 0, 2),
        (
            "Q6",
            None,
            "DB",
            "edges",
            "INCIDENT",
            datetime(2025, 3, 9, 2, 30),
            1000,
            7,
            None,
            1,
        ),
    ]


def _repair_runs():
    calls = [
        ("q1", "q1"),
        ("q1", "q1"),
        ("q1", "q2"),
        ("q3", "q3"),
        ("q3", "q4"),
        ("q4", None),
        (None, "gone"),
    ]
    calls += [
        ("x", "y"),
        ("y", "x"),
        ("x", "z"),
        *((f"level{n}", f"level{n + 1}") for n in range(20)),
    ]
    customers = ["A1", "a1", None, "Zoë", 'Q"']
    months = [date(2025, 8, 1), date(2025, 8, 1), None, date(2025, 8, 2)]
    return [
        (
            f"r{n:02}",
            "ASYNC",
            customers[n % 5],
            months[n % 4],
            *call,
            ["s1", "s2", None][n % 3],
            august(9 - n % 2),
        )
        for n, call in enumerate(calls)
    ]


def _telemetry():
    attrs = {
        "db.user": "ann",
        "host.executable.name": "LOAD()",
        "host.query.id": "q2",
        "host.session.id": 7,
    }
    nested = {
        "DB.USER": None,
        "caller": {"db.user": "bob"},
        "host": {"executable": {"name": "no"}},
        "n": [1.5, True],
    }
    error_record = '{"severity_text": "ERROR"}'
    rows = [
        (json.dumps(attrs), error_record, '{"b": [1, null], "a": "é"}'),
        (
            json.dumps(attrs | {"more": 1}, indent=1),
            error_record,
            '{"a":"\\u00e9","b":[1,null]}',
        ),
        (
            json.dumps(attrs | {"host.query.id": "gone"}),
            '{"severity_text": "FATAL"}',
            '" say \\"hi\\"\\n"',
        ),
        (json.dumps(nested), '{"severity_text": "error"}', "12"),
        (json.dumps(attrs)[:-9], '{"severity_text"', '"cut'),
        ("[1]", None, "null"),
        ("{}", "{}", '""'),
        (None, error_record, None),
    ]
    return [(august(1, n // 2), "LOG", *row) for n, row in enumerate(rows)]


def _employees():
    payroll_rows = [
        (5, "100000", "A", "40000"),
        (5, "100000", "B", "30000.49"),
        (5, "50000.50", "a", "15000.50"),
        (5, None, "C", "1"),
        (None, "0.49", None, "0"),
        (1, "3000000", "C", "400000"),
        (2, "70005", "A", None),
        (2, "-50000", "C", "-90000"),
        (3, "9999999999.99", "", "0"),
    ]
    return [
        (
            emp_id,
            rating,
            salary and Decimal(salary),
            Decimal(9),
            tax_code,
            exemption and Decimal(exemption),
        )
        for emp_id, (rating, salary, tax_code, exemption) in enumerate(payroll_rows, -1)
    ]


def _orders():
    prices = [
        1500000.0,
        104.5,
        105.0,
        1.005,
        nan,
        inf,
        None,
        -104.5,
        9999999999.5,
        499999.99,
        0.0,
        750000.0,
    ]
    order_dates = [
        datetime(1990, 1, 1),
        datetime(1990, 3, 31, 23),
        datetime(1999, 12, 31, 23, 59),
    ]
    rows = [
        (n, n % 4, "FO"[n % 2], price, order_dates[n % 3], "1-URGENT")
        for n, price in enumerate(prices)
    ]
    return rows + [
        (20, 0, None, 5e6, datetime(2000, 1, 1), None),
        (21, 0, "P", 5e6, order_dates[0], "5-LOW"),
    ]


def _order_lines():
    part_keys = [0, 1, 2, 1, None, 9]
    supplier_keys = [2, 11, 2, 5, None]
    amounts = [
        (1.0, 2.675, 0.045, 0.08),
        (nan, 499999.5, 0.01, None),
        (None, inf, 0.1, 0.0),
        (2.5, -0.005, nan, 0.1),
    ]
    return [
        (
            order_key,
            part_keys[n % 6],
            supplier_keys[n % 5],
            n % 2,
            *amounts[n % 4],
            "RN"[n % 2],
            "FO"[n % 2],
        )
        for n, order_key in enumerate(
            [*range(12), *range(12), *range(11, -1, -1), 0, 0, 20, 99]
        )
    ]


def write_edge_case_tables(output_dir, sample_dir):
    """Write all edge-case tables using the sample table schemas. Unspecified columns are null."""
    stage_columns = "file_name last_modified content"
    tables = {
        "aqi_files": (stage_columns, _air_quality_files()),
        "match_files": (stage_columns, _match_files()),
        "feed_files": (stage_columns, _feed_files()),
        "load_control": (None, _load_control()),
        "copy_history": (None, _copy_history_rows()),
        "cardholders": (
            "customer_id gender ssn credit_card_number credit_card_expiry mobile_number state city zip_code "
            "annual_income",
            _cardholders(),
        ),
        "employees": (
            "emp_id performance_rating salary bonus tax_code tax_exemption",
            _employees(),
        ),
        "device_events": (None, _device_events()),
        "warehouse_metering": (None, _metering()),
        "query_history": (
            "query_id query_text database_name warehouse_name execution_status start_time total_elapsed_time "
            "bytes_scanned rows_written_to_result cluster_number",
            _query_history(),
        ),
        "repair_runs": (
            "event_log_id category customer_code run_month parent_query_id current_query_id parent_session_id "
            "created_at",
            _repair_runs(),
        ),
        "telemetry_events": (None, _telemetry()),
        "region": (None, [(0, "EAST")]),
        "nation": (None, [(0, "ARDU", 0), (1, "VEL", 0), (2, "NOWHERE", 7)]),
        "customer": (
            None,
            [
                (0, "a", 0, 1.5, "CARS"),
                (1, None, 0, nan, None),
                (2, "c", 1, None, "CARS"),
                (3, "d", 2, 1, ""),
            ],
        ),
        "supplier": ("s_suppkey", [(2,), (11,)]),
        "part": (
            "p_partkey p_brand p_type",
            [(0, "b", "T"), (1, "B", None), (2, None, None)],
        ),
        "orders": (None, _orders()),
        "lineitem": (
            "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax l_returnflag "
            "l_linestatus",
            _order_lines(),
        ),
        "events": (
            "event_id value",
            [(1, -2.0), (1, -2.0), (2, None), (3, nan), (4, -inf), (5, 1e200)],
        ),
        "documents": (
            "doc_id text",
            list(
                enumerate([None, "", "Größe 12!", "e\N{COMBINING ACUTE ACCENT}\t漢🌙"])
            ),
        ),
    }
    for table_name, (columns, rows) in tables.items():
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        column_names = columns.split() if columns else schema.names
        records = [dict(zip(column_names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir, sample_dir):
    """Write an empty copy of each sample table, preserving its schema."""
    for path in Path(sample_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), f"{output_dir}/{path.name}")
    return str(output_dir)


def write_mixed_tables(output_dir, *source_dirs):
    """Write the union of the source datasets for the tables used by the slowest jobs."""
    for name in (
        "aqi_files",
        "match_files",
        "copy_history",
        "cardholders",
        "device_events",
        "warehouse_metering",
    ):
        source_tables = [
            pq.read_table(f"{source_dir}/{name}.parquet") for source_dir in source_dirs
        ]
        pq.write_table(pa.concat_tables(source_tables), f"{output_dir}/{name}.parquet")
    return str(output_dir)
