from collections import Counter
from datetime import datetime, timedelta

import pytest

from lakemill.plans.cricket import dimensions, queries
from tests.helpers import (
    assert_same_rows,
    assert_surrogate_keys,
    collect_rows,
    table,
    collect_tuples,
)
from tests.models import cricket as model
from tests.models.values import group_rows, non_null_values

# These jobs have many steps, so test the sample and edge-case rows together in a single run.
pytestmark = pytest.mark.parametrize("data_dir", ["mixed"], indirect=True)


@pytest.fixture
def files(data_dir):
    return table(data_dir, "match_files")


def build_expected_clean_tables(files):
    matches = model.matches(files)
    return {
        "match_details": [match.details() for match in matches],
        "match_players": [row for match in matches for row in match.players()],
        "match_deliveries": [row for match in matches for row in match.deliveries()],
    }


def test_raw_load(spark, data_dir, files):
    assert_same_rows(
        queries.match_raw_load(spark, data_dir),
        [match.raw() for match in model.matches(files)],
    )


@pytest.mark.parametrize(
    "run", [queries.match_details, queries.match_players, queries.match_deliveries]
)
def test_clean_table(spark, data_dir, files, run):
    assert_same_rows(
        run(spark, data_dir), build_expected_clean_tables(files)[run.__name__]
    )


def test_constraint_checks(spark, data_dir, files, warehouse):
    tables = build_expected_clean_tables(files)
    key_counts = Counter(non_null_values(tables["match_details"], "match_type_number"))
    violation_checks = {
        "primary_key": lambda value: key_counts[value] != 1,
        "not_null": lambda value: value is None,
        "foreign_key": lambda value: value is not None and value not in key_counts,
    }
    report = collect_tuples(
        queries.match_constraint_checks(spark, data_dir, warehouse=warehouse)
    )
    assert len({row[:3] for row in report}) == len(report) == 12
    for table_name, rule, column, *metrics in report:
        violation_count = sum(
            violation_checks[rule](row[column]) for row in tables[table_name]
        )
        assert metrics == [
            len(tables[table_name]),
            violation_count,
            violation_count == 0,
        ]
    assert warehouse.read("clean.match_violations").count() == sum(
        row[4] for row in report
    )


def test_dimensions(spark, data_dir, files):
    members_df = queries.star_dimensions(spark, data_dir)
    expected = {
        member
        for match in model.get_latest_matches(files)
        for member in match.members()
    }
    assert collect_tuples(
        members_df, "dimension", "member_name", "qualifier"
    ) == sorted(expected)
    for dimension_rows in group_rows(collect_rows(members_df), "dimension").values():
        assert_surrogate_keys([member["member_id"] for member in dimension_rows])


def test_date_dimension(spark, data_dir, files):
    event_dates = non_null_values(
        build_expected_clean_tables(files)["match_details"], "event_date"
    )
    days = [
        min(event_dates) + timedelta(offset)
        for offset in range((max(event_dates) - min(event_dates)).days + 1)
    ]
    expected = [
        {
            "date_id": int(f"{day:%Y%m%d}"),
            "full_dt": day,
            "day": day.day,
            "month": day.month,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "dayofweek": day.isoweekday(),
            "dayofmonth": day.day,
            "dayofyear": day.timetuple().tm_yday,
            "dayofweekname": f"{day:%a}",
            "isweekend": day.isoweekday() > 5,
        }
        for day in days
    ]
    assert_same_rows(queries.star_date_dim(spark, data_dir), expected)


def test_match_fact(spark, data_dir, files):
    assert_same_rows(
        queries.star_match_fact(spark, data_dir),
        [match.fact() for match in model.get_latest_matches(files)],
    )


def test_delivery_fact_references_dimension_keys(spark, data_dir, files, warehouse):
    fact_df = queries.star_delivery_fact(spark, data_dir, warehouse=warehouse)
    member_ids = {
        member[:3]: member[3]
        for member in collect_tuples(dimensions.list_members(warehouse.snapshot()))
    }
    expected = []
    for match in model.get_latest_matches(files):
        first_team = match.details()["first_team"]
        second_team = match.details()["second_team"]
        for delivery in match.delivery_facts():
            team = delivery["team"]
            team_by_role = {
                "batter": team,
                "non_striker": team,
                "bowler": team
                and {first_team: second_team, second_team: first_team}.get(team),
            }
            delivery |= {
                f"{role}_id": member_ids.get(("player", delivery[role], player_team))
                for role, player_team in team_by_role.items()
            }
            expected.append(delivery | {"team_id": member_ids.get(("team", team, ""))})
    assert_same_rows(fact_df, expected)


def test_batting_leaders(spark, data_dir, files):
    assert_same_rows(
        queries.star_batting_leaders(spark, data_dir), model.batting_leaders(files)
    )


def test_incremental_load(spark, data_dir, files):
    cutoff = datetime(2025, 8, 20)
    existing_match_ids = {
        match.number
        for match in model.matches(files)
        if match.file["last_modified"] < cutoff
    }
    expected = []
    for match in model.get_latest_matches(files):
        is_new = match.file["last_modified"] >= cutoff
        expected.append(
            {
                "match_id": match.number,
                "action": (
                    "kept"
                    if not is_new
                    else (
                        "replaced" if match.number in existing_match_ids else "inserted"
                    )
                ),
                "stg_file_name": match.file["file_name"],
                "venue": match.details()["venue"],
                "deliveries": len(match.delivery_facts()),
                "batter_runs": sum(non_null_values(match.delivery_facts(), "runs")),
            }
        )
    assert_same_rows(queries.star_incremental_load(spark, data_dir), expected)
