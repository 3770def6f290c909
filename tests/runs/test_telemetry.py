import pytest

from lakemill.plans.telemetry import queries
from tests.helpers import assert_same_rows, collect_rows, table, collect_tuples
from tests.models.values import at, parse_json, select_columns, text


@pytest.fixture
def events(data_dir):
    return table(data_dir, "telemetry_events")


def test_distinct_messages(spark, data_dir, events):
    expected = {
        (
            event["record_type"],
            event["event_time"],
            text(at(parse_json(event["resource_attributes"]), "host.executable.name")),
            text(at(parse_json(event["record_json"]), "severity_text")),
            text(parse_json(event["value_json"])),
        )
        for event in events
    }
    messages = collect_tuples(queries.telemetry_extract(spark, data_dir))
    assert set(messages) == expected and len(messages) == len(expected)


def test_masks_only_specified_json_keys(spark, data_dir, events):
    expected = []
    for event in events:
        attributes = parse_json(event["resource_attributes"])
        masks = dict.fromkeys(["db.user", "host.session.id"], "---MASKED---")
        masked = attributes | masks if isinstance(attributes, dict) else None
        expected.append(
            {
                **select_columns(event, "event_time", "record_type"),
                "masked_json": text(masked),
                "db_user": at(masked, "db.user"),
                "session_id": at(masked, "host.session.id"),
                "executable": text(at(masked, "host.executable.name")),
                "caller_user": text(at(masked, "caller", "db.user")),
                "key_count": masked and len(masked),
            }
        )
    rows = collect_rows(queries.mask_json_keys(spark, data_dir))
    assert_same_rows(
        [row | {"masked_json": text(parse_json(row["masked_json"]))} for row in rows],
        expected,
    )
