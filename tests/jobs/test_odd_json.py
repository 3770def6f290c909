"""Test how jobs handle duplicate JSON keys, nested values and high-precision numbers. All data is synthetic."""

from decimal import Decimal

from lakemill.plans.devices.metrics import flatten_metrics, threshold_alerts
from lakemill.plans.feeds import purchases
from lakemill.plans.feeds.catalog import PRODUCT_SALES
from lakemill.plans.feeds.sales import share_product_sales
from lakemill.plans.telemetry.records import get_distinct_messages
from lakemill.sources.tables import create_literal_table
from tests.helpers import RUN, stage, collect_tuples


def make_sales_stage(spark, *lines):
    return stage(spark, {"product_sales/a.json": "\n".join(lines)})


def test_message_with_duplicate_keys_still_triggers_alert(spark):
    message = '{"fw": 1, "fw": 2, "device_id": "d", "metrics": [{"name": "temperature", "value": 1, "value": 99}]}'
    events_df = create_literal_table(
        spark, [(1, message)], "event_id long, event_data string"
    )
    assert collect_tuples(
        threshold_alerts(flatten_metrics(events_df)), "device_id", "metric_value"
    ) == [("d", 99)]


def test_sale_is_rejected_only_if_duplicate_keys_map_to_a_column(spark):
    lines = (
        '{"product_id":1,"x":1,"x":2}',
        '{"product_id":2,"product_id":2}',
        '{"product_id":3,"Product_Id":3}',
    )
    parsed_df = PRODUCT_SALES.parse(make_sales_stage(spark, *lines))
    assert collect_tuples(parsed_df, "product_id", "reject_reason") == [
        (1, None),
        (2, "ambiguous_key"),
        (3, "ambiguous_key"),
    ]


def test_sales_numbers_are_parsed_without_precision_loss(spark):
    line = f'{{"product_id": 9007199254740993e0, "sales_amount": 1.004{"9" * 40}}}'
    sales_df = PRODUCT_SALES.good_records(make_sales_stage(spark, line))
    assert collect_tuples(sales_df, "product_id", "sales_amount") == [
        (9007199254740993, Decimal("1.00"))
    ]


def test_keeps_prices_before_invalid_element_with_duplicate_keys(spark, warehouse):
    files_df = stage(spark, {"purchases/a.json": '[5,{"a":1,"a":2}]'})
    purchases.load_purchases(warehouse, files_df, RUN, atomic=False)
    assert collect_tuples(warehouse.read(purchases.PURCHASES), "price") == [(5,)]
    assert collect_tuples(
        purchases.map_prices(purchases.read_batches(files_df), lambda x: x * x, "y"),
        "y",
    ) == [([25, None],)]


def test_extracts_executable_name_despite_unrelated_duplicate_key(spark):
    attributes = '{"x": 1, "x": 2, "host.executable.name": "job"}'
    schema = "record_type string, event_time string, resource_attributes string, record_json string, value_json string"
    events_df = create_literal_table(
        spark, [("LOG", None, attributes, None, '{"b": 1, "a": 1, "a": 2}')], schema
    )
    assert collect_tuples(
        get_distinct_messages(events_df), "executable", "message"
    ) == [("job", '{"a":2,"b":1}')]


def test_shared_extract_excludes_values_nested_under_allowed_field(spark, warehouse):
    names = '"Ann"', '{"first": "A", "email": "a@b.example"}', '["a@b.example"]'
    files_df = make_sales_stage(
        spark, *(f'{{"customer_info": {{"name": {name}}}}}' for name in names)
    )
    share_product_sales(warehouse, PRODUCT_SALES.good_records(files_df))
    published_df = spark.read.parquet(
        *warehouse.snapshot().paths("publish.secure_sales")
    )
    assert collect_tuples(published_df) == [
        (None, None, None, name) for name in (None, None, "Ann")
    ]
