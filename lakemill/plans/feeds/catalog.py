"""Feed definitions: source locations, file formats and target table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.context import RunContext
from lakemill.operators.loading import LoadOptions, LoadReport, Target, load_into
from lakemill.sources.formats import CsvFormat, Field, JsonLinesFormat, accepted
from lakemill.sources.stage import is_folder_stage, read_named_stage
from lakemill.sources.warehouse import Snapshot, Warehouse

STAGE = "feed_files"

# Metadata columns populated by the loader if the table has them. All other columns come from the source records.
LOAD_COLUMNS = {
    "file_name": "string",
    "line_no": "int",
    "was_cut": "boolean",
    "load_time": "timestamp_ntz",
}


@dataclass(frozen=True)
class Feed:
    """A stage folder of plain or gzipped files in one format, and the table they are loaded into."""

    folder: str
    table: str
    format: CsvFormat | JsonLinesFormat
    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The file name and line number columns, followed by the record's field names."""
        return ("file_name", "line_no", *(field.name for field in self.fields))

    @property
    def schema(self) -> str:
        """The target table schema as a DDL string, including varchar lengths."""
        types = {field.name: field.data_type for field in self.fields}
        types |= {
            field.name: f"varchar({field.max_length})"
            for field in self.fields
            if field.max_length
        }
        return ", ".join(
            f"`{name}` {(LOAD_COLUMNS | types)[name]}" for name in self.target.columns
        )

    @property
    def target(self) -> Target:
        """The feed's load target, usable with any files in its format."""
        return Target(self.table, self.parse, (*self.columns, "was_cut", "load_time"))

    def files(self, stage: DataFrame) -> DataFrame:
        """Return the feed's staged files, filtering by extension to exclude backups and unrelated files."""
        return filter_staged_files(stage, self.folder, self.format.ending)

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse and validate the records in ``files`` using the feed's format."""
        return self.format.records(files, self.fields).withColumn(
            "line_no", F.col("record_no")
        )

    def good_records(self, stage: DataFrame) -> DataFrame:
        """Read the feed's valid records directly from the stage."""
        return accepted(self.parse(self.files(stage))).select(*self.columns)

    def load(
        self,
        warehouse: Warehouse,
        stage: DataFrame,
        run: RunContext,
        options: LoadOptions = LoadOptions(),
    ) -> LoadReport:
        """Append the feed's new files to its table."""
        with warehouse.draft() as txn:
            txn.create(self.table, self.schema)
        return load_into(warehouse, self.files(stage), self.target, run, options)


def read_feed_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stage in ``data_dir`` that contains all feeds."""
    return read_named_stage(spark, data_dir, STAGE)


def filter_staged_files(stage: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Return staged files under ``folder`` with this exact suffix. Folder stages also allow a trailing ``.gz``."""
    name = F.col("file_name")
    has_suffix = (
        name.endswith(suffix) | name.endswith(f"{suffix}.gz")
        if is_folder_stage(stage)
        else name.endswith(suffix)
    )
    return stage.filter(name.startswith(f"{folder}/") & has_suffix)


def target_from_table(
    snapshot: Snapshot, table: str, file_format: CsvFormat | JsonLinesFormat
) -> Target:
    """Build a load target from an existing table, using its stored schema for type casts and length checks."""
    schema = snapshot.schema(table)
    lengths = snapshot.entry(table).max_lengths
    data_columns = (col for col in schema if col.name not in LOAD_COLUMNS)
    fields = tuple(
        Field(col.name, col.dataType.simpleString(), lengths.get(col.name))
        for col in data_columns
    )
    return Target(table, Feed("", table, file_format, fields).parse, schema.names)


REPAIRS = Feed(
    "repairs",
    "bronze.car_repairs",
    CsvFormat(",", header_lines=1),
    (
        Field("customer_code", max_length=8),
        Field("run_month", "date"),
        Field("car", max_length=8),
    ),
)
VM_SETTINGS = Feed(
    "vm_settings",
    "bronze.vm_settings",
    CsvFormat("\t", header_lines=1),
    (Field("vm_id", "bigint"), Field("vm_setting"), Field("value", "bigint")),
)
VM_OWNERS = Feed(
    "vm_owners",
    "bronze.vm_ownership",
    CsvFormat("|"),
    (Field("emp_id", "bigint"), Field("vm_id")),
)
QUARTERLY_SALES = Feed(
    "quarterly",
    "bronze.quarterly_sales",
    CsvFormat(";", header_lines=2),
    (Field("empid", "bigint"), Field("amount", "bigint"), Field("quarter")),
)
MACHINE_PRICES = Feed(
    "machines",
    "bronze.machine_prices",
    CsvFormat(",", header_lines=1),
    (
        Field("machine_type", max_length=16),
        Field("cpu_count", "bigint"),
        Field("hourly_price", "decimal(10,4)"),
        Field("note", max_length=30),
    ),
)
PRODUCT_SALES = Feed(
    "product_sales",
    "bronze.product_sales",
    JsonLinesFormat(),
    (
        Field("product_id", "bigint"),
        Field("sales_date", "date"),
        Field("sales_amount", "decimal(10,2)"),
        Field("customer_info", "variant"),
    ),
)

CSV_FEEDS = (REPAIRS, VM_SETTINGS, VM_OWNERS, QUARTERLY_SALES, MACHINE_PRICES)
FEEDS = (*CSV_FEEDS, PRODUCT_SALES)
