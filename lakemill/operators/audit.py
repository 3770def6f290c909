"""Job error handling: a failed job publishes nothing, and its error is classified and logged."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lakemill.context import RunContext
from lakemill.operators.changes import (
    IDENTITY,
    INSERT_SESSION,
    INSERT_TIME,
    INSERT_USER,
    align_to_table_schema,
)
from lakemill.sources.tables import empty_table, create_literal_table
from lakemill.sources.warehouse import Transaction, UnknownTableError, Warehouse

logger = logging.getLogger(__name__)

ERROR_LOG = "ops.error_log"

# Error types recorded in the error log.
STATEMENT_ERROR = "STATEMENT_OR_EXPRESSION_ERROR"
NO_DATA = "NO_DATA_EXCEPTION"
OTHER = "OTHER"

# Error code and message logged when a job finds no rows.
NO_DATA_CODE = -20001
NO_DATA_MESSAGE = "No Data in Table"

# Standard SQLSTATE values for "no data" and "data exception".
_NO_DATA_STATE = "02000"
_BAD_DATA_STATE = "22000"

_ERROR_DETAILS_SCHEMA = "error_job string, error_type string, error_state string, error_code long, error_message string"
_LOG_SCHEMA = f"error_id long, {_ERROR_DETAILS_SCHEMA}, error_user string, error_timestamp timestamp_ntz, error_session_id string"
_LOG_DEFAULTS = {
    "error_id": IDENTITY,
    "error_user": INSERT_USER,
    "error_timestamp": INSERT_TIME,
    "error_session_id": INSERT_SESSION,
}

# Serializes writes to the error log, which is shared by concurrent jobs.
_LOG_LOCK = threading.Lock()


class NoDataError(RuntimeError):
    """Raised when a job that must write rows finds none."""

    def __init__(self) -> None:
        super().__init__(NO_DATA_MESSAGE)


@dataclass(frozen=True)
class Failure:
    """Details of a job failure, as recorded in the error log."""

    kind: str
    message: str
    state: str | None = None
    code: int | None = None

    @classmethod
    def of(cls, error: Exception) -> Failure:
        """Classify an exception. All Spark errors, from planning or execution, are statement errors."""
        message = str(error) or type(error).__name__
        if isinstance(error, NoDataError):
            return cls(NO_DATA, message, _NO_DATA_STATE, NO_DATA_CODE)
        if isinstance(error, PySparkException):
            return cls(STATEMENT_ERROR, message, error.getSqlState())
        if isinstance(error, Py4JJavaError):
            return cls(STATEMENT_ERROR, error.java_exception.toString())
        return cls(
            STATEMENT_ERROR if isinstance(error, UnknownTableError) else OTHER, message
        )

    @classmethod
    def aborted_load(cls, bad_record_count: int) -> Failure:
        """Create the failure for a load that was aborted because of bad records."""
        return cls(
            STATEMENT_ERROR,
            f"Load aborted: {bad_record_count} bad record(s) quarantined",
            _BAD_DATA_STATE,
        )


def log_failure(
    warehouse: Warehouse, job: str, failure: Failure, run: RunContext
) -> None:
    """Append one row to the error log. Its ID, timestamp, user and session come from the column defaults."""
    logger.warning("%s failed with %s: %s", job, failure.kind, failure.message)
    entry_df = create_literal_table(
        warehouse.spark,
        [(job, failure.kind, failure.state, failure.code, failure.message)],
        _ERROR_DETAILS_SCHEMA,
    )
    with _LOG_LOCK, warehouse.draft() as draft:
        draft.create(ERROR_LOG, _LOG_SCHEMA, _LOG_DEFAULTS)
        draft.append(ERROR_LOG, align_to_table_schema(draft, ERROR_LOG, entry_df, run))


def read_error_log(warehouse: Warehouse) -> DataFrame:
    """Return the error log, or an empty DataFrame if no failure has been logged."""
    snapshot = warehouse.snapshot()
    return (
        snapshot.read(ERROR_LOG)
        if snapshot.exists(ERROR_LOG)
        else empty_table(warehouse.spark, _LOG_SCHEMA)
    )


def run_guarded(
    warehouse: Warehouse,
    name: str,
    job: Callable[[Transaction], object],
    run: RunContext,
) -> Failure | None:
    """Run ``job`` in a transaction and commit it. On error, log and return the failure instead of raising."""
    try:
        with warehouse.draft() as draft:
            job(draft)
    except Exception as error:
        failure = Failure.of(error)
        log_failure(warehouse, name, failure, run)
        return failure
    return None


def require_rows(draft: Transaction, name: str) -> int:
    """Return the row count of the latest write to a table. Raise ``NoDataError`` if it is zero."""
    row_count = draft.last_written(name).count()
    if not row_count:
        raise NoDataError
    return row_count
