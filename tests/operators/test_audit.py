from lakemill.operators.audit import read_error_log, require_rows, run_guarded
from tests.helpers import RUN, collect_tuples


def test_failures_are_classified_and_logged_without_stopping_later_jobs(
    spark, warehouse
):
    def run_empty_job(draft):
        draft.append("empty", spark.range(0))
        require_rows(draft, "empty")

    jobs = {
        "planning": lambda draft: spark.table("missing"),
        "in a task": lambda draft: draft.append(
            "t", spark.range(3).selectExpr("1 div id AS x")
        ),
        "no rows": run_empty_job,
        "python": lambda draft: {}["key"],
        "fine": lambda draft: draft.append("fine", spark.range(1)),
    }
    assert read_error_log(warehouse).isEmpty()
    failures = [run_guarded(warehouse, name, job, RUN) for name, job in jobs.items()]

    assert all(failures[:-1]) and failures[-1] is None
    assert set(warehouse.snapshot().tables) == {"ops.error_log", "fine"}
    log_df = read_error_log(warehouse)
    assert collect_tuples(
        log_df, "error_id", "error_job", "error_type", "error_state"
    ) == [
        (1, "planning", "STATEMENT_OR_EXPRESSION_ERROR", "42P01"),
        (2, "in a task", "STATEMENT_OR_EXPRESSION_ERROR", "22012"),
        (3, "no rows", "NO_DATA_EXCEPTION", "02000"),
        (4, "python", "OTHER", None),
    ]
    assert set(
        collect_tuples(log_df, "error_timestamp", "error_user", "error_session_id")
    ) == {(RUN.now, "tester", "session-1")}
