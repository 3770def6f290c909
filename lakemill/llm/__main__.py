"""``python -m lakemill.llm RUN FOLDER`` starts one of the ready-made runs on training data."""

from lakemill.cli import main
from lakemill.llm import queries
from lakemill.plans.catalog import get_module_runs

main(runs=get_module_runs(queries))
