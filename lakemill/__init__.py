"""Data warehouse jobs on PySpark: staging loads, cleansed layers, star schemas, masking and monitoring."""

from lakemill.context import RunContext
from lakemill.session import build_session
from lakemill.sources.warehouse import Warehouse

__all__ = ["RunContext", "Warehouse", "build_session"]
