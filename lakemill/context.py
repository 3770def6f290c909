"""Run metadata: timestamp, user and session ID."""

from __future__ import annotations

import getpass
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column

from lakemill.functions.times import timestamp_literal


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """The logical run time, user and session ID of a job.

    Jobs use ``now`` instead of the system clock, so task retries and backfills produce the same rows as
    the original run. ``now`` is timezone-naive and interpreted as UTC, like every timestamp in the tables.
    """

    now: datetime = field(default_factory=_utc_now)
    user: str = field(default_factory=getpass.getuser)
    session_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def timestamp(self) -> Column:
        """``now`` as a literal column."""
        return timestamp_literal(self.now)
