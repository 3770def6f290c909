"""Star schema dimensions. Surrogate keys are stable, and new members are assigned higher keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.changes import filter_new_rows
from lakemill.operators.constraints import ForeignKey, NotNull, PrimaryKey
from lakemill.operators.joins import lookup
from lakemill.operators.keys import with_surrogate_keys
from lakemill.plans.cricket.clean import NOT_APPLICABLE, tidy
from lakemill.session import run_concurrently
from lakemill.sources.tables import union_all
from lakemill.sources.warehouse import Transaction, Snapshot


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key and natural key columns."""

    table: str
    key: str
    columns: tuple[str, ...]

    def extend(self, draft: Transaction, members: DataFrame) -> None:
        """Insert members not yet in the table. The columns of ``members`` must match ``columns`` by position."""
        distinct_members = members.toDF(*self.columns).dropna().distinct()
        new_members = filter_new_rows(draft, self.table, distinct_members, self.columns)
        draft.append(
            self.table, with_surrogate_keys(draft, self.table, new_members, self.key)
        )

    def add_id(
        self, snapshot: Snapshot, rows: DataFrame, id_column: str, *natural_key: str
    ) -> DataFrame:
        """Look up the surrogate key by natural key and add it as ``id_column``; null if unmatched."""
        key_lookup = snapshot.read(self.table).withColumnRenamed(self.key, id_column)
        return lookup(
            rows, key_lookup, dict(zip(natural_key, self.columns, strict=True))
        )

    def add_name(
        self, snapshot: Snapshot, rows: DataFrame, name_column: str, id_column: str
    ) -> DataFrame:
        """Look up the member name by ``id_column`` and add it as ``name_column``; null if unmatched."""
        name_lookup = snapshot.read(self.table).select(
            self.key, F.col(self.columns[0]).alias(name_column)
        )
        return lookup(rows, name_lookup, {id_column: self.key})


TEAM = Dimension("star.team", "team_id", ("team_name",))
PLAYER = Dimension("star.player", "player_id", ("player_name", "team_id"))
VENUE = Dimension("star.venue", "venue_id", ("venue_name", "city"))
MATCH_TYPE = Dimension("star.match_type", "match_type_id", ("match_type",))
REFEREE = Dimension("star.referee", "referee_id", ("referee_name", "referee_type"))
DIMENSIONS = (TEAM, PLAYER, VENUE, MATCH_TYPE, REFEREE)

CALENDAR = "star.date"

CONSTRAINTS = (
    *(PrimaryKey(dimension.table, (dimension.key,)) for dimension in DIMENSIONS),
    *(NotNull(dimension.table, dimension.columns) for dimension in DIMENSIONS),
    ForeignKey(PLAYER.table, ("team_id",), TEAM.table),
)


def extend_dimensions(
    draft: Transaction, matches: DataFrame, players: DataFrame
) -> None:
    """Insert new teams, players, venues, match types and officials from the given match and player rows."""
    extend_match_dimensions(draft, matches, players)
    extend_players(draft, players)


def extend_match_dimensions(
    draft: Transaction, matches: DataFrame, players: DataFrame
) -> None:
    """Insert new teams, venues, match types and officials. The match fact does not reference players."""
    teams = matches.select(F.explode(F.array("first_team", "second_team"))).union(
        players.select(tidy("country"))
    )
    officials = matches.select(F.explode("officials").alias("role", "names")).select(
        F.explode("names"), tidy("role")
    )
    run_concurrently(
        draft.spark,
        [
            lambda: TEAM.extend(draft, teams),
            lambda: VENUE.extend(draft, matches.select("venue", venue_city())),
            lambda: MATCH_TYPE.extend(draft, matches.select("match_type")),
            lambda: REFEREE.extend(draft, officials),
        ],
    )


def extend_players(draft: Transaction, players: DataFrame) -> None:
    """Insert new players into the player dimension. Their teams must already be in the team dimension."""
    distinct_players = players.select(
        "player_name", tidy("country").alias("team")
    ).distinct()
    PLAYER.extend(
        draft, TEAM.add_id(draft, distinct_players, "team_id", "team").drop("team")
    )


def venue_city() -> Column:
    """Return the city used in the venue's natural key, defaulting to ``NOT_APPLICABLE``."""
    return F.coalesce("city", F.lit(NOT_APPLICABLE))


def date_id(date_col: Column) -> Column:
    """Return the date key, such as 20250908. It needs no lookup and stays stable as the date dimension grows."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def build_calendar(details: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the first match date to the last. Monday is weekday 1."""
    date_range = details.agg(
        F.sequence(F.min("event_date"), F.max("event_date")).alias("days")
    )
    date_col = F.col("full_dt")
    return date_range.select(F.explode("days").alias("full_dt")).select(
        date_id(date_col).alias("date_id"),
        date_col,
        F.dayofmonth(date_col).alias("day"),
        F.month(date_col).alias("month"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        (F.weekday(date_col) + 1).alias("dayofweek"),
        F.dayofmonth(date_col).alias("dayofmonth"),
        F.dayofyear(date_col).alias("dayofyear"),
        F.dayname(date_col).alias("dayofweekname"),
        F.dayname(date_col).isin("Sat", "Sun").alias("isweekend"),
    )


def extend_calendar(draft: Transaction, details: DataFrame) -> None:
    """Extend the date dimension to cover the event dates in ``details``."""
    dates = details.select("event_date")
    if draft.exists(CALENDAR):
        dates = dates.union(draft.read(CALENDAR).select("full_dt"))
    draft.replace(CALENDAR, build_calendar(dates))


def list_members(snapshot: Snapshot) -> DataFrame:
    """Union all five dimensions into a common schema. ``qualifier`` distinguishes members with the same name."""
    players = TEAM.add_name(snapshot, snapshot.read(PLAYER.table), "team", "team_id")
    empty_qualifier = F.lit("")
    members_by_dimension = {
        "team": snapshot.read(TEAM.table).select(
            "team_name", empty_qualifier, "team_id"
        ),
        "player": players.select("player_name", "team", "player_id"),
        "venue": snapshot.read(VENUE.table).select("venue_name", "city", "venue_id"),
        "match_type": snapshot.read(MATCH_TYPE.table).select(
            "match_type", empty_qualifier, "match_type_id"
        ),
        "referee": snapshot.read(REFEREE.table).select(
            "referee_name", "referee_type", "referee_id"
        ),
    }
    return union_all(
        rows.toDF("member_name", "qualifier", "member_id").select(
            F.lit(name).alias("dimension"), "*"
        )
        for name, rows in members_by_dimension.items()
    )
