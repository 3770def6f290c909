"""Star schema fact tables and the queries that read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.numbers import INTEGER_PATTERN, parse_number
from lakemill.operators.constraints import ForeignKey, PrimaryKey
from lakemill.operators.ordering import top_per_group
from lakemill.plans.cricket.clean import NOT_APPLICABLE
from lakemill.plans.cricket.dimensions import (
    CALENDAR,
    MATCH_TYPE,
    PLAYER,
    REFEREE,
    TEAM,
    VENUE,
    date_id,
    venue_city,
)
from lakemill.sources.scratch import materialize
from lakemill.sources.warehouse import Snapshot

MATCH_FACT = "star.match_fact"
DELIVERY_FACT = "star.delivery_fact"
# Both fact tables are partitioned by match year, so a correction rewrites only the affected years.
YEAR = "event_year"

# Extra types that require the ball to be bowled again, and the role whose first official is used as the referee.
REBOWLED_EXTRAS = ("wides", "noballs")
REFEREE_ROLE = "match_referees"

PLAYER_ROLES = ("bowler", "batter", "non_striker")
SIDE_MEASURES = (
    "overs",
    "balls",
    "extra_balls",
    "extra_runs",
    "fours",
    "sixes",
    "score",
    "wickets",
)

_SIDES = {"a": "first_team", "b": "second_team"}
_MEASURES = tuple(f"{measure}_{side}" for side in _SIDES for measure in SIDE_MEASURES)
_TEAM_IDS = {
    "team_a_id": "first_team",
    "team_b_id": "second_team",
    "toss_winner_id": "toss_winner",
    "winner_id": "winner",
}

MATCH_CONSTRAINTS = (
    PrimaryKey(MATCH_FACT, ("match_id",)),
    ForeignKey(MATCH_FACT, ("date_id",), CALENDAR),
    *(
        ForeignKey(MATCH_FACT, (dimension.key,), dimension.table)
        for dimension in (REFEREE, MATCH_TYPE, VENUE)
    ),
    *(
        ForeignKey(MATCH_FACT, (column,), TEAM.table, (TEAM.key,))
        for column in _TEAM_IDS
    ),
)
DELIVERY_CONSTRAINTS = (
    ForeignKey(DELIVERY_FACT, ("match_id",), MATCH_FACT),
    ForeignKey(DELIVERY_FACT, ("team_id",), TEAM.table),
    *(
        ForeignKey(DELIVERY_FACT, (f"{role}_id",), PLAYER.table, (PLAYER.key,))
        for role in PLAYER_ROLES
    ),
)


def team_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate ``SIDE_MEASURES`` into one map per document, keyed by batting team. No group spans documents."""
    is_rebowled = F.arrays_overlap(
        F.split("ball_extra_types", ","), F.lit(list(REBOWLED_EXTRAS))
    )
    totals = F.struct(
        F.count_if(F.col("ball_pos") == 1).alias("overs"),
        F.count("*").alias("balls"),
        F.count_if(is_rebowled).alias("extra_balls"),
        F.sum("extras").alias("extra_runs"),
        F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"),
        F.sum("total").alias("score"),
        F.sum("ball_wickets").alias("wickets"),
    )
    per_team = (
        deliveries.filter("country IS NOT NULL")
        .groupBy("document_id", "country")
        .agg(totals.alias("totals"))
    )
    totals_by_team = F.map_from_entries(F.collect_list(F.struct("country", "totals")))
    return per_team.groupBy("document_id").agg(totals_by_team.alias("totals_by_team"))


def build_match_facts(
    snapshot: Snapshot, matches: DataFrame, totals: DataFrame
) -> DataFrame:
    """Build one fact row per match, with dimension keys and each side's measures from ``team_totals``.

    A toss or match winner missing from the team dimension gets a null key, and its name is stored instead.
    """
    df = matches.join(totals, "document_id", "left").withColumns(
        {
            "city": venue_city(),
            "referee": F.get(F.try_element_at("officials", F.lit(REFEREE_ROLE)), 0),
            "referee_role": F.lit(REFEREE_ROLE),
            **{
                side: F.try_element_at("totals_by_team", F.col(team_column))
                for side, team_column in _SIDES.items()
            },
        }
    )
    df = REFEREE.add_id(snapshot, df, "referee_id", "referee", "referee_role")
    df = VENUE.add_id(snapshot, df, "venue_id", "venue", "city")
    df = MATCH_TYPE.add_id(snapshot, df, "match_type_id", "match_type")
    for id_column, team_column in _TEAM_IDS.items():
        df = TEAM.add_id(snapshot, df, id_column, team_column)
    return df.select(
        F.col("match_type_number").alias("match_id"),
        date_id(F.col("event_date")).alias("date_id"),
        "match_type_id",
        "venue_id",
        "referee_id",
        *_TEAM_IDS,
        *(
            F.when(F.isnull(f"{name}_id"), F.col(name)).alias(f"unlisted_{name}")
            for name in ("toss_winner", "winner")
        ),
        parse_number(F.col("overs"), "int", INTEGER_PATTERN).alias("total_overs"),
        "balls_per_over",
        *(
            F.zeroifnull(f"{side}.{name}").alias(f"{name}_{side}")
            for side in _SIDES
            for name in SIDE_MEASURES
        ),
        "toss_decision",
        "match_result",
        YEAR,
    )


def delivery_facts(
    snapshot: Snapshot, matches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Build one fact row per delivery in the given matches, with keys for the batting team and three players.

    Per-delivery key lookups would shuffle the largest table five times, with skew toward teams that play often.
    An innings has about twenty players for hundreds of deliveries, so keys are resolved per innings and the
    deliveries are joined only once, on a join key scoped to a single document.
    """
    # Materialize the lineups so their size is known. From estimates alone, Spark treats deliveries as the smaller side.
    lineups = materialize(
        _build_lineup_lookup(snapshot, matches, deliveries), "line-ups"
    )
    batting_team = F.col("country")
    join_condition = (
        F.col("document_id") == F.col("of_document")
    ) & batting_team.eqNullSafe(F.col("of_team"))
    return deliveries.join(lineups, join_condition).select(
        "match_id",
        "innings_pos",
        "over_pos",
        "ball_pos",
        "over_number",
        batting_team.alias("team"),
        *PLAYER_ROLES,
        "team_id",
        F.try_element_at("bowlers", F.col("bowler")).alias("bowler_id"),
        F.try_element_at("batters", F.col("batter")).alias("batter_id"),
        F.try_element_at("batters", F.col("non_striker")).alias("non_striker_id"),
        "runs",
        F.col("extras").alias("extra_runs"),
        F.col("ball_extra_types").alias("extra_type"),
        "player_out",
        "player_out_kind",
        YEAR,
    )


def denormalize_match_facts(snapshot: Snapshot) -> DataFrame:
    """Return the match facts with dimension keys resolved to names and dates."""
    dates = snapshot.read(CALENDAR).select(
        "date_id", F.col("full_dt").alias("event_date")
    )
    df = snapshot.read(MATCH_FACT).join(dates, "date_id", "left")
    for dimension, name_column in (
        (MATCH_TYPE, "match_type"),
        (VENUE, "venue"),
        (REFEREE, "referee"),
    ):
        df = dimension.add_name(snapshot, df, name_column, dimension.key)
    for id_column in _TEAM_IDS:
        df = TEAM.add_name(snapshot, df, id_column.removesuffix("_id"), id_column)
    return df.select(
        "match_id",
        "event_date",
        "match_type",
        "venue",
        F.coalesce("referee", F.lit(NOT_APPLICABLE)).alias("referee"),
        "team_a",
        "team_b",
        "total_overs",
        "balls_per_over",
        *_MEASURES,
        F.coalesce("toss_winner", "unlisted_toss_winner").alias("toss_winner"),
        "toss_decision",
        "match_result",
        F.coalesce("winner", "unlisted_winner").alias("winner"),
    )


def batting_leaders(snapshot: Snapshot, top_n: int) -> DataFrame:
    """Return the top run scorers per year and match type. Players are identified by name and team."""
    per_match = (
        snapshot.read(DELIVERY_FACT)
        .dropna(subset=["team", "batter"])
        .groupBy("match_id", "team", "batter")
        .agg(F.zeroifnull(F.sum("runs")).alias("runs"), F.count("*").alias("balls"))
    )
    match_attributes = (
        snapshot.read(MATCH_FACT)
        .join(snapshot.read(CALENDAR), "date_id")
        .join(snapshot.read(MATCH_TYPE.table), MATCH_TYPE.key)
        .select("match_id", F.col("year").alias("event_year"), "match_type")
    )
    group_columns = ["event_year", "match_type"]
    totals = (
        per_match.join(match_attributes, "match_id")
        .groupBy(*group_columns, "team", "batter")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("balls").alias("balls"),
            F.count("*").alias("matches"),
        )
    )
    leaders = top_per_group(
        totals, group_columns, [F.desc("runs"), "team", "batter"], top_n, "place"
    )
    return leaders.select(
        *group_columns, "place", "team", "batter", "runs", "balls", "matches"
    )


def _build_lineup_lookup(
    snapshot: Snapshot, matches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the team key and name-to-key maps of batters and opposing bowlers, per document and batting team."""
    players = (
        F.struct(F.col(role).alias("name"), F.lit(role == "bowler").alias("bowls"))
        for role in PLAYER_ROLES
    )
    df = (
        deliveries.select("document_id", "country", F.inline(F.array(*players)))
        .distinct()
        .join(matches, "document_id")
    )

    batting_team, first_team, second_team, is_bowler = map(
        F.col, ("country", "first_team", "second_team", "bowls")
    )
    bowling_team = F.when(batting_team == first_team, second_team).when(
        batting_team == second_team, first_team
    )
    df = df.withColumn(
        "own_team", F.when(is_bowler, bowling_team).otherwise(batting_team)
    )
    df = TEAM.add_id(snapshot, df, "own_team_id", "own_team")
    df = PLAYER.add_id(snapshot, df, "player_id", "name", "own_team_id")

    def build_id_map(role_filter: Column) -> Column:
        entry = F.when(
            role_filter & F.isnotnull("player_id"), F.struct("name", "player_id")
        )
        return F.map_from_entries(F.collect_list(entry))

    return (
        df.groupBy("document_id", batting_team, "match_type_number", YEAR)
        .agg(
            F.max(F.when(~is_bowler, F.col("own_team_id"))),
            build_id_map(~is_bowler),
            build_id_map(is_bowler),
        )
        .toDF(
            "of_document", "of_team", "match_id", YEAR, "team_id", "batters", "bowlers"
        )
    )
