"""The clean layer: matches, players and deliveries as typed rows.

Each table is a projection of the raw table and requires no shuffle. Matches are not deduplicated: a match
ingested twice appears twice, with a different ``document_id`` for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.documents import get_value_at_path
from lakemill.functions.evaluation import evaluate_once
from lakemill.functions.times import parse_iso_date
from lakemill.operators.constraints import ForeignKey, NotNull, PrimaryKey
from lakemill.operators.flatten import flatten_array, flatten_object
from lakemill.plans.cricket.raw import FORMAT, LINEAGE, RAW
from lakemill.session import run_concurrently
from lakemill.sources.warehouse import Transaction

DETAILS = "clean.match_details"
PLAYERS = "clean.match_players"
DELIVERIES = "clean.match_deliveries"

# Placeholder for values that do not apply.
NOT_APPLICABLE = "NA"

# Result labels: one for matches with a winner, and a mapping from source values for matches without one.
RESULT_DECLARED = "Result Declared"
RESULT_LABELS = {"tie": "Tie", "no result": "No Result"}

_MATCH_KEY = ("match_type_number",)
CONSTRAINTS = (
    PrimaryKey(DETAILS, _MATCH_KEY),
    *(
        NotNull(PLAYERS, (column,))
        for column in (*_MATCH_KEY, "country", "player_name")
    ),
    *(
        NotNull(DELIVERIES, (column,))
        for column in (*_MATCH_KEY, "country", "over_number")
    ),
    *(NotNull(DELIVERIES, (column,)) for column in ("bowler", "batter", "non_striker")),
    ForeignKey(PLAYERS, _MATCH_KEY, DETAILS),
    ForeignKey(DELIVERIES, _MATCH_KEY, DETAILS),
)

_SOURCE_COLUMNS = ("document_id", *LINEAGE, *_MATCH_KEY)

_INFO_SCHEMA = """struct<
    event: struct<name: string, match_number: string, stage: string>, dates: array<string>,
    match_type: string, season: string, team_type: string, overs: string, balls_per_over: int,
    city: string, venue: string, gender: string, teams: array<string>, officials: map<string, array<string>>,
    outcome: struct<winner: string, result: string>, toss: struct<winner: string, decision: string>>"""

_INNINGS_SCHEMA = """array<struct<team: string, overs: array<struct<over: int, deliveries: array<struct<
    bowler: string, batter: string, non_striker: string,
    runs: struct<batter: int, extras: int, total: int>, extras: map<string, int>,
    wickets: array<struct<player_out: string, kind: string, fielders: array<struct<name: string>>>>>>>>>>"""


def tidy(text: Column | str) -> Column:
    """Trim whitespace and convert the source's null markers to null."""
    return FORMAT.tidy(F.col(text) if isinstance(text, str) else text)


def details_of(raw: DataFrame) -> DataFrame:
    """Return one row per document with its event, date, location, teams, result, toss and officials."""
    parsed = raw.select(
        *_SOURCE_COLUMNS,
        evaluate_once(info=get_value_at_path(F.col("info"), "$", _INFO_SCHEMA)),
    ).select(*_SOURCE_COLUMNS, "info.*")
    event_date = parse_iso_date(tidy(F.get("dates", 0)))
    winner = tidy("outcome.winner")
    result = tidy("outcome.result")
    not_applicable = F.lit(NOT_APPLICABLE)
    result_labels = [
        F.when(result == source_value, label)
        for source_value, label in RESULT_LABELS.items()
    ]
    return parsed.select(
        *_SOURCE_COLUMNS,
        tidy("event.name").alias("event_name"),
        F.coalesce(
            tidy("event.match_number"), tidy("event.stage"), not_applicable
        ).alias("match_stage"),
        event_date.alias("event_date"),
        F.year(event_date).alias("event_year"),
        F.month(event_date).alias("event_month"),
        F.dayofmonth(event_date).alias("event_day"),
        *(
            tidy(name).alias(name)
            for name in (
                "match_type",
                "season",
                "team_type",
                "overs",
                "city",
                "venue",
                "gender",
            )
        ),
        tidy(F.get("teams", 0)).alias("first_team"),
        tidy(F.get("teams", 1)).alias("second_team"),
        F.coalesce(
            F.when(winner.isNotNull(), RESULT_DECLARED), *result_labels, result
        ).alias("match_result"),
        F.coalesce(winner, not_applicable).alias("winner"),
        tidy("toss.winner").alias("toss_winner"),
        F.initcap(tidy("toss.decision")).alias("toss_decision"),
        "balls_per_over",
        F.transform_values(
            "officials", lambda _, names: F.transform(names, tidy)
        ).alias("officials"),
    )


def players_of(raw: DataFrame) -> DataFrame:
    """Return one row per document, team and listed player. Team names are the keys of ``info.players``."""
    players_by_team = get_value_at_path(
        F.col("info"), "$.players", "map<string, array<string>>"
    )
    teams = flatten_object(raw, players_by_team, "team_pos", "country", "names")
    players = flatten_array(teams, "names", "player_pos", "name")
    return players.select(
        *_SOURCE_COLUMNS, "country", "player_pos", tidy("name").alias("player_name")
    )


def deliveries_of(raw: DataFrame) -> DataFrame:
    """Return one row per delivery, extra type and wicket. A delivery with no extras or wickets has one row.

    A delivery's runs are repeated on each of its rows, so apply ``deduplicate_deliveries`` before summing them.
    """
    innings = flatten_array(
        raw,
        get_value_at_path(F.col("innings"), "$", _INNINGS_SCHEMA),
        "innings_pos",
        "turn",
    )
    overs = flatten_array(
        innings.withColumn("country", tidy("turn.team")),
        "turn.overs",
        "over_pos",
        "over",
    )
    balls = flatten_array(
        overs.withColumn("over_number", F.col("over.over")),
        "over.deliveries",
        "ball_pos",
        "ball",
    )
    extras = flatten_object(
        balls, "ball.extras", "extra_pos", "extra_type", "extra_runs", outer=True
    )
    wickets = flatten_array(extras, "ball.wickets", "wicket_pos", "wicket", outer=True)
    extra_types = F.array_join(F.sort_array(F.map_keys("ball.extras")), ",")
    return wickets.select(
        *_SOURCE_COLUMNS,
        "innings_pos",
        "over_pos",
        "ball_pos",
        "extra_type",
        "wicket_pos",
        "country",
        "over_number",
        *(
            tidy(f"ball.{role}").alias(role)
            for role in ("bowler", "batter", "non_striker")
        ),
        F.col("ball.runs.batter").alias("runs"),
        "ball.runs.extras",
        "ball.runs.total",
        "extra_runs",
        tidy("wicket.player_out").alias("player_out"),
        tidy("wicket.kind").alias("player_out_kind"),
        tidy(F.get("wicket.fielders", 0)["name"]).alias("player_out_fielders"),
        "extra_pos",
        F.when(F.isnotnull("extra_pos"), extra_types).alias("ball_extra_types"),
        F.zeroifnull(F.array_size("ball.wickets")).alias("ball_wickets"),
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first row per delivery. Its ``ball_`` columns summarize the delivery, so no aggregation is needed."""
    return deliveries.filter(
        "coalesce(extra_pos, 1) = 1 AND coalesce(wicket_pos, 1) = 1"
    )


TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    DETAILS: details_of,
    PLAYERS: players_of,
    DELIVERIES: deliveries_of,
}


def refresh_clean(
    draft: Transaction, tables: Sequence[str] = tuple(TRANSFORMS), full: bool = False
) -> None:
    """Transform unprocessed raw documents and append them to each clean table.

    With ``full``, or after an update or delete in the raw table, rebuild each table from all raw documents.
    """

    def refresh_table(table: str) -> None:
        rebuild = full or draft.was_rewritten(RAW, table)
        new_documents = draft.unseen_rows(RAW, table, rebuild)
        if new_documents is not None:
            (draft.replace if rebuild else draft.append)(
                table, TRANSFORMS[table](new_documents)
            )

    run_concurrently(draft.spark, [partial(refresh_table, table) for table in tables])
