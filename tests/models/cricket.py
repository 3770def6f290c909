"""Reference implementation of the cricket jobs, processing one document at a time."""

from dataclasses import dataclass

from tests.models.values import (
    at,
    documents,
    enumerate_array,
    entries,
    group_rows,
    md5,
    select_columns,
    to_date,
    to_trimmed_text,
    parse_whole_number,
)


def tidy(value):
    return (
        None
        if to_trimmed_text(value) in ("", "null", "\\n")
        else to_trimmed_text(value)
    )


@dataclass
class Match:
    file: dict
    position: int
    document: dict

    def info(self, *path):
        return at(self.document, "info", *path)

    @property
    def number(self):
        return parse_whole_number(self.info("match_type_number"))

    @property
    def origin(self):
        name = self.file["file_name"]
        return {
            "stg_file_name": name,
            "stg_file_row_number": self.position,
            "match_type_number": self.number,
        }

    def raw(self):
        return self.origin | {
            "stg_file_hashkey": md5(self.file),
            "stg_modified_ts": self.file["last_modified"],
            "revision": parse_whole_number(at(self.document, "meta", "revision")),
            "innings_count": len(self.document["innings"]),
        }

    def details(self):
        event_date = to_date(tidy(self.info("dates", 0)))
        winner = tidy(self.info("outcome", "winner"))
        result = tidy(self.info("outcome", "result"))
        decision = tidy(self.info("toss", "decision"))
        result_labels = {"tie": "Tie", "no result": "No Result"}
        passthrough_fields = (
            "match_type",
            "season",
            "team_type",
            "overs",
            "city",
            "venue",
            "gender",
        )
        return self.origin | {
            **{name: tidy(self.info(name)) for name in passthrough_fields},
            "event_name": tidy(self.info("event", "name")),
            "match_stage": tidy(self.info("event", "match_number"))
            or tidy(self.info("event", "stage"))
            or "NA",
            "event_date": event_date,
            "event_year": event_date and event_date.year,
            "event_month": event_date and event_date.month,
            "event_day": event_date and event_date.day,
            "first_team": tidy(self.info("teams", 0)),
            "second_team": tidy(self.info("teams", 1)),
            "match_result": (
                "Result Declared" if winner else result_labels.get(result, result)
            ),
            "winner": winner or "NA",
            "toss_winner": tidy(self.info("toss", "winner")),
            "toss_decision": decision
            and " ".join(word.capitalize() for word in decision.split(" ")),
            "stg_modified_ts": self.file["last_modified"],
        }

    def players(self):
        return [
            self.origin
            | {"country": team, "player_pos": position, "player_name": tidy(name)}
            for team, names in entries(self.info("players"))
            for position, name in enumerate_array(names)
        ]

    def balls(self):
        """Yield (batting team, columns common to all delivery tables, delivery JSON) for each delivery."""
        for innings_pos, innings in enumerate_array(self.document["innings"]):
            for over_pos, over in enumerate_array(at(innings, "overs")):
                for ball_pos, ball in enumerate_array(at(over, "deliveries")):
                    common_cols = {
                        "innings_pos": innings_pos,
                        "over_pos": over_pos,
                        "ball_pos": ball_pos,
                    }
                    common_cols |= {
                        role: tidy(at(ball, role))
                        for role in ("bowler", "batter", "non_striker")
                    }
                    common_cols |= {
                        "over_number": at(over, "over"),
                        "runs": at(ball, "runs", "batter"),
                    }
                    yield tidy(at(innings, "team")), common_cols, ball

    def deliveries(self):
        return [
            {
                **self.origin,
                **common_cols,
                "country": team,
                "extras": at(ball, "runs", "extras"),
                "total": at(ball, "runs", "total"),
                "extra_type": extra_type,
                "extra_runs": extra_runs,
                "wicket_pos": wicket_pos,
                "player_out": tidy(at(wicket, "player_out")),
                "player_out_kind": tidy(at(wicket, "kind")),
                "player_out_fielders": tidy(at(wicket, "fielders", 0, "name")),
            }
            for team, common_cols, ball in self.balls()
            for extra_type, extra_runs in entries(at(ball, "extras")) or [(None, None)]
            for wicket_pos, wicket in enumerate_array(at(ball, "wickets"))
            or [(None, None)]
        ]

    def delivery_facts(self):
        return [
            {
                **common_cols,
                "match_id": self.number,
                "team": team,
                "extra_runs": at(ball, "runs", "extras"),
                "extra_type": ",".join(
                    sorted(kind for kind, _ in entries(at(ball, "extras")))
                )
                or None,
                "player_out": tidy(at(ball, "wickets", 0, "player_out")),
                "player_out_kind": tidy(at(ball, "wickets", 0, "kind")),
            }
            for team, common_cols, ball in self.balls()
        ]

    def side_totals(self, side):
        deliveries = [
            (cols, ball)
            for team, cols, ball in self.balls()
            if side is not None and team == side
        ]
        balls = [ball for _, ball in deliveries]
        extras = [dict(entries(at(ball, "extras"))) for ball in balls]
        return {
            "overs": len(
                {(cols["innings_pos"], cols["over_pos"]) for cols, _ in deliveries}
            ),
            "balls": len(balls),
            "extra_balls": sum(
                "wides" in kinds or "noballs" in kinds for kinds in extras
            ),
            "extra_runs": sum(at(ball, "runs", "extras") or 0 for ball in balls),
            "fours": sum(at(ball, "runs", "batter") == 4 for ball in balls),
            "sixes": sum(at(ball, "runs", "batter") == 6 for ball in balls),
            "score": sum(at(ball, "runs", "total") or 0 for ball in balls),
            "wickets": sum(len(enumerate_array(at(ball, "wickets"))) for ball in balls),
        }

    def fact(self):
        details = self.details()
        return {
            **select_columns(details, "event_date", "match_type", "venue"),
            **select_columns(
                details, "toss_winner", "toss_decision", "match_result", "winner"
            ),
            **{
                f"{name}_a": total
                for name, total in self.side_totals(details["first_team"]).items()
            },
            **{
                f"{name}_b": total
                for name, total in self.side_totals(details["second_team"]).items()
            },
            "match_id": self.number,
            "referee": tidy(self.info("officials", "match_referees", 0)) or "NA",
            "team_a": details["first_team"],
            "team_b": details["second_team"],
            "total_overs": parse_whole_number(self.info("overs")),
            "balls_per_over": self.info("balls_per_over"),
        }

    def members(self):
        details = self.details()
        members = {
            ("team", details["first_team"], ""),
            ("team", details["second_team"], ""),
        }
        members |= {
            ("venue", details["venue"], details["city"] or "NA"),
            ("match_type", details["match_type"], ""),
        }
        for player in self.players():
            members |= {
                ("team", tidy(player["country"]), ""),
                ("player", player["player_name"], tidy(player["country"])),
            }
        for role, names in entries(self.info("officials")):
            members |= {
                ("referee", tidy(name), tidy(role))
                for _, name in enumerate_array(names)
            }
        return {member for member in members if None not in member}


def matches(files):
    return [
        Match(file, position, document)
        for file in files
        for position, document in documents(file) or []
        if [type(at(document, section)) for section in ("meta", "info", "innings")]
        == [dict, dict, list]
    ]


def get_latest_matches(files):
    def recency_key(match):
        return match.file["last_modified"], match.file["file_name"], match.position

    oldest_first = sorted(matches(files), key=recency_key)
    return list(
        {
            match.number: match for match in oldest_first if match.number is not None
        }.values()
    )


def batting_leaders(files, top_n=10):
    group_cols = ("event_year", "match_type", "team", "batter")
    balls = []
    for match in get_latest_matches(files):
        season = select_columns(match.details(), "event_year", "match_type")
        balls += [ball | season for ball in match.delivery_facts()]
    totals = [
        select_columns(balls_faced[0], *group_cols)
        | {
            "runs": sum(ball["runs"] or 0 for ball in balls_faced),
            "balls": len(balls_faced),
            "matches": len({ball["match_id"] for ball in balls_faced}),
        }
        for group_key, balls_faced in group_rows(balls, *group_cols).items()
        if None not in group_key
    ]
    totals.sort(key=lambda row: (-row["runs"], row["team"], row["batter"]))
    seasons = group_rows(totals, "event_year", "match_type").values()
    return [
        row | {"place": rank}
        for season in seasons
        for rank, row in enumerate(season[:top_n], 1)
    ]
