"""Column names shared by the jobs.

The statistic and predictor lists are built from short rules rather than
spelled out, so their order is stated once.
"""

from __future__ import annotations

SIDES = ("Home", "Away")

# Headline bar statistics of a report page.  The away side of the last three
# stores made and percentage (the page gives the home percentage there).
BAR_LABELS = ("Possession", "Passing Accuracy", "Shots on Target", "Saves")

# Paired grid statistics of a report page, in page order.
GRID_STATS = (
    "Fouls", "Corners", "Crosses", "Touches", "Tackles", "Interceptions",
    "AerialsWon", "Clearances", "Offsides", "GoalKicks", "ThrowIns", "LongBalls",
)


def _bar_columns() -> list[str]:
    cols = [f"{s}Possession{p}" for s in SIDES for p in ("Made", "Pct")]
    cols += [f"Home{x}{p}" for x in ("PassingAccuracy", "ShotsOnTarget", "Saves") for p in ("Made", "Att")]
    cols += [f"Away{x}{p}" for x in ("PassingAccuracy", "ShotsOnTarget", "Saves") for p in ("Made", "Pct")]
    return cols


BAR_COLUMNS = _bar_columns()
GRID_COLUMNS = [f"{s}{x}Made" for x in GRID_STATS for s in SIDES]
STAT_COLUMNS = BAR_COLUMNS + GRID_COLUMNS  # the 40 report statistics

# Schedule part of a stored match row, then the statistics.
MATCH_COLUMNS = [
    "Season", "Week", "Date", "Time", "Home", "Away", "Venue",
    "HomeGoals", "AwayGoals", "HomexG", "AwayxG", "MatchReport",
] + STAT_COLUMNS

MATCH_KEY = ["Date", "Home", "Away"]

# Fifteen measures of one team in one match: eight "for", seven "against".
FOR_MEASURES = ("xG", "G", "ShotsOnTarget", "Saves", "Tackles", "Crosses", "Touches", "LongBalls")
AGAINST_MEASURES = ("xGA", "GA", "ShotsOnTargetA", "TacklesA", "CrossesA", "TouchesA", "LongBallsA")
MEASURES = FOR_MEASURES + AGAINST_MEASURES


def measure_source(measure: str, side: str) -> str:
    """Match column that holds ``measure`` for the team playing on ``side``."""
    other = "Away" if side == "Home" else "Home"
    against = measure in AGAINST_MEASURES
    base = measure[:-1] if against else measure
    s = other if against else side
    if base == "xG":
        return f"{s}xG"
    if base == "G":
        return f"{s}Goals"
    return f"{s}{base}Made"


HOME_FORM = [f"{m}_L3" for m in MEASURES]
AWAY_FORM = [f"Away_{m}_L3" for m in MEASURES]
OVERALL_FORM = [f"{s}Overall_{m}_L5" for s in SIDES for m in MEASURES]

CALENDAR_PREDICTORS = ["MinutesSinceMidnight", "Hour", "OppCode", "HomeCode", "VenueCode", "DayCode"]
PREDICTORS = CALENDAR_PREDICTORS + HOME_FORM + OVERALL_FORM + AWAY_FORM  # model order, 66

CLASS_LABELS = {0: "Away Win", 1: "Draw", 2: "Home Win"}

SQUAD_COLUMNS = [
    "Team", "Players_Used", "Avg_Age", "Avg_Possesion", "Matches_Played",
    None, None, None,  # Starts, Min, 90s: dropped
    "Goals", "Assists", "Goals_And_Assists", "Non_Penalty_Goals", "Penalty_Goals",
    "Penalty_Attempts", "Yellow_Cards", "Red_Cards", "Expected_Goals",
    "Non_Penalty_Expected_Goals", "Expected_Goals_And_Assists",
    "Non_Penalty_Expected_Goals_And_Assists", "Progressive_Carries", "Progressive_Passes",
    "Per90_Gls", "Per90_Ast", "Per90_G_A", "Per90_G_PK", "Per90_G_A_PK", "Per90_xG",
    "Per90_xAG", "Per90_xG_xAG", "Per90_npxG", "Per90_npxG_xAG",
]
SQUAD_INT_COLUMNS = {
    "Players_Used", "Matches_Played", "Goals", "Assists", "Goals_And_Assists",
    "Non_Penalty_Goals", "Penalty_Goals", "Penalty_Attempts", "Yellow_Cards", "Red_Cards",
    "Progressive_Carries", "Progressive_Passes",
}
