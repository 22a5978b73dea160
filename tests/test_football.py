"""Tests for football jobs using hand-crafted rows, and for results not expressible in SQL."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit

from tallyforge.plans.football import (
    chances,
    loading,
    matches,
    pitch,
    players,
    queries,
    scorers,
    sql,
)
from tallyforge.sources.tables import read_table
from tallyforge.sources.versioned import VersionedTable
from tests import brute_force
from tests.support import assert_same_rows, collect_records, run_sql, make_table_df
from tests.task_log import task_usage

GOAL_TAGS = ["Goal", "Accurate"]
MATCH = {
    "match_id": 1,
    "competition": "Spanish La Liga",
    "season": "2017-2018",
    "home_team": "Home",
    "away_team": "Away",
}


def make_events_df(spark, *events):
    defaults = MATCH | {"event_period": "1H"}
    rows = [
        defaults | {"event_id": event_id} | event
        for event_id, event in enumerate(events)
    ]
    return make_table_df(spark, "match_events", rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scorers_report_reads_camel_case_columns_and_filters_by_season(spark, tmp_path):
    events_path = str(tmp_path / "events")
    players_path = str(tmp_path / "players")
    rows = [
        (1, "2016-2017", GOAL_TAGS),
        (1, "2017-2018", [*GOAL_TAGS, None]),
        (0, "2017-2018", GOAL_TAGS),
    ]
    rows += [
        (1, "2017-2018", tags)
        for tags in (["Goal", "Not accurate"], ["Own goal"], None)
    ]
    spark.createDataFrame(
        [("Italian Serie A", "Club", *row) for row in rows],
        "competition string, eventTeam string, eventPlayerId int, season string, "
        "tags array<string>",
    ).write.parquet(events_path)
    players_schema = "playerId int, firstName string, lastName string"
    spark.createDataFrame([(1, "Ana", "Roe")], players_schema).write.parquet(
        players_path
    )
    for season, goals in ((None, 2), ("2017-2018", 1)):
        report_df = scorers.build_scorers_report(
            spark, events_path, players_path, season
        )
        assert_same_rows(report_df, [("Italian Serie A", "Ana Roe", "Club", goals)])


def test_own_goal_can_complete_comeback(spark):
    goals = [
        ("Away", GOAL_TAGS),
        ("Away", GOAL_TAGS),
        ("Home", GOAL_TAGS),
        ("Home", GOAL_TAGS),
        ("Away", ["Own goal"]),
    ]
    goals += [("Home", ["Goal", "Not accurate"]), ("Neither", GOAL_TAGS)]
    events_df = make_events_df(
        spark,
        *(
            {"event_team": team, "tags": tags, "event_time": float(time)}
            for time, (team, tags) in enumerate(goals)
        ),
    )
    assert_same_rows(
        matches.compute_results(events_df.union(events_df)),
        [(*MATCH.values(), 3, 2, "home")],
    )
    assert_same_rows(
        matches.find_comebacks(events_df), [(*MATCH.values(), "Home", 3, 2, 2)]
    )


def test_goal_joins_first_keeper_event_within_five_seconds(spark):
    keeper_event = {"event_name": "Save attempt", "tags": ["Goal"], "event_time": 15.0}
    events_df = make_events_df(
        spark,
        keeper_event | {"event_player_id": 7},
        keeper_event | {"event_player_id": 8},
        *(
            {"tags": GOAL_TAGS, "event_time": time}
            for time in (9.5, 10.0, 15.0, 15.5, None)
        ),
    )
    joined_df = scorers.join_goals_with_keepers(events_df).select(
        "event_id", "keeper_id", "delay_seconds"
    )
    expected = [
        (2, None, None),
        (3, 7, 5.0),
        (4, 7, 0.0),
        (5, None, None),
        (6, None, None),
    ]
    assert_same_rows(joined_df, expected)


def test_ratings_solve_colley_equations(spark, data_dir):
    games_by_league = defaultdict(list)
    for match in run_sql(sql.RESULTS, data_dir):
        games_by_league[match["competition"], match["season"]].append(match)
    expected = []
    for league, games in games_by_league.items():
        clubs = sorted(
            {game[side] for game in games for side in ("home_team", "away_team")}
        )
        game_counts, win_counts = np.zeros((2, len(clubs), len(clubs)), dtype=int)
        for game in games:
            home = clubs.index(game["home_team"])
            away = clubs.index(game["away_team"])
            game_counts[[home, away], [away, home]] += 1
            win_counts[home, away] += game["outcome"] == "home"
            win_counts[away, home] += game["outcome"] == "away"
        played, won, lost = (
            game_counts.sum(axis=1),
            win_counts.sum(axis=1),
            win_counts.sum(axis=0),
        )
        ratings = np.linalg.solve(
            np.diag(2 + played) - game_counts, 1 + (won - lost) / 2
        )
        columns = [column.tolist() for column in (played, won, lost, ratings)]
        expected += [(*league, *row) for row in zip(clubs, *columns, strict=True)]
    assert_same_rows(queries.club_strength_ratings(spark, data_dir), expected)


def get_zone(position):
    coordinates = list((position or {"x": None}).values())
    if all(value is not None and 0 <= value <= 100 for value in coordinates):
        x, y = (min(int(value / 10), 9) for value in coordinates)
        return 10 * x + y
    return None


def test_zone_threat_matches_fixed_point_iteration_from_zero(spark, data_dir):
    actions = np.zeros(100, int)
    goals = np.zeros(100, int)
    transitions = np.zeros((100, 100), int)
    for event in run_sql("SELECT DISTINCT * FROM match_events", data_dir):
        start_zone = get_zone(event["start_position"])
        end_zone = get_zone(event["end_position"])
        event_type = event["event_name"]
        tags = set(event["tags"] or [])
        if event_type in ("Pass", "Shot") and start_zone is not None:
            actions[start_zone] += 1
            goals[start_zone] += event_type == "Shot" and tags >= set(GOAL_TAGS)
            if event_type == "Pass" and "Accurate" in tags and end_zone is not None:
                transitions[start_zone, end_zone] += 1
    threat = np.zeros(100)
    for _ in range(2000):
        threat = (goals + transitions @ threat) / np.maximum(actions, 1)
    columns = [
        column.tolist() for column in (actions, goals, transitions.sum(axis=1), threat)
    ]
    expected = [
        (*divmod(zone, 10), *row) for zone, row in enumerate(zip(*columns, strict=True))
    ]
    assert_same_rows(queries.pitch_zone_threat(spark, data_dir), expected)


def test_pass_cycle_without_shots_has_zero_threat(spark):
    corner = {"x": 0.0, "y": 0.0}
    same_zone_pass = {"event_name": "Pass", "tags": ["Accurate"]}
    same_zone_pass |= {"start_position": corner, "end_position": corner}
    assert {
        row["threat"]
        for row in collect_records(
            pitch.compute_zone_threat(make_events_df(spark, same_zone_pass))
        )
    } == {0.0}


def test_reload_replaces_season_without_rewriting_existing_files(
    spark, awkward_dir, tmp_path
):
    events_df = read_table(spark, awkward_dir, "match_events")
    store = loading.EventStore(spark, str(tmp_path))
    store.load(events_df)
    assert store.read().exceptAll(events_df.distinct()).isEmpty()
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(tmp_path).rglob("*.parquet")
    }

    store.load_season(events_df, "2017-2018")
    store.load_season(events_df.where("competition = 'Coupe/É=1'"), "2017-2018")
    expected_df = events_df.where(
        "NOT season <=> '2017-2018' OR competition = 'Coupe/É=1'"
    ).distinct()
    keys = ["event_id", "competition", "season"]
    assert_same_rows(store.read().select(keys), expected_df.select(keys))
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}
    for competition in ("Coupe/É=1", ""):
        expected_partition_df = expected_df.where(
            f"competition = '{competition}' AND season = '2016-2017'"
        )
        assert_same_rows(
            store.read(competition, "2016-2017").select(keys),
            expected_partition_df.select(keys),
        )

    store.load_season(events_df.limit(0), "2017-2018")
    assert store.read(season="2017-2018").isEmpty()


def test_quarantine_stores_invalid_events_with_violated_rules(
    spark, awkward_dir, tmp_path
):
    valid_event = {
        "event_name": "Pass",
        "sub_event": "Short pass",
        "event_team": "Home",
        "event_player_id": 0,
        "event_time": 0.0,
        "start_position": {"x": 0.0, "y": 100.0},
    }
    invalid_event = valid_event | {
        "event_id": 9,
        "event_period": "ET",
        "tags": ["Goal", None],
    }
    lookup_names = ("players", "event_kinds", "tag_names")
    lookup_dfs = (read_table(spark, awkward_dir, name) for name in lookup_names)
    invalid_df = loading.find_invalid_events(
        make_events_df(spark, valid_event, invalid_event, invalid_event, invalid_event),
        *lookup_dfs,
    )
    loading.quarantine_invalid_events(invalid_df, str(tmp_path))
    quarantined_df = (
        VersionedTable(spark, str(tmp_path))
        .read()
        .select("event_id", "broken_rules", "rows")
    )
    violated_rules = ["bad_period", "unknown_tag"]
    assert_same_rows(
        quarantined_df, [(9, violated_rules, 1), (9, ["repeat", *violated_rules], 2)]
    )


def test_goal_probabilities_meet_auc_and_calibration_targets_on_next_season(
    spark, large_sample_dir
):
    shots_pdf = queries.shot_goal_probability(spark, large_sample_dir).toPandas()
    assert (
        shots_pdf.event_id.is_unique and shots_pdf.goal_probability.between(0, 1).all()
    )
    assert (
        brute_force.area_under_roc(shots_pdf.goal_probability, shots_pdf.is_goal) >= 0.7
    )
    assert shots_pdf.goal_probability.mean() == pytest.approx(
        shots_pdf.is_goal.mean(), abs=0.05
    )


def test_each_shot_in_season_gets_one_prediction(spark, data_dir):
    shots = run_sql(
        "SELECT DISTINCT * FROM match_events WHERE event_name = 'Shot'", data_dir
    )
    expected = [
        (event["event_id"], set(event["tags"] or []) >= set(GOAL_TAGS))
        for event in shots
        if event["season"] == "2017-2018"
        and get_zone(event["start_position"]) is not None
    ]
    predictions_df = queries.shot_goal_probability(spark, data_dir).where(
        "goal_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(predictions_df.select("event_id", "is_goal"), expected)


def test_finishing_aggregates_shot_predictions_for_known_players(spark, data_dir):
    player_events = run_sql(
        "SELECT event_id, player_id, first_name || ' ' || last_name AS player "
        "FROM match_events JOIN players ON player_id = event_player_id WHERE player_id <> 0",
        data_dir,
    )
    player_by_event = {
        event["event_id"]: (event["player_id"], event["player"])
        for event in player_events
    }
    shots_by_player = defaultdict(list)
    for event_id, is_goal, probability in queries.shot_goal_probability(
        spark, data_dir
    ).collect():
        if event_id in player_by_event:
            shots_by_player[player_by_event[event_id]].append(
                (is_goal, probability, probability * (1 - probability))
            )
    expected = []
    for player, shots in shots_by_player.items():
        goals, expected_goals, variance = map(sum, zip(*shots, strict=True))
        z_score = (goals - expected_goals) / variance**0.5 if variance else None
        expected.append((*player, len(shots), goals, expected_goals, z_score))
    assert_same_rows(queries.player_finishing(spark, data_dir), expected)


def test_player_styles_have_low_within_cluster_variance(spark, sample_dir):
    styles_pdf = queries.player_style_clusters(spark, sample_dir).toPandas()
    shares = np.stack(styles_pdf.shares)
    clusters = styles_pdf.cluster.to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.stack(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    total_sum_of_squares = ((shares - shares.mean(axis=0)) ** 2).sum()
    assert ((shares - centroids[clusters]) ** 2).sum() <= 0.6 * total_sum_of_squares


def test_style_profiles_deduplicate_events(spark, data_dir):
    share_exprs = [
        f"count(*) FILTER (event_name = '{event_type}') / count(*)"
        for event_type in players.STYLE_EVENT_TYPES
    ]
    expected = run_sql(
        f"""SELECT event_player_id AS player_id, count(*) AS events, [{", ".join(share_exprs)}] AS shares
            FROM (SELECT DISTINCT * FROM match_events) WHERE event_player_id <> 0
            GROUP BY player_id HAVING events >= 20""",
        data_dir,
    )
    assert_same_rows(
        queries.player_style_clusters(spark, data_dir).drop("cluster"), expected
    )


def test_return_fixture_matching_ignores_case_and_trailing_whitespace(spark):
    return_fixture = {
        "match_id": 2,
        "competition": "spanish la liga",
        "home_team": "AWAY ",
        "away_team": "Home",
    }
    events_df = make_events_df(
        spark, {}, return_fixture, {"match_id": 3, "away_team": "Third"}
    )
    expected = [("Spanish La Liga", "2017-2018", "Third", "Home", 3)]
    assert_same_rows(matches.find_missing_return_fixtures(events_df), expected)


@pytest.mark.parametrize("most_shots", [1, 4, 1500])
def test_outcome_probabilities_are_exact_for_any_shot_count(most_shots):
    goal_probabilities = np.array([0, 0.03, 0.5, 0.31, 1])
    rng = np.random.default_rng(3)
    home_shots, away_shots = rng.integers(
        most_shots * 0.97, most_shots + 1, (2, len(goal_probabilities))
    )
    expected = brute_force.compute_outcome_probabilities(
        goal_probabilities.repeat(home_shots), goal_probabilities.repeat(away_shots)
    )
    assert chances.outcome_chances(
        goal_probabilities, home_shots, away_shots
    ) == pytest.approx(expected, abs=1e-11)


def test_expected_points_match_sum_over_all_scorelines(spark, data_dir):
    shots = run_sql(
        f"""WITH {sql.EVENT_SIDES_CTE},
        shots AS (
            SELECT *,
                [least(floor(v / 10), 9) FOR v IN [start_position.x, start_position.y]] AS zone
            FROM sided WHERE event_name = 'Shot' AND event_team IN (home_team, away_team)
                AND start_position.x BETWEEN 0 AND 100 AND start_position.y BETWEEN 0 AND 100
        )
        SELECT {sql.MATCH_COLUMNS}, event_team, avg(goal::INT) OVER (PARTITION BY zone) FROM shots""",
        data_dir,
    )
    goal_probabilities = defaultdict(list)
    club_totals = defaultdict(lambda: np.zeros(4))
    for *match_team_key, probability in map(dict.values, shots):
        goal_probabilities[tuple(match_team_key)].append(probability)
    for *match, _, _, _ in map(dict.values, run_sql(sql.RESULTS, data_dir)):
        for club, opponent in (match[3:], match[:2:-1]):
            club_probs = goal_probabilities[*match, club]
            opponent_probs = goal_probabilities[*match, opponent]
            p_win, p_draw, _ = brute_force.compute_outcome_probabilities(
                club_probs, opponent_probs
            )
            club_totals[*match[1:3], club] += [
                1,
                sum(club_probs),
                sum(opponent_probs),
                3 * p_win + p_draw,
            ]
    expected = [
        (*club, int(totals[0]), *totals[1:].tolist())
        for club, totals in club_totals.items()
    ]
    assert_same_rows(queries.expected_points_table(spark, data_dir), expected)


def test_win_probabilities_use_only_prior_goals_and_are_uniform_without_training_data(
    spark,
):
    goal = {"event_team": "Home", "tags": GOAL_TAGS}
    events_df = make_events_df(
        spark,
        goal | {"event_time": 900.0},
        goal | {"event_time": None},
        goal | {"event_time": -1.0, "event_period": "2H", "tags": ["Own goal"]},
        *[goal | {"event_period": "ET", "event_team": "Away"}] * 2,
    )
    predictions_df = chances.predict_win_probabilities(
        events_df.union(events_df)
    ).orderBy("event_period", "minute")
    expected = [(lead, "away", 1 / 3) for lead in (0, 0, 1, 1, 1, 1)]
    assert_same_rows(
        predictions_df.select("home_lead", "outcome", "p_draw"), expected, ordered=True
    )
    single_outcome_df = events_df.union(
        make_events_df(spark, {"season": "2016-2017", "event_id": 9})
    )
    assert_same_rows(
        chances.predict_win_probabilities(single_outcome_df).select("p_draw"),
        [(1.0,)] * 6,
    )


@pytest.mark.parametrize(
    ("folder", "at_most"), [("sample_dir", 0.95), ("large_sample_dir", 0.85)]
)
def test_win_probabilities_beat_previous_season_base_rates(
    spark, request, folder, at_most
):
    folder = request.getfixturevalue(folder)
    results_pdf = pd.DataFrame(run_sql(sql.RESULTS, folder))
    predictions_pdf = pd.DataFrame(
        collect_records(queries.match_win_probability(spark, folder))
    )
    assert (
        len(predictions_pdf)
        == len(predictions_pdf.merge(results_pdf))
        == 6 * (results_pdf.season == "2017-2018").sum()
    )
    probabilities = predictions_pdf[
        [f"p_{name}" for name in chances.OUTCOMES]
    ].to_numpy()
    test_labels = predictions_pdf.outcome.to_numpy()[:, None] == chances.OUTCOMES
    train_labels = (
        results_pdf[results_pdf.season == "2016-2017"].outcome.to_numpy()[:, None]
        == chances.OUTCOMES
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    baseline_error = np.square(train_labels.mean(axis=0) - test_labels).sum()
    assert np.square(probabilities - test_labels).sum() <= at_most * baseline_error


def test_missing_return_fixtures_memory_usage_does_not_grow_with_event_count(
    spark, tmp_path
):
    constant_columns = {name: lit(value) for name, value in MATCH.items()}
    memory_usage = []
    varying_columns = {
        "match_id": col("id") % 4,
        "home_team": concat(lit("Club "), col("id") % 2),
    }
    for event_count in (100, 300_000):
        events_df = spark.range(event_count, numPartitions=1).withColumns(
            constant_columns | varying_columns
        )
        with task_usage(spark, tmp_path) as usage:
            missing_df = matches.find_missing_return_fixtures(events_df).select(
                "away_team", "first_leg_id"
            )
            assert_same_rows(missing_df, [("Club 0", 0), ("Club 1", 1)])
        memory_usage.append(usage.task_memory)
    assert memory_usage[1] <= memory_usage[0]
