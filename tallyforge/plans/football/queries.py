"""Football queries over a directory of tables. Any writes go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.football import (
    chances,
    loading,
    matches,
    pitch,
    play,
    players,
    scorers,
)
from tallyforge.plans.football.events import CURRENT_SEASON
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.sources.tables import read_table, table_path


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")


def _read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def top_scorers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven scorers in each of La Liga and Serie A."""
    return scorers.build_scorers_report(
        spark, table_path(data_dir, "match_events"), table_path(data_dir, "players")
    )


def top_scorers_current_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven 2017-2018 scorers in each of La Liga and Serie A, deduplicating goals."""
    goals = scorers.get_distinct_goals(_read_events(spark, data_dir))
    return scorers.get_top_scorers(
        goals, _read_players(spark, data_dir), season=CURRENT_SEASON
    )


def scorer_goal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's goals per club and competition, including player names."""
    return scorers.count_goals_by_player(
        _read_events(spark, data_dir), _read_players(spark, data_dir)
    )


def top_scorers_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven scorers per competition and season, including ties."""
    return scorers.get_season_top_scorers(
        _read_events(spark, data_dir), _read_players(spark, data_dir)
    )


def goals_by_match_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per competition and 15-minute match interval."""
    return scorers.count_goals_by_interval(_read_events(spark, data_dir))


def goal_keeper_event_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each goal to the conceding goalkeeper's event, if one was logged."""
    return scorers.join_goals_with_keepers(_read_events(spark, data_dir))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's final score and outcome."""
    return matches.compute_results(_read_events(spark, data_dir))


def missing_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return fixtures missing from the event feed."""
    return matches.find_missing_return_fixtures(_read_events(spark, data_dir))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings per competition and season."""
    return matches.compute_standings(_read_events(spark, data_dir))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches won from behind, with the winner's largest deficit."""
    return matches.find_comebacks(_read_events(spark, data_dir))


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute club ratings per competition and season, adjusted for opponent strength."""
    return matches.compute_colley_ratings(_read_events(spark, data_dir))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2017-2018 statistics for every player in the players table."""
    return players.compute_season_stats(
        _read_events(spark, data_dir), _read_players(spark, data_dir)
    )


def players_with_several_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who appeared for more than one club in a season."""
    return players.find_multi_club_players(
        _read_events(spark, data_dir), _read_players(spark, data_dir)
    )


def goalkeeper_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each goalkeeper's save percentage alongside the league-wide percentage."""
    return players.compute_save_rates(
        _read_events(spark, data_dir), _read_players(spark, data_dir)
    )


def club_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clubs linked by shared players."""
    return players.find_transfer_groups(_read_events(spark, data_dir))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playing styles by event type distribution."""
    return players.cluster_playing_styles(_read_events(spark, data_dir))


def club_pass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's pass accuracy per season, both overall and as a per-match average."""
    return play.compute_pass_accuracy(_read_events(spark, data_dir))


def possession_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of consecutive events by the same club."""
    return play.find_possession_spells(_read_events(spark, data_dir))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed passes and assists per season, club, passer and receiver."""
    return play.count_passing_pairs(_read_events(spark, data_dir))


def event_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag co-occurrences per event type."""
    return play.count_tag_pairs(_read_events(spark, data_dir))


def shot_zone_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shot counts and conversion rates per competition and pitch zone."""
    return pitch.aggregate_shots_by_zone(_read_events(spark, data_dir))


def pitch_zone_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a passing sequence from each zone ends in a goal."""
    return pitch.compute_zone_threat(_read_events(spark, data_dir))


def shot_goal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each 2017-2018 shot's goal probability, training on the previous season."""
    return pitch.predict_expected_goals(_read_events(spark, data_dir))


def player_finishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's actual and expected goals in 2017-2018."""
    return pitch.compute_finishing_stats(
        _read_events(spark, data_dir), _read_players(spark, data_dir)
    )


def match_events_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reload the 2017-2018 season and return the event store summary."""
    events = _read_events(spark, data_dir)
    store = loading.EventStore(spark, allocate_scratch_dir(spark, "event-store"))
    store.load(events)
    store.load_season(events, CURRENT_SEASON)
    return store.summary()


def match_events_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid events to a quarantine table and return the violation count per rule."""
    tables = ("match_events", "players", "event_kinds", "tag_names")
    invalid_events = loading.find_invalid_events(
        *(read_table(spark, data_dir, name) for name in tables)
    )
    return loading.quarantine_invalid_events(
        invalid_events, allocate_scratch_dir(spark, "event-quarantine")
    )


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's expected points from shots taken and conceded."""
    return chances.compute_expected_points(_read_events(spark, data_dir))


def match_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict in-game home win, draw and away win probabilities for each 2017-2018 match."""
    return chances.predict_win_probabilities(_read_events(spark, data_dir))
