"""DuckDB reference SQL for the football tests. Expects views named after the source tables."""

MATCH_COLUMNS = "match_id, competition, season, home_team, away_team"

TAGGED_EVENTS_CTE = """
all_rows AS (
    SELECT *, coalesce(list_contains(tags, 'Goal'), false) AS goal_tag,
           coalesce(list_contains(tags, 'Accurate'), false) AS accurate,
           coalesce(list_contains(tags, 'Own goal'), false) AS own_goal,
           goal_tag AND accurate AS goal,
           if(isnan(event_time), NULL, event_time) AS clock
    FROM match_events
),
once AS (SELECT DISTINCT ON (event_id) * FROM all_rows)"""

EVENT_SIDES_CTE = f"""{TAGGED_EVENTS_CTE},
sided AS (
    SELECT *,
           coalesce(CASE WHEN own_goal THEN event_team = away_team
                         WHEN goal THEN event_team = home_team END, false) AS for_home,
           coalesce(CASE WHEN own_goal THEN event_team = home_team
                         WHEN goal THEN event_team = away_team END, false) AS for_away
    FROM once WHERE competition IS NOT NULL AND season IS NOT NULL AND home_team <> away_team
)"""

_SCORES_CTE = f"""{EVENT_SIDES_CTE},
scores AS (
    SELECT {MATCH_COLUMNS}, count(*) FILTER (for_home) AS home_goals,
           count(*) FILTER (for_away) AS away_goals
    FROM sided GROUP BY ALL
)"""

_TIMED_EVENTS_CTE = f"""{TAGGED_EVENTS_CTE},
placed AS (
    SELECT * FROM once
    WHERE event_period IS NOT NULL AND event_team IS NOT NULL AND clock IS NOT NULL
)"""
_HALF_WINDOW = (
    "WINDOW half AS (PARTITION BY match_id, event_period ORDER BY event_time, event_id)"
)

PLAYER_GOAL_COUNTS = f"""
WITH {TAGGED_EVENTS_CTE}
SELECT competition, event_team AS club, player_id, first_name, last_name, count(*) AS goals
FROM all_rows JOIN players ON player_id = event_player_id
WHERE goal GROUP BY ALL
"""

TOP_SCORERS = f"""
SELECT competition, first_name || ' ' || last_name AS player, club, goals
FROM ({PLAYER_GOAL_COUNTS})
WHERE competition IN ('Spanish La Liga', 'Italian Serie A')
QUALIFY row_number() OVER (PARTITION BY competition ORDER BY goals DESC, player, club) <= 7
ORDER BY competition DESC, goals DESC, player, club
"""

CURRENT_TOP_SCORERS = f"""
WITH match_events AS (SELECT DISTINCT * FROM main.match_events WHERE season = '2017-2018')
{TOP_SCORERS}
"""

SEASON_TOP_SCORERS = f"""
WITH {TAGGED_EVENTS_CTE},
scorers AS (
    SELECT competition, season, player_id, first_name || ' ' || last_name AS player,
           list_sort(list_distinct(list(event_team))) AS clubs, count(*) AS goals
    FROM once JOIN players ON player_id = event_player_id
    WHERE goal AND competition IS NOT NULL AND season IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY competition, season ORDER BY goals DESC))::INT AS place
FROM scorers QUALIFY place <= 7
"""

GOAL_TIMING = f"""
WITH {TAGGED_EVENTS_CTE},
timed AS (
    SELECT competition, event_period, least(floor(clock / 900), 3) * 15 AS from_minute, event_id
    FROM once WHERE goal AND competition IS NOT NULL AND event_period IN ('1H', '2H') AND clock >= 0
),
periods AS (SELECT DISTINCT competition, unnest(['1H', '2H']) AS event_period FROM timed),
intervals AS (SELECT *, unnest([0, 15, 30, 45]) AS from_minute FROM periods)
SELECT competition, event_period, from_minute::INT AS from_minute, count(event_id) AS goals,
       100 * count(event_id) / sum(count(event_id)) OVER (PARTITION BY competition) AS share_pct
FROM intervals LEFT JOIN timed USING (competition, event_period, from_minute)
GROUP BY competition, event_period, from_minute
"""

GOALS_WITH_KEEPERS = f"""
WITH {TAGGED_EVENTS_CTE},
keepers AS (
    SELECT * FROM once WHERE event_name = 'Save attempt' AND goal_tag AND NOT (goal OR own_goal)
)
SELECT g.event_id, g.match_id, g.own_goal, k.event_id AS keeper_event_id,
       k.event_player_id AS keeper_id, k.clock - g.clock AS delay_seconds
FROM once g LEFT JOIN keepers k
  ON k.match_id = g.match_id AND k.event_period = g.event_period
 AND k.clock - g.clock BETWEEN 0 AND 5
WHERE g.goal OR g.own_goal
QUALIFY row_number() OVER (PARTITION BY g.event_id ORDER BY k.clock, k.event_id) = 1
"""

RESULTS = f"""
WITH {_SCORES_CTE}
SELECT *, ['away', 'draw', 'home'][sign(home_goals - away_goals) + 2] AS outcome FROM scores
"""

STANDINGS = f"""
WITH {_SCORES_CTE},
games AS (
    SELECT competition, season, home_team AS club, home_goals AS scored, away_goals AS conceded
    FROM scores
    UNION ALL
    SELECT competition, season, away_team, away_goals, home_goals FROM scores
),
clubs AS (
    SELECT competition, season, club, count(*) AS played,
           count(*) FILTER (scored > conceded) AS won, count(*) FILTER (scored = conceded) AS drawn,
           count(*) FILTER (scored < conceded) AS lost, sum(scored)::BIGINT AS goals_for,
           sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points
    FROM games GROUP BY competition, season, club
)
SELECT *, (rank() OVER league)::INT AS place FROM clubs
WINDOW league AS (PARTITION BY competition, season
                  ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)
"""

COMEBACKS = f"""
WITH {_SCORES_CTE},
progress AS (
    SELECT {MATCH_COLUMNS}, sum(for_home::INT - for_away::INT) OVER (
               PARTITION BY {MATCH_COLUMNS} ORDER BY event_period, event_time, event_id) AS home_lead
    FROM sided
)
SELECT {MATCH_COLUMNS}, if(home_goals > away_goals, home_team, away_team) AS winner, home_goals, away_goals,
       max(home_lead * sign(away_goals - home_goals))::BIGINT AS largest_deficit
FROM scores JOIN progress USING ({MATCH_COLUMNS})
GROUP BY ALL HAVING largest_deficit > 0
"""

PLAYER_SEASON_STATS = f"""
WITH {TAGGED_EVENTS_CTE}
SELECT player_id, player_role, birth_area, count(DISTINCT match_id) AS matches,
       count(event_id) AS events, count(*) FILTER (event_name = 'Pass') AS passes,
       count(*) FILTER (event_name = 'Shot') AS shots,
       count(*) FILTER (event_name = 'Foul') AS fouls,
       count(*) FILTER (goal) AS goals, count(*) FILTER (own_goal) AS own_goals
FROM players LEFT JOIN once ON event_player_id = player_id AND season = '2017-2018'
GROUP BY ALL
"""

MULTI_CLUB_PLAYERS = f"""
WITH {TAGGED_EVENTS_CTE}
SELECT season, event_player_id AS player_id, first_name || ' ' || last_name AS player,
       list_sort(list(DISTINCT event_team)) AS clubs, count(*) AS events
FROM once LEFT JOIN players ON event_player_id = players.player_id
WHERE season IS NOT NULL AND event_team IS NOT NULL AND event_player_id <> 0
GROUP BY ALL HAVING count(DISTINCT event_team) > 1
"""

SAVE_RATES = f"""
WITH {TAGGED_EVENTS_CTE},
keepers AS (
    SELECT competition, season, player_id, count(*) AS attempts,
           count(*) FILTER (goal_tag) AS conceded
    FROM once JOIN players ON event_player_id = player_id
    WHERE event_name = 'Save attempt' AND player_role = 'Goalkeeper'
      AND competition IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * (attempts - conceded) / attempts AS save_pct,
       100 * sum(attempts - conceded) OVER league / sum(attempts) OVER league AS league_save_pct
FROM keepers WINDOW league AS (PARTITION BY competition, season)
"""

TRANSFER_GROUPS = """
WITH RECURSIVE
appearances AS (
    SELECT DISTINCT event_team AS club, nullif(event_player_id, 0) AS player
    FROM match_events WHERE event_team IS NOT NULL
),
links AS (
    SELECT DISTINCT a.club, b.club AS other
    FROM appearances a JOIN appearances b ON a.player = b.player AND a.club <> b.club
),
reachable AS (
    SELECT club, club AS other FROM appearances
    UNION
    SELECT reachable.club, links.other FROM reachable JOIN links ON links.club = reachable.other
)
SELECT club, (SELECT count(*) FROM links WHERE links.club = reachable.club) AS neighbours,
       min(other) AS group_name, count(DISTINCT other) AS group_size
FROM reachable GROUP BY club
"""

PASS_ACCURACY = f"""
WITH {TAGGED_EVENTS_CTE},
per_match AS (
    SELECT competition, season, event_team AS club, match_id, count(*) AS tried,
           count(*) FILTER (accurate) AS arrived
    FROM once
    WHERE event_name = 'Pass' AND competition IS NOT NULL AND season IS NOT NULL
      AND event_team IS NOT NULL
    GROUP BY ALL
)
SELECT competition, season, club, sum(tried)::BIGINT AS passes,
       sum(arrived)::BIGINT AS accurate_passes, 100 * sum(arrived) / sum(tried) AS accuracy_pct,
       count(*) AS matches, avg(100 * arrived / tried) AS mean_match_pct
FROM per_match GROUP BY ALL
"""

POSSESSION_SPELLS = f"""
WITH {_TIMED_EVENTS_CTE},
turns AS (
    SELECT *, event_team IS DISTINCT FROM lag(event_team) OVER half AS takes_over
    FROM placed {_HALF_WINDOW}
),
numbered AS (SELECT *, (sum(takes_over::INT) OVER half)::INT AS spell_no FROM turns {_HALF_WINDOW})
SELECT match_id, event_period, spell_no, event_team AS club, min(event_time) AS start_time,
       max(event_time) AS end_time, count(*) AS events,
       count(*) FILTER (event_name = 'Pass') AS passes,
       count(*) FILTER (event_name = 'Shot') > 0 AS has_shot
FROM numbered GROUP BY ALL
"""

PASSING_PAIRS = f"""
WITH {_TIMED_EVENTS_CTE},
followed AS (
    SELECT *, lead(event_team) OVER half AS next_team, lead(goal) OVER half AS next_scores,
           lead(event_player_id) OVER half AS receiver_id
    FROM placed {_HALF_WINDOW}
)
SELECT season, event_team AS club, event_player_id AS passer_id, receiver_id, count(*) AS passes,
       count(*) FILTER (next_scores) AS assists
FROM followed
WHERE event_name = 'Pass' AND accurate AND next_team = event_team
  AND event_player_id NOT IN (0, receiver_id) AND receiver_id <> 0
GROUP BY ALL
"""

TAG_PAIRS = """
WITH tagged AS (SELECT DISTINCT event_id, event_name, unnest(tags) AS tag FROM match_events),
counted AS (SELECT *, count(*) OVER (PARTITION BY event_name, tag) AS events FROM tagged)
SELECT a.event_name, a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_events,
       a.events AS a_events, b.events AS b_events
FROM counted a JOIN counted b ON a.event_id = b.event_id AND a.tag < b.tag
GROUP BY ALL
"""

SHOT_ZONES = f"""
WITH {TAGGED_EVENTS_CTE}
SELECT competition, least(floor(start_position.x / 10), 9)::INT AS zone_x,
       least(floor(start_position.y / 10), 9)::INT AS zone_y, count(*) AS shots,
       count(*) FILTER (goal) AS goals, 100 * count(*) FILTER (goal) / count(*) AS conversion_pct
FROM once
WHERE event_name = 'Shot'
  AND start_position.x BETWEEN 0 AND 100 AND start_position.y BETWEEN 0 AND 100
GROUP BY ALL
"""

STORED_EVENT_COUNTS = """
SELECT competition, season, count(DISTINCT event_id) AS events, count(DISTINCT match_id) AS matches,
       count(DISTINCT nullif(event_player_id, 0)) AS players
FROM match_events GROUP BY ALL
"""

RULE_VIOLATION_COUNTS = """
WITH counts AS (
    SELECT count(*) - count(DISTINCT event_id) AS "repeat",
           count(*) - count(competition || season || home_team || away_team) AS missing_context,
           count(*) FILTER ((event_team IN (home_team, away_team)) IS NOT TRUE) AS foreign_team,
           count(*) FILTER ((event_period IN ('1H', '2H')) IS NOT TRUE) AS bad_period,
           count(*) FILTER (event_time IS NULL OR isnan(event_time) OR event_time < 0) AS bad_time,
           count(*) FILTER (
               start_position.x IS NULL OR start_position.y IS NULL
               OR least(start_position.x, start_position.y, end_position.x, end_position.y) < 0
               OR greatest(start_position.x, start_position.y, end_position.x, end_position.y) > 100
           ) AS bad_position,
           count(*) FILTER (event_player_id IS DISTINCT FROM 0 AND NOT EXISTS (
               SELECT 1 FROM players WHERE player_id = event_player_id)) AS unknown_player,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM event_kinds k
               WHERE k.event_name = e.event_name AND k.sub_event = e.sub_event)) AS unknown_kind,
           count(*) FILTER (
               list_count(tags) < len(tags)
               OR NOT list_has_all((SELECT coalesce(list(tag_name), []) FROM tag_names), tags)
           ) AS unknown_tag
    FROM match_events e
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE bad_rows)
"""

MISSING_RETURN_FIXTURES = f"""
WITH {_SCORES_CTE},
legs AS (
    SELECT *, [lower(trim(name)) FOR name IN [competition, season, home_team, away_team]] AS fixture
    FROM scores
)
SELECT competition, season, legs.away_team AS home_team, legs.home_team AS away_team,
       match_id AS first_leg_id
FROM legs
WHERE list_select(fixture, [1, 2, 4, 3]) NOT IN (SELECT fixture FROM legs)
QUALIFY row_number() OVER (
    PARTITION BY fixture ORDER BY match_id, competition, season, legs.home_team, legs.away_team
) = 1
"""
