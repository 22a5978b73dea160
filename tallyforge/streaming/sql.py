"""DuckDB reference queries used to test each streaming job's output once all rows are processed."""

from tallyforge.plans.articles.sql import EXPORTED_PAGES_CTE, build_words_cte
from tallyforge.plans.football.sql import (
    MATCH_COLUMNS,
    EVENT_SIDES_CTE,
    TAGGED_EVENTS_CTE,
)
from tallyforge.plans.power.sql import READINGS_CTE
from tallyforge.plans.sales.sql import PARSED_LINES_CTE, build_exact_sales_cte

SALES_TOTALS = f"""
WITH {PARSED_LINES_CTE}, {build_exact_sales_cte("parsed_lines")}
SELECT publisher, year, count(*) AS releases, round(sum(jp), 2)::DOUBLE AS japan_total,
       round(sum(world), 2)::DOUBLE AS global_total
FROM decade GROUP BY ALL
"""

SCORER_COUNTS = f"""
WITH {TAGGED_EVENTS_CTE}
SELECT competition, season, event_team AS club, player_id,
       first_name || ' ' || last_name AS player, count(*) AS goals
FROM once JOIN players ON player_id = event_player_id
WHERE goal GROUP BY ALL
"""

SCOREBOARD = f"""
WITH {EVENT_SIDES_CTE},
boards AS (
    SELECT {MATCH_COLUMNS}, count(*) FILTER (for_home) AS home_goals,
           count(*) FILTER (for_away) AS away_goals, count(*) AS events,
           max(struct_pack(event_period, clock))
               FILTER (event_period IN ('1H', '2H') AND clock IS NOT NULL) AS latest
    FROM sided GROUP BY ALL
)
SELECT * EXCLUDE (latest), latest.event_period AS last_period, latest.clock AS last_time FROM boards
"""

WORD_COUNTS = f"""
WITH {EXPORTED_PAGES_CTE},
newest AS (
    SELECT * FROM exported WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY revised_at DESC NULLS LAST, text DESC NULLS LAST) = 1
), {build_words_cte("newest")}
SELECT word, count(*) AS total_count FROM words GROUP BY word
"""

HOURLY_POWER = f"""
WITH {READINGS_CTE}
SELECT building_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS readings,
       avg(consumption) AS mean_w, max(consumption) AS max_w,
       avg(power_solar_plant) AS mean_solar_w
FROM consuming GROUP BY ALL
"""

CHARGING_SESSIONS = f"""
WITH {READINGS_CTE},
active AS (
    SELECT *, epoch(measured_at - lag(measured_at) OVER series) > 300 AS opens
    FROM once WHERE power_ev_charging >= 1000
    WINDOW series AS (PARTITION BY building_id ORDER BY measured_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY building_id ORDER BY measured_at) AS number
    FROM active
)
SELECT building_id, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS readings, sum(power_ev_charging) / 60000 AS energy_kwh,
       max(power_ev_charging) AS peak_w
FROM numbered GROUP BY building_id, number
"""
