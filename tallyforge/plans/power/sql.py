"""DuckDB reference queries for testing the power results. View names match the table names."""

_POWER_COLUMNS = (
    "power_water_cooling_01",
    "power_water_cooling_02",
    "power_ventilation",
    "power_elevator_01",
    "power_elevator_02",
    "power_ev_charging",
    "power_solar_plant",
)
_WEATHER_COLUMNS = ("temperature", "humidity")
_SENSOR_COLUMNS = (*_WEATHER_COLUMNS, *_POWER_COLUMNS)
_FEATURES = (
    "power_water_cooling",
    "power_ventilation",
    "power_elevator",
    "power_ev_charging",
    "power_solar_plant",
)


def _unpivot_sql(columns: tuple[str, ...], name_col: str, value_col: str) -> str:
    return f"unnest({list(columns)}) AS {name_col}, unnest([{', '.join(columns)}]) AS {value_col}"


def _weekday_columns_sql(date_col: str) -> str:
    return (
        f"(isodow({date_col}) - 1)::INT AS weekday_int, dayname({date_col}) AS weekday, "
        f"if(isodow({date_col}) > 5, 'weekend', 'weekday') AS label"
    )


READINGS_CTE = f"""
cleaned AS (
    SELECT building_id, make_timestamp(epoch_us(measured_at)) AS measured_at,
           {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _SENSOR_COLUMNS)}
    FROM power_readings
),
all_rows AS (
    SELECT *, power_water_cooling_01 + power_water_cooling_02 AS power_water_cooling,
           power_elevator_01 + power_elevator_02 AS power_elevator,
           {" + ".join(_POWER_COLUMNS[:-1])} AS consumption,
           {" AND ".join(f"{sensor} IS NOT NULL" for sensor in _SENSOR_COLUMNS)} AS complete,
           {_weekday_columns_sql("measured_at")}
    FROM cleaned
),
once AS (SELECT DISTINCT * FROM all_rows),
consuming AS (SELECT * FROM once WHERE consumption IS NOT NULL)"""

_SENSOR_VALUES_CTE = f"""{READINGS_CTE},
sensor_values AS (SELECT building_id, measured_at, {_unpivot_sql(_SENSOR_COLUMNS, "sensor", "v")} FROM once)"""

MODEL_INPUTS = f"""
WITH {READINGS_CTE}
SELECT building_id, measured_at, {", ".join(_FEATURES)}, weekday_int, weekday, label
FROM all_rows WHERE complete
"""

LOCAL_MODEL_INPUTS = f"""
WITH {READINGS_CTE},
dated AS (
    SELECT building_id, measured_at, {", ".join(_FEATURES)},
           timezone('Europe/Helsinki', timezone('UTC', measured_at))::DATE AS local_date
    FROM consuming WHERE power_solar_plant IS NOT NULL
)
SELECT *, {_weekday_columns_sql("local_date")} FROM dated
"""

SENSOR_PROFILE = f"""
WITH sensor_values AS (
    SELECT building_id, measured_at, {_unpivot_sql(_SENSOR_COLUMNS, "sensor", "v")}
    FROM (SELECT DISTINCT * FROM power_readings)
),
judged AS (
    SELECT *, if(isnan(v), NULL, v) AS known,
           count(*) FILTER (NOT isnan(v))
               OVER (PARTITION BY building_id, measured_at) AS known_in_row
    FROM sensor_values
)
SELECT building_id, sensor, count(*) AS readings, count(*) - count(v) AS null_values,
       count(v) - count(known) AS nan_values,
       count(*) FILTER (known IS NULL AND known_in_row = 8) AS only_missing,
       min(known) AS min_value, avg(known) AS mean_value, max(known) AS max_value
FROM judged GROUP BY ALL
"""

OUTAGES = f"""
WITH {READINGS_CTE},
neighbours AS (
    SELECT building_id,
           lag(measured_at) OVER (PARTITION BY building_id ORDER BY measured_at) AS last_before,
           measured_at AS first_after
    FROM once
)
SELECT *, ceil(epoch(first_after - last_before) / 60)::BIGINT - 1 AS missing_minutes
FROM neighbours WHERE epoch(first_after - last_before) > 60
"""

STUCK_SENSOR_RUNS = f"""
WITH {_SENSOR_VALUES_CTE},
marked AS (
    SELECT *, (v = lag(v) OVER series
               AND epoch(measured_at - lag(measured_at) OVER series) = 60) IS NOT TRUE AS opens
    FROM sensor_values WINDOW series AS (PARTITION BY building_id, sensor ORDER BY measured_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY building_id, sensor ORDER BY measured_at) AS run
    FROM marked
)
SELECT building_id, sensor, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS readings, v AS stuck_value
FROM numbered WHERE v <> 0 GROUP BY building_id, sensor, run, v HAVING count(*) >= 5
"""

INTERPOLATED_MINUTES = f"""
WITH {_SENSOR_VALUES_CTE},
stretches AS (
    SELECT building_id, sensor, measured_at AS t0, v AS v0,
           lead(measured_at) OVER series AS t1, lead(v) OVER series AS v1
    FROM sensor_values WHERE v IS NOT NULL
    WINDOW series AS (PARTITION BY building_id, sensor ORDER BY measured_at)
),
candidates AS (
    SELECT *, unnest(range(date_trunc('minute', t0), t1, INTERVAL 1 MINUTE)) AS t
    FROM stretches WHERE epoch(t1 - t0) <= 360
)
SELECT building_id, sensor, t AS measured_at,
       round(v0 + (v1 - v0) * epoch(t - t0) / epoch(t1 - t0), 6) AS filled_value
FROM candidates WHERE t > t0
"""

DAILY_BALANCE = f"""
WITH {READINGS_CTE}
SELECT building_id, measured_at::DATE AS day, count(*) AS readings,
       sum(power_water_cooling) / 60000 AS cooling_kwh,
       sum(power_ventilation) / 60000 AS ventilation_kwh,
       sum(power_elevator) / 60000 AS elevator_kwh,
       sum(power_ev_charging) / 60000 AS ev_charging_kwh,
       sum(power_solar_plant) / 60000 AS solar_kwh,
       sum(greatest(consumption - power_solar_plant, 0)) / 60000 AS grid_kwh,
       sum(greatest(power_solar_plant - consumption, 0)) / 60000 AS surplus_kwh
FROM consuming WHERE power_solar_plant IS NOT NULL GROUP BY ALL
"""

WEEKLY_PROFILE = f"""
WITH {READINGS_CTE}
SELECT building_id, weekday_int, hour(measured_at)::INT AS hour, count(*) AS readings,
       avg(consumption) AS mean_w, median(consumption) AS median_w, max(consumption) AS max_w
FROM consuming GROUP BY ALL
"""

MONTHLY_PEAKS = f"""
WITH {READINGS_CTE},
rolling AS (
    SELECT building_id, date_trunc('month', measured_at)::DATE AS month,
           avg(consumption) OVER recent AS peak_w, measured_at AS peak_at
    FROM consuming
    WINDOW recent AS (PARTITION BY building_id ORDER BY epoch_us(measured_at)
                      RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW)
    QUALIFY count(*) OVER recent >= 15
)
SELECT * FROM rolling
QUALIFY row_number() OVER (
    PARTITION BY building_id, month ORDER BY round(peak_w, 3) DESC, peak_at) = 1
"""

SPIKES = f"""
WITH {READINGS_CTE},
compared AS (
    SELECT building_id, measured_at, consumption AS consumption_w,
           avg(consumption) OVER history AS baseline_w,
           (consumption - avg(consumption) OVER history)
           / stddev_samp(consumption) OVER history AS z_score
    FROM consuming
    WINDOW history AS (PARTITION BY building_id ORDER BY epoch_us(measured_at)
                       RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history >= 20 AND stddev_samp(consumption) OVER history > 1
)
SELECT * FROM compared WHERE abs(z_score) > 4
"""

WEATHER_CORRELATIONS = f"""
WITH {READINGS_CTE},
by_weather AS (SELECT *, {_unpivot_sql(_WEATHER_COLUMNS, "weather", "x")} FROM once),
pairs AS (SELECT building_id, weather, x, {_unpivot_sql(_POWER_COLUMNS, "power", "y")} FROM by_weather)
SELECT building_id, weather, power, count(x + y) AS readings,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
             AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
"""

RULE_ACCURACY = f"""
WITH {READINGS_CTE}
SELECT weekday, count(*) AS readings,
       count(*) FILTER ((power_ventilation < 7000) = (label = 'weekend')) AS correct,
       ((20000 * correct + readings) // (2 * readings)) / 100 AS accuracy
FROM all_rows WHERE complete GROUP BY weekday_int, weekday ORDER BY weekday_int
"""

SINGLE_FEATURE_AUC = f"""
WITH {READINGS_CTE},
feature_values AS (SELECT label, {_unpivot_sql(_FEATURES, "feature", "v")} FROM once WHERE complete),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY v)
              + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS middle_rank
    FROM feature_values
)
SELECT feature, count(*) FILTER (label = 'weekday') AS weekday_rows,
       count(*) FILTER (label = 'weekend') AS weekend_rows,
       (sum(middle_rank) FILTER (label = 'weekday') - weekday_rows * (weekday_rows + 1) / 2)
       / nullif(weekday_rows * weekend_rows, 0) AS auc
FROM (SELECT unnest({list(_FEATURES)}) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
"""

WEEKEND_LIKE_WEEKDAYS = f"""
WITH {READINGS_CTE},
local_times AS (
    SELECT *, timezone('Europe/Helsinki', timezone('UTC', measured_at)) AS wall_clock FROM once
),
days AS (
    SELECT building_id, wall_clock::DATE AS day, count(*) AS readings,
           avg(power_ventilation) AS level_w
    FROM local_times WHERE hour(wall_clock) BETWEEN 9 AND 15 AND power_ventilation IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(level_w) FILTER (isodow(day) <= 5) OVER (PARTITION BY building_id) AS weekday_w,
       avg(level_w) FILTER (isodow(day) > 5) OVER (PARTITION BY building_id) AS weekend_w
FROM days
QUALIFY isodow(day) <= 5 AND round(abs(level_w - weekend_w), 6) < round(abs(level_w - weekday_w), 6)
"""
