"""Reference SQL (DuckDB dialect) stating what the transit reports return.

Each constant is a self-contained query over the landed feeds registered as
views under their own names; the test suite runs it beside the Spark job and
compares the two results as multisets.
"""

INTEGRATED_TRANSIT_SQL = """
SELECT 'mbta' AS transit_system, route_id, stop_id AS station_id, CAST(NULL AS VARCHAR) AS station_name,
       vehicle_id, direction_id, arrival_time, departure_time, status, prediction_id,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude, CAST(NULL AS VARCHAR) AS heading,
       'prediction' AS data_type, recorded_at
FROM stop_predictions WHERE source = 'mbta' AND prediction_id IS NOT NULL
UNION ALL
SELECT 'wmata', train_line, station_code, station_name, NULL, NULL,
       CASE WHEN minutes_to_arrival IN ('ARR', 'BRD') THEN recorded_at
            WHEN regexp_matches(minutes_to_arrival, '^\\s*-?[0-9]+\\s*$')
            THEN recorded_at + to_minutes(CAST(minutes_to_arrival AS BIGINT)) END,
       NULL, NULL, prediction_id, NULL, NULL, NULL, 'prediction', recorded_at
FROM platform_minutes WHERE source = 'wmata'
UNION ALL
SELECT 'cta', route_id, stop_id, station_name, vehicle_id, direction_id, arrival_time, NULL,
       (CASE WHEN is_approaching = '1' THEN 'Approaching;' ELSE '' END) ||
       (CASE WHEN is_scheduled = '1' THEN 'Scheduled;' ELSE '' END),
       NULL, NULL, NULL, NULL, 'prediction', recorded_at
FROM stop_predictions WHERE source = 'cta'
UNION ALL
SELECT 'cta', route_id, next_station_id, next_station_name, vehicle_id, direction,
       predicted_arrival_time, NULL,
       (CASE WHEN is_approaching = '1' THEN 'Approaching;' ELSE '' END) ||
       (CASE WHEN is_delayed = '1' THEN 'Delayed;' ELSE '' END),
       NULL, TRY_CAST(latitude AS DOUBLE), TRY_CAST(longitude AS DOUBLE), heading, 'position', recorded_at
FROM train_positions WHERE source = 'cta'
"""

TRANSIT_VIEW_SQL = f"""
WITH i AS ({INTEGRATED_TRANSIT_SQL}),
u AS (SELECT *, timezone('UTC', recorded_at) AS r FROM i WHERE arrival_time IS NOT NULL)
SELECT * EXCLUDE (r),
       CAST(r AS DATE) AS recorded_date,
       CAST(hour(r) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(r) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(r) + 1 BETWEEN 2 AND 6 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
       CASE WHEN hour(r) BETWEEN 6 AND 9 THEN 'Morning Peak'
            WHEN hour(r) BETWEEN 16 AND 19 THEN 'Evening Peak' ELSE 'Off-Peak' END AS time_period,
       CAST(trunc((epoch_us(arrival_time) - epoch_us(recorded_at)) / 60000000.0) AS BIGINT)
           AS predicted_wait_minutes
FROM u
"""

TRANSIT_WAIT_TIMES_SQL = f"""
WITH v AS ({TRANSIT_VIEW_SQL})
SELECT transit_system, time_period, COUNT(*) AS total_predictions,
       AVG(predicted_wait_minutes) AS avg_wait_minutes,
       MIN(predicted_wait_minutes) AS min_wait_minutes,
       MAX(predicted_wait_minutes) AS max_wait_minutes,
       STDDEV_SAMP(predicted_wait_minutes) AS stddev_wait_minutes
FROM v WHERE arrival_time > recorded_at AND predicted_wait_minutes BETWEEN 0 AND 60
GROUP BY transit_system, time_period
"""

TRANSIT_ON_TIME_SQL = f"""
WITH v AS ({TRANSIT_VIEW_SQL}),
b AS (SELECT *, CASE WHEN predicted_wait_minutes <= 1 THEN 'On Time (<=1 min)'
                     WHEN predicted_wait_minutes BETWEEN 2 AND 5 THEN 'Minor Delay (2-5 min)'
                     WHEN predicted_wait_minutes BETWEEN 6 AND 10 THEN 'Moderate Delay (6-10 min)'
                     ELSE 'Significant Delay (>10 min)' END AS delay_category
      FROM v WHERE data_type = 'prediction' AND arrival_time > recorded_at),
g AS (SELECT transit_system, delay_category, COUNT(DISTINCT route_id) AS route_count,
             COUNT(*) AS total_predictions FROM b GROUP BY 1, 2)
SELECT *, ROUND(total_predictions * 100.0
                / SUM(total_predictions) OVER (PARTITION BY transit_system), 2) AS percentage
FROM g
"""

VEHICLE_LATEST_POSITIONS_SQL = f"""
WITH i AS ({INTEGRATED_TRANSIT_SQL}),
m AS (SELECT transit_system, vehicle_id, MAX(recorded_at) AS t FROM i
      WHERE vehicle_id IS NOT NULL GROUP BY 1, 2)
SELECT i.transit_system, route_id, i.vehicle_id, station_name AS nearest_station, latitude, longitude,
       CASE WHEN status LIKE '%Approaching%' THEN 'Approaching Station'
            WHEN status LIKE '%Delayed%' THEN 'Delayed' ELSE 'In Transit' END AS vehicle_status,
       {{'longitude': longitude, 'latitude': latitude}} AS geo_point, recorded_at
FROM i JOIN m ON i.transit_system = m.transit_system AND i.vehicle_id = m.vehicle_id
             AND i.recorded_at = m.t
WHERE data_type = 'position' AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

BUSY_STATIONS_SQL = f"""
WITH v AS ({TRANSIT_VIEW_SQL}),
f AS (SELECT * FROM v WHERE station_id IS NOT NULL
        AND recorded_at > TIMESTAMPTZ '2025-04-21 00:00:00+00'
        AND recorded_at <= TIMESTAMPTZ '2025-04-28 00:00:00+00'),
d AS (SELECT transit_system, station_id, station_name, hour_of_day, day_of_week, day_type,
             COUNT(*) AS n, COUNT(DISTINCT vehicle_id) AS nv
      FROM f GROUP BY ALL),
t AS (SELECT transit_system, station_id, station_name, hour_of_day, day_type,
             CAST(SUM(n) AS BIGINT) AS total_predictions, CAST(SUM(nv) AS BIGINT) AS total_vehicles
      FROM d GROUP BY ALL),
r AS (SELECT *, RANK() OVER (PARTITION BY transit_system, day_type, hour_of_day
                             ORDER BY total_predictions DESC) AS rk FROM t)
SELECT transit_system, station_name, day_type, hour_of_day, total_predictions, total_vehicles,
       transit_system || '-' || station_id AS station_code
FROM r WHERE rk <= 5 AND hour_of_day IN (8, 12, 17)
"""

PREDICTION_RELIABILITY_SQL = f"""
WITH v AS ({TRANSIT_VIEW_SQL}),
g AS (SELECT transit_system, hour_of_day, day_type, COUNT(*) AS n,
             AVG(predicted_wait_minutes) AS m, STDDEV_SAMP(predicted_wait_minutes) AS sd
      FROM v WHERE data_type = 'prediction' AND arrival_time > recorded_at
               AND predicted_wait_minutes BETWEEN 0 AND 60
      GROUP BY ALL HAVING COUNT(*) > 10),
c AS (SELECT *, CASE WHEN m = 0 THEN NULL ELSE sd / m END AS cv FROM g)
SELECT transit_system, day_type, hour_of_day, n AS prediction_count, ROUND(m, 2) AS avg_wait_minutes,
       ROUND(sd, 2) AS stddev_wait_minutes, ROUND(cv, 4) AS prediction_variability,
       CASE WHEN cv < 0.1 THEN 'Very Reliable' WHEN cv < 0.25 THEN 'Reliable'
            WHEN cv < 0.5 THEN 'Moderately Reliable' WHEN cv < 1.0 THEN 'Less Reliable'
            ELSE 'Unreliable' END AS reliability_category
FROM c
"""

RECENT_TRANSIT_SQL = f"SELECT * FROM ({INTEGRATED_TRANSIT_SQL}) ORDER BY recorded_at DESC"

TRANSIT_DAILY_VOLUME_SQL = f"""
WITH i AS ({INTEGRATED_TRANSIT_SQL})
SELECT transit_system, CAST(timezone('UTC', recorded_at) AS DATE) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE data_type = 'prediction') AS predictions,
       COUNT(DISTINCT vehicle_id) AS vehicles
FROM i GROUP BY 1, 2
"""

QUIET_TRANSIT_DAYS_SQL = f"""
WITH d AS (SELECT day, CAST(SUM(rows) AS BIGINT) AS rows FROM ({TRANSIT_DAILY_VOLUME_SQL}) GROUP BY day),
p AS (SELECT quantile_cont(rows, 0.1) AS p10 FROM d)
SELECT day, rows, p10 FROM d, p WHERE rows <= p10
"""

STATION_WAIT_DEVIATION_SQL = f"""
WITH v AS ({TRANSIT_VIEW_SQL}),
u AS (SELECT * FROM v WHERE arrival_time > recorded_at AND predicted_wait_minutes BETWEEN 0 AND 60),
n AS (SELECT AVG(predicted_wait_minutes) AS nm FROM u)
SELECT transit_system, station_id, COUNT(*) AS rows, AVG(predicted_wait_minutes) AS station_mean,
       AVG(predicted_wait_minutes) - ANY_VALUE(nm) AS deviation
FROM u, n WHERE station_id IS NOT NULL GROUP BY 1, 2
"""

NEAREST_POSITION_FOR_PREDICTION_SQL = """
WITH p AS (SELECT DISTINCT vehicle_id, stop_id, recorded_at FROM stop_predictions
           WHERE source = 'cta' AND vehicle_id IS NOT NULL),
c AS (SELECT p.vehicle_id, p.stop_id, p.recorded_at, t.recorded_at AS pt, t.next_station_id,
             t.latitude, t.longitude,
             ROW_NUMBER() OVER (PARTITION BY p.vehicle_id, p.stop_id, p.recorded_at
                 ORDER BY abs(epoch_us(t.recorded_at) - epoch_us(p.recorded_at)), t.recorded_at,
                          t.next_station_id) AS rn
      FROM p JOIN train_positions t ON t.vehicle_id = p.vehicle_id
       AND CAST(timezone('UTC', t.recorded_at) AS DATE)
           BETWEEN CAST(timezone('UTC', p.recorded_at) AS DATE)
               AND CAST(timezone('UTC', p.recorded_at) AS DATE) + 1)
SELECT p.vehicle_id, p.stop_id, p.recorded_at, c.pt AS position_recorded_at, c.next_station_id,
       c.latitude, c.longitude,
       CAST(trunc((epoch_us(c.pt) - epoch_us(p.recorded_at)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM p LEFT JOIN c ON c.vehicle_id = p.vehicle_id AND c.stop_id = p.stop_id
                   AND c.recorded_at = p.recorded_at AND c.rn = 1
"""

WAIT_TIME_QUARTILES_BOUNDS_SQL = f"""
WITH v AS ({TRANSIT_VIEW_SQL})
SELECT transit_system, time_period, COUNT(*) AS n,
       LIST(predicted_wait_minutes ORDER BY predicted_wait_minutes) AS sorted_waits
FROM v WHERE arrival_time > recorded_at AND predicted_wait_minutes BETWEEN 0 AND 60
GROUP BY 1, 2
"""

STATION_HEADWAY_SQL = f"""
WITH v AS ({TRANSIT_VIEW_SQL}),
a AS (SELECT DISTINCT transit_system, station_id, route_id, arrival_time,
             CAST(timezone('UTC', arrival_time) AS DATE) AS d
      FROM v WHERE station_id IS NOT NULL),
g AS (SELECT *, (epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER (
                 PARTITION BY transit_system, station_id, route_id, d ORDER BY arrival_time))) / 60000000.0 AS gap
      FROM a)
SELECT transit_system, station_id, route_id, COUNT(*) AS gaps, AVG(gap) AS mean_headway_minutes,
       STDDEV_SAMP(gap) AS headway_stddev_minutes
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2, 3
"""

STATION_VISITS_SQL = """
WITH p AS (SELECT DISTINCT vehicle_id, next_station_id, recorded_at, is_approaching
           FROM train_positions WHERE source = 'cta'),
m AS (SELECT *, next_station_id IS DISTINCT FROM lag(next_station_id) OVER w AS moved FROM p
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, next_station_id, is_approaching)),
n AS (SELECT *, sum(moved::INT) OVER (PARTITION BY vehicle_id
             ORDER BY recorded_at, next_station_id, is_approaching ROWS UNBOUNDED PRECEDING) AS visit FROM m),
v AS (SELECT vehicle_id, visit, min(next_station_id) AS station_id, min(recorded_at) AS started_at,
             min(recorded_at) FILTER (is_approaching = '1') AS approached_at FROM n GROUP BY vehicle_id, visit),
d AS (SELECT *, lead(started_at) OVER (PARTITION BY vehicle_id ORDER BY visit) AS departed_at FROM v)
SELECT vehicle_id, station_id, approached_at, departed_at FROM d
"""

VEHICLE_DWELL_SQL = f"""
SELECT *, (epoch_us(departed_at) - epoch_us(approached_at)) / 60000000.0 AS dwell_minutes
FROM ({STATION_VISITS_SQL}) WHERE approached_at IS NOT NULL
"""

PREDICTION_ACCURACY_SQL = f"""
WITH v AS ({STATION_VISITS_SQL}),
p AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM ({INTEGRATED_TRANSIT_SQL})
      WHERE transit_system = 'cta' AND vehicle_id IS NOT NULL AND arrival_time > recorded_at)),
a AS (SELECT p.id, any_value(p.data_type) AS data_type, min(epoch_us(departed_at)) AS arrived,
             any_value(epoch_us(p.arrival_time)) AS predicted, any_value(epoch_us(p.recorded_at)) AS made
      FROM p LEFT JOIN v ON v.vehicle_id = p.vehicle_id AND v.station_id = p.station_id
           AND epoch_us(departed_at) > epoch_us(recorded_at)
           AND epoch_us(departed_at) <= epoch_us(recorded_at) + 7200000000 GROUP BY p.id),
b AS (SELECT *, (predicted - made) // 60000000 AS lead, (predicted - arrived) / 60000000.0 AS error FROM a)
SELECT data_type, CASE WHEN lead <= 1 THEN '0-1' WHEN lead <= 5 THEN '2-5' WHEN lead <= 10 THEN '6-10' ELSE 'over 10' END
       AS lead_time, count(*) AS predictions, count(arrived) AS observed, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error
FROM b GROUP BY ALL
"""
