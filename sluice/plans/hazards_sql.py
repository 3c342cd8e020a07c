"""Reference SQL for the hazard jobs: every event against every place and site."""

_DISTANCE = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians({0}.latitude - e.latitude) / 2), 2)
    + cos(radians(e.latitude)) * cos(radians({0}.latitude)) * pow(sin(radians({0}.longitude - e.longitude) / 2), 2))))"""
_ON_EARTH = "{0}.latitude BETWEEN -90 AND 90 AND {0}.longitude BETWEEN -180 AND 180"

HAZARD_CONTEXT_SQL = f"""
WITH e AS (SELECT * FROM hazard_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC) = 1),
p AS (SELECT e.event_id, p.place_id, p.display_name, {_DISTANCE.format("p")} AS km FROM e, places p
      WHERE {_ON_EARTH.format("e")} AND {_ON_EARTH.format("p")}),
a AS (SELECT * FROM p WHERE km <= 50 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY km, place_id) = 1),
h AS (SELECT DISTINCT site_id, latitude, longitude, try_strptime(time[i], '%Y-%m-%dT%H:%M') AS at,
             temperature_2m[i] AS temperature_2m, apparent_temperature[i] AS apparent_temperature,
             precipitation[i] AS precipitation, wind_speed_10m[i] AS wind_speed_10m, wind_gusts_10m[i] AS wind_gusts_10m,
             cloud_cover[i] AS cloud_cover, weather_code[i] AS weather_code
      FROM (SELECT *, unnest(generate_series(1, len(time))) AS i FROM hourly_weather)),
s AS (SELECT DISTINCT latitude, longitude FROM h),
n AS (SELECT e.event_id, e.occurred_at, s.latitude, s.longitude, {_DISTANCE.format("s")} AS km FROM e, s
      WHERE {_ON_EARTH.format("e")} AND {_ON_EARTH.format("s")}),
w AS (SELECT n.event_id, h.* EXCLUDE (latitude, longitude) FROM n JOIN h USING (latitude, longitude)
      WHERE km <= 50 AND CAST(h.at AS DATE) - CAST(n.occurred_at AS TIMESTAMP)::DATE IN (0, 1)
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY km, abs(epoch_us(h.at) - epoch_us(n.occurred_at)), h.at, site_id) = 1)
SELECT e.event_id, coalesce(e.event_type, 'UNKNOWN') AS event_type, e.title, e.occurred_at, e.latitude, e.longitude,
       coalesce(a.display_name, 'Address not found') AS address, w.at AS weather_time, w.temperature_2m,
       w.apparent_temperature, w.precipitation, w.wind_speed_10m, w.wind_gusts_10m, w.cloud_cover, w.weather_code
FROM e LEFT JOIN a USING (event_id) LEFT JOIN w USING (event_id)
"""

HAZARD_REPORT_SQL = f"""
WITH c AS ({HAZARD_CONTEXT_SQL}),
d AS (SELECT 'all' AS dimension, 'all' AS value, * FROM c
      UNION ALL SELECT 'address', address, * FROM c
      UNION ALL SELECT 'event_type', event_type, * FROM c
      UNION ALL SELECT 'month', strftime(CAST(occurred_at AS TIMESTAMP), '%Y-%m'), * FROM c)
SELECT dimension, value, count(*) AS events, avg(temperature_2m) AS avg_temperature, avg(wind_speed_10m) AS avg_wind_speed,
       max(wind_speed_10m) AS max_wind_speed, avg(cloud_cover) AS avg_cloud_cover, max(wind_gusts_10m) AS max_wind_gust,
       first(event_id ORDER BY wind_gusts_10m DESC, event_id) FILTER (wind_gusts_10m IS NOT NULL) AS strongest_event_id
FROM d GROUP BY ALL
"""
