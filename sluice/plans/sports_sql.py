"""Reference SQL (DuckDB dialect) stating what the sports-media jobs return.

Each constant is a self-contained query over the landed feeds registered as
views under their own names; the test suite runs it beside the Spark job.
"""

SPORT_EVENTS_SQL = """
SELECT event_id, event_name, event_date,
       CASE WHEN regexp_matches(trim(event_time), '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
            THEN timezone('UTC', event_date + CAST(trim(event_time) AS TIME))
            WHEN regexp_matches(trim(event_time), '^([01][0-9]|2[0-3]):[0-5][0-9]$')
            THEN timezone('UTC', event_date + CAST(trim(event_time) || ':00' AS TIME))
       END AS event_timestamp,
       league_id, league_name, season, home_team_id, home_team_name, away_team_id, away_team_name,
       CASE WHEN regexp_matches(trim(home_score), '^[+-]?[0-9]+$') THEN CAST(trim(home_score) AS BIGINT) END
           AS home_score,
       CASE WHEN regexp_matches(trim(away_score), '^[+-]?[0-9]+$') THEN CAST(trim(away_score) AS BIGINT) END
           AS away_score,
       status, round
FROM sport_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC) = 1
"""

TEAMS_SQL = """
SELECT team_id, team_name, short_name, league_id, league_name, country, stadium,
       CASE WHEN regexp_matches(trim(replace(stadium_capacity, ',', '')), '^[+-]?[0-9]+$')
            THEN CAST(trim(replace(stadium_capacity, ',', '')) AS BIGINT) END AS stadium_capacity,
       founded
FROM sport_teams
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY updated_at DESC) = 1
"""

VIDEOS_SQL = f"""
WITH v AS (SELECT * FROM videos
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1),
e AS ({SPORT_EVENTS_SQL}),
lt AS (SELECT video_id, lower(title) AS lt FROM v),
tm AS (SELECT lt.video_id, list(DISTINCT t.team_id ORDER BY t.team_id) AS ids
       FROM lt JOIN sport_teams t ON contains(lt.lt, lower(trim(t.team_name))) GROUP BY 1),
em AS (SELECT lt.video_id, list(DISTINCT e.event_id ORDER BY e.event_id) AS ids
       FROM lt JOIN e ON contains(lt.lt, lower(trim(e.home_team_name)))
                     AND contains(lt.lt, lower(trim(e.away_team_name))) GROUP BY 1),
x AS (SELECT v.*, lower(title || ' ' || coalesce(description, '')) AS tx FROM v)
SELECT x.video_id, channel_id, channel_title, title, description, published_at, tags,
       CASE WHEN duration IS NULL OR duration = '' THEN NULL ELSE
         coalesce(TRY_CAST(regexp_extract(duration, 'T(?:.*?)([0-9]+)H', 1) AS BIGINT), 0) * 3600 +
         coalesce(TRY_CAST(regexp_extract(duration, 'T(?:.*?)([0-9]+)M', 1) AS BIGINT), 0) * 60 +
         coalesce(TRY_CAST(regexp_extract(duration, 'T(?:.*?)([0-9]+)S', 1) AS BIGINT), 0) END
           AS duration_seconds,
       CASE WHEN contains(tx, 'highlight') OR contains(tx, 'best moments') THEN 'highlight'
            WHEN contains(tx, 'full game') OR contains(tx, 'full match') OR contains(tx, 'complete')
                 THEN 'full_game'
            WHEN contains(tx, 'interview') OR contains(tx, 'press') OR contains(tx, 'conference')
                 THEN 'interview'
            WHEN contains(tx, 'analysis') OR contains(tx, 'breakdown') OR contains(tx, 'review')
                 THEN 'analysis'
            WHEN contains(tx, 'preview') OR contains(tx, 'upcoming') OR contains(tx, 'before')
                 THEN 'preview'
            ELSE 'unknown' END AS content_type,
       list_filter(tags, lambda t: regexp_matches(lower(t), 'football|soccer|sport|goal|match|league'))
           AS sport_tags,
       tm.ids AS related_team_ids, em.ids AS related_event_ids
FROM x LEFT JOIN tm ON tm.video_id = x.video_id LEFT JOIN em ON em.video_id = x.video_id
"""

METRICS_SQL = """
WITH d AS (SELECT * FROM video_stats
           QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_date ORDER BY fetched_at DESC) = 1),
z AS (SELECT *, coalesce(view_count, 0) AS zv, coalesce(like_count, 0) AS zl,
             coalesce(dislike_count, 0) AS zd, coalesce(comment_count, 0) AS zc FROM d)
SELECT video_id, snapshot_date, view_count, like_count, dislike_count, comment_count,
       CASE WHEN zv = 0 THEN 0.0 ELSE (zl + zd + zc) / zv END AS engagement_rate,
       coalesce(zv - lag(zv) OVER w, 0) AS daily_views,
       coalesce(zl - lag(zl) OVER w, 0) AS daily_likes,
       coalesce(zc - lag(zc) OVER w, 0) AS daily_comments
FROM z WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)
"""

LATEST_VIDEO_SNAPSHOT_SQL = """
SELECT video_id, snapshot_date, view_count, like_count, dislike_count, comment_count, fetched_at
FROM video_stats QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
"""

COMMENTS_SQL = """
WITH c AS (SELECT * FROM video_comments
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
s AS (SELECT *, lower(coalesce(text, '')) AS lt FROM c),
k AS (SELECT *,
        (contains(lt, 'great')::INT + contains(lt, 'good')::INT + contains(lt, 'awesome')::INT
         + contains(lt, 'amazing')::INT + contains(lt, 'excellent')::INT + contains(lt, 'love')::INT
         + contains(lt, 'best')::INT + contains(lt, 'fantastic')::INT) AS p,
        (contains(lt, 'bad')::INT + contains(lt, 'terrible')::INT + contains(lt, 'worst')::INT
         + contains(lt, 'hate')::INT + contains(lt, 'awful')::INT + contains(lt, 'poor')::INT
         + contains(lt, 'disappointing')::INT) AS n
      FROM s)
SELECT comment_id, video_id, platform,
       CASE WHEN platform = 'forum' AND author IS NULL THEN '[deleted]' ELSE author END AS author,
       coalesce(text, '') AS text, published_at, like_count, parent_id,
       CASE WHEN p + n = 0 THEN 0.0 ELSE (p - n) / (p + n) END AS sentiment_score
FROM k
"""

TRENDS_SQL = """
WITH r AS (SELECT * FROM search_interest WHERE NOT is_partial
           QUALIFY row_number() OVER (PARTITION BY request_id, date ORDER BY fetched_at) = 1),
x AS (SELECT request_id, date, geo, fetched_at, keywords, scores,
             unnest(range(0, least(len(keywords), len(scores)))) AS i FROM r)
SELECT request_id, date, CAST(i AS INTEGER) AS keyword_index, keywords[i + 1] AS keyword, geo,
       scores[i + 1] AS interest_score, fetched_at
FROM x WHERE scores[i + 1] IS NOT NULL
"""

INTEGRATED_EVENTS_SQL = f"""
WITH e AS ({SPORT_EVENTS_SQL}), v AS ({VIDEOS_SQL}), m AS ({METRICS_SQL}), t AS ({TRENDS_SQL}),
lm AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC) = 1),
ev AS (SELECT unnest(related_event_ids) AS event_id, video_id FROM v),
vs AS (SELECT ev.event_id, SUM(coalesce(view_count, 0)) AS views, SUM(coalesce(like_count, 0)) AS likes,
              SUM(coalesce(comment_count, 0)) AS comments, COUNT(*) AS n
       FROM ev JOIN lm ON lm.video_id = ev.video_id GROUP BY 1),
tr AS (SELECT e.event_id, t.request_id, t.keyword_index, t.date, t.interest_score,
              t.date - e.event_date AS off
       FROM e JOIN t ON lower(trim(t.keyword)) IN (lower(trim(e.event_name)), lower(trim(e.home_team_name)),
                                                   lower(trim(e.away_team_name)))
                    AND t.date BETWEEN e.event_date - 7 AND e.event_date + 7),
ts AS (SELECT event_id, AVG(interest_score) FILTER (WHERE off < 0) AS pre,
              AVG(interest_score) FILTER (WHERE off > 0) AS post, MAX(interest_score) AS peak,
              arg_min(date, (-interest_score, date)) AS peak_date
       FROM tr GROUP BY 1)
SELECT e.event_id, e.event_date, e.event_name, e.home_team_id, e.away_team_id,
       CAST(coalesce(vs.views, 0) AS BIGINT) AS total_video_views,
       CAST(coalesce(vs.likes, 0) AS BIGINT) AS total_video_likes,
       CAST(coalesce(vs.comments, 0) AS BIGINT) AS total_video_comments,
       coalesce(vs.n, 0) AS video_count,
       coalesce(ts.pre, 0.0) AS avg_search_interest_pre_event,
       coalesce(ts.post, 0.0) AS avg_search_interest_post_event,
       coalesce(ts.peak, 0) AS peak_search_interest, ts.peak_date AS peak_search_date,
       CASE WHEN coalesce(vs.n, 0) > 0 AND coalesce(ts.peak, 0) > 0
            THEN 0.5 * ts.peak / 100.0 + 0.5 * log10(coalesce(vs.views, 0) + 1) / 6.0 ELSE 0.0 END
           AS engagement_score
FROM e LEFT JOIN vs ON vs.event_id = e.event_id LEFT JOIN ts ON ts.event_id = e.event_id
"""

EVENT_IMPACT_SQL = f"""
WITH e AS (SELECT * FROM ({SPORT_EVENTS_SQL})
           WHERE event_date BETWEEN DATE '2025-06-01' - 90 AND DATE '2025-06-01'),
v AS ({VIDEOS_SQL}), m AS ({METRICS_SQL}), t AS ({TRENDS_SQL}),
lm AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC) = 1),
ev AS (SELECT unnest(related_event_ids) AS event_id, video_id, published_at FROM v),
vs AS (SELECT ev.event_id, COUNT(*) AS video_count, SUM(view_count) AS total_views,
              SUM(like_count) AS total_likes, SUM(comment_count) AS total_comments,
              AVG(engagement_rate) AS avg_engagement_rate
       FROM ev JOIN e ON e.event_id = ev.event_id JOIN lm ON lm.video_id = ev.video_id
       WHERE CAST(timezone('UTC', ev.published_at) AS DATE) - e.event_date BETWEEN 0 AND 7 GROUP BY 1),
tr AS (SELECT e.event_id, t.interest_score AS s, t.date - e.event_date AS off
       FROM e JOIN t ON lower(trim(t.keyword)) IN (lower(trim(e.event_name)), lower(trim(e.home_team_name)),
                                                   lower(trim(e.away_team_name)))
                    AND t.date BETWEEN e.event_date - 7 AND e.event_date + 7),
ts AS (SELECT event_id, AVG(s) FILTER (WHERE off < 0) AS pre, AVG(s) FILTER (WHERE off = 0) AS dayof,
              AVG(s) FILTER (WHERE off > 0) AS post, MAX(s) AS peak FROM tr GROUP BY 1)
SELECT e.event_id, e.event_name, e.event_date,
       CAST(e.home_score AS VARCHAR) || '-' || CAST(e.away_score AS VARCHAR) AS result,
       CASE WHEN e.home_score > e.away_score THEN e.home_team_name
            WHEN e.away_score > e.home_score THEN e.away_team_name ELSE 'Draw' END AS winner,
       ts.pre AS avg_pre_event_interest, ts.dayof AS event_day_interest,
       ts.post AS avg_post_event_interest, ts.peak AS peak_interest_score,
       coalesce(vs.video_count, 0) AS video_count, CAST(vs.total_views AS BIGINT) AS total_views,
       CAST(vs.total_likes AS BIGINT) AS total_likes, CAST(vs.total_comments AS BIGINT) AS total_comments,
       vs.avg_engagement_rate,
       ts.peak / 100.0 * 0.5 + log10(vs.total_views + 1) / 8.0 * 0.3 + vs.avg_engagement_rate * 0.2
           AS event_impact_score
FROM e LEFT JOIN ts ON ts.event_id = e.event_id LEFT JOIN vs ON vs.event_id = e.event_id
ORDER BY event_impact_score DESC NULLS LAST, e.event_id LIMIT 50
"""

TRENDS_PENDING_KEYWORDS_SQL = """
WITH w AS (SELECT DISTINCT k AS keyword FROM
             (SELECT lower(trim(home_team_name)) AS k FROM sport_events
              UNION ALL SELECT lower(trim(away_team_name)) FROM sport_events
              UNION ALL SELECT lower(trim(event_name)) FROM sport_events) WHERE k IS NOT NULL),
f AS (SELECT DISTINCT lower(trim(unnest(keywords))) AS keyword FROM search_interest
      WHERE fetched_at > TIMESTAMPTZ '2025-05-25 00:00:00+00'
        AND fetched_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT keyword FROM w WHERE keyword NOT IN (SELECT keyword FROM f WHERE keyword IS NOT NULL)
"""

VIEW_JUMPS_SQL = f"""
WITH m AS ({METRICS_SQL}),
p AS (SELECT video_id, snapshot_date, view_count,
             lag(view_count) OVER (PARTITION BY video_id ORDER BY snapshot_date) AS prev_views FROM m)
SELECT video_id, snapshot_date, view_count, prev_views,
       (view_count - prev_views) * 100.0 / prev_views AS pct_change
FROM p WHERE prev_views <> 0 AND view_count IS NOT NULL
ORDER BY pct_change DESC, video_id, snapshot_date LIMIT 10
"""

TEAM_WIN_QUARTILES_SQL = f"""
WITH e AS (SELECT * FROM ({SPORT_EVENTS_SQL}) WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT home_team_id AS team_id, CAST(home_score > away_score AS INT) AS w FROM e
      UNION ALL SELECT away_team_id, CAST(away_score > home_score AS INT) FROM e),
g AS (SELECT team_id, COUNT(*) AS played, CAST(SUM(w) AS BIGINT) AS wins FROM s GROUP BY 1)
SELECT team_id, played, wins, CAST(ntile(4) OVER (ORDER BY wins DESC, team_id) AS INTEGER) AS win_quartile
FROM g
"""

TEAM_MENTIONS_SQL = """
WITH c AS (SELECT DISTINCT comment_id, video_id, lower(text) AS lt FROM video_comments WHERE text IS NOT NULL)
SELECT t.team_id, t.team_name, COUNT(DISTINCT c.comment_id) AS mentions, COUNT(DISTINCT c.video_id) AS videos
FROM c JOIN sport_teams t ON contains(c.lt, lower(t.team_name))
GROUP BY 1, 2
"""

DAILY_COMMENT_VOLUME_SQL = """
WITH c AS (SELECT * FROM video_comments
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)
SELECT video_id, CAST(timezone('UTC', published_at) AS DATE) AS day, COUNT(*) AS comments,
       CAST(SUM(coalesce(like_count, 0)) AS BIGINT) AS likes
FROM c GROUP BY 1, 2
"""

VIDEO_SENTIMENT_CLASSES_SQL = f"""
WITH c AS ({COMMENTS_SQL}),
g AS (SELECT video_id, COUNT(*) AS total_comments,
             COUNT(*) FILTER (WHERE sentiment_score > 0.5) AS positive,
             COUNT(*) FILTER (WHERE sentiment_score BETWEEN -0.5 AND 0.5) AS neutral,
             COUNT(*) FILTER (WHERE sentiment_score < -0.5) AS negative FROM c GROUP BY 1)
SELECT *, CASE WHEN negative = 0 THEN NULL ELSE ROUND(positive / negative, 2) END
              AS positive_to_negative_ratio,
       ROUND(positive * 100.0 / total_comments, 1) AS positive_percentage,
       ROUND(neutral * 100.0 / total_comments, 1) AS neutral_percentage,
       ROUND(negative * 100.0 / total_comments, 1) AS negative_percentage
FROM g
"""

SPORTS_VALIDATE_REJECTS_SQL = f"""
WITH e AS ({SPORT_EVENTS_SQL}), tm AS ({TEAMS_SQL}), v AS ({VIDEOS_SQL}), m AS ({METRICS_SQL}),
t AS ({TRENDS_SQL}),
r AS (
  SELECT 'events' AS source, event_id AS record_key,
         list_filter([CASE WHEN event_id IS NULL OR event_id = '' THEN 'event_id' END,
                      CASE WHEN event_name IS NULL OR event_name = '' THEN 'event_name' END,
                      CASE WHEN event_date IS NULL THEN 'event_date' END], lambda x: x IS NOT NULL) AS miss
  FROM e
  UNION ALL
  SELECT 'teams', team_id,
         list_filter([CASE WHEN team_id IS NULL OR team_id = '' THEN 'team_id' END,
                      CASE WHEN team_name IS NULL OR team_name = '' THEN 'team_name' END], lambda x: x IS NOT NULL)
  FROM tm
  UNION ALL
  SELECT 'videos', video_id,
         list_filter([CASE WHEN video_id IS NULL OR video_id = '' THEN 'video_id' END,
                      CASE WHEN title IS NULL OR title = '' THEN 'title' END], lambda x: x IS NOT NULL)
  FROM v
  UNION ALL
  SELECT 'metrics', concat_ws('|', video_id, CAST(snapshot_date AS VARCHAR)),
         list_filter([CASE WHEN video_id IS NULL OR video_id = '' THEN 'video_id' END,
                      CASE WHEN snapshot_date IS NULL THEN 'snapshot_date' END], lambda x: x IS NOT NULL)
  FROM m
  UNION ALL
  SELECT 'trends', concat_ws('|', request_id, CAST(date AS VARCHAR), CAST(keyword_index AS VARCHAR)),
         list_filter([CASE WHEN keyword IS NULL THEN 'keyword' END, CASE WHEN date IS NULL THEN 'date' END,
                      CASE WHEN interest_score IS NULL THEN 'interest_score' END], lambda x: x IS NOT NULL)
  FROM t)
SELECT source, record_key, 'Missing required fields: ' || array_to_string(miss, ', ') AS error
FROM r WHERE len(miss) > 0
"""

# White space as Python's str methods see it: ASCII white space, Unicode
# separators, NEL and the information separators.
_WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"

CLEAN_COMMENT_TEXT_SQL = f"""
WITH c AS (SELECT * FROM video_comments
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
t AS (SELECT comment_id,
             lower(regexp_replace(regexp_replace(coalesce(text, ''), 'http[^\\s\\x{{0B}}\\p{{Z}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]+', '', 'g'),
                                  '[^A-Za-z0-9\\s\\x{{0B}}\\p{{Z}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]', '', 'g')) AS t
      FROM c)
SELECT comment_id, regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g') AS clean_text FROM t
"""

DESCRIPTION_PREVIEW_SQL = f"""
WITH v AS (SELECT * FROM videos
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1),
l AS (SELECT video_id,
             list_filter(list_transform(string_split_regex(coalesce(description, ''), '\\r\\n|\\r|\\n'),
                                        lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')),
                         lambda x: x <> '' AND NOT regexp_full_match(x, '(?s)\\[.*\\]')) AS kept
      FROM v)
SELECT video_id, CASE WHEN len(kept) > 0 THEN array_to_string(kept[1:3], chr(10))
                      ELSE 'No preview available' END AS preview
FROM l
"""

COMMENT_POLARITY_SQL = """
WITH c AS (SELECT * FROM video_comments
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
lex(word, polarity) AS (VALUES ('amazing', 0.6), ('awesome', 1.0), ('best', 1.0), ('brilliant', 0.9),
    ('excellent', 1.0), ('fantastic', 0.4), ('good', 0.7), ('great', 0.8), ('love', 0.5), ('well', 0.2),
    ('new', 0.1), ('awful', -1.0), ('bad', -0.7), ('disappointing', -0.6), ('hate', -0.8), ('poor', -0.4),
    ('terrible', -1.0), ('worst', -1.0)),
t AS (SELECT comment_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '\\p{L}+')) AS word FROM c),
s AS (SELECT t.comment_id, AVG(lex.polarity) AS p FROM t JOIN lex ON lex.word = t.word GROUP BY 1)
SELECT c.comment_id, CAST(coalesce(s.p, 0.0) AS DOUBLE) AS polarity FROM c LEFT JOIN s ON s.comment_id = c.comment_id
"""

TEAM_FORM_TABLE_SQL = f"""
WITH e AS (SELECT * FROM ({SPORT_EVENTS_SQL}) WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT home_team_id AS team_id, event_id, event_date, event_timestamp, home_score AS gf, away_score AS ga FROM e
      UNION ALL
      SELECT away_team_id, event_id, event_date, event_timestamp, away_score, home_score FROM e),
p AS (SELECT *, CAST(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS BIGINT) AS points,
             CAST(gf - ga AS BIGINT) AS goal_difference FROM s)
SELECT team_id, event_id, event_date, points, goal_difference,
       CAST(SUM(points) OVER w AS BIGINT) AS form_points, CAST(SUM(goal_difference) OVER w AS BIGINT) AS form_goal_difference,
       COUNT(*) OVER w AS form_games
FROM p WINDOW w AS (PARTITION BY team_id ORDER BY event_date, event_timestamp NULLS FIRST, event_id
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

CHANNEL_AUDIENCE_OVERLAP_SQL = """
WITH c AS (SELECT video_id, channel_id FROM videos
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1),
p AS (SELECT DISTINCT channel_id, platform, author FROM video_comments JOIN c USING (video_id) WHERE trim(author) <> ''),
s AS (SELECT channel_id, count(*) AS size FROM p GROUP BY ALL),
o AS (SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared
      FROM p a JOIN p b ON a.platform = b.platform AND a.author = b.author AND a.channel_id < b.channel_id GROUP BY ALL)
SELECT channel_a, channel_b, x.size AS audience_a, y.size AS audience_b, shared,
       shared / (x.size + y.size - shared) AS similarity
FROM o JOIN s x ON x.channel_id = channel_a JOIN s y ON y.channel_id = channel_b
"""
