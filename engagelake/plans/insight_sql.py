"""Independent SQL (DuckDB dialect) for the audience, history and refresh jobs."""

from __future__ import annotations

from engagelake.plans.ingest_sql import PAGE_CTES
from engagelake.plans.report_sql import STAR_CTES

RELATED_VIDEOS_SQL = STAR_CTES + """
, aud AS (SELECT DISTINCT media_id, visitor_id FROM sel WHERE media_id IS NOT NULL AND visitor_id IS NOT NULL),
n AS (SELECT media_id, count(*) AS n FROM aud GROUP BY 1),
met AS (SELECT a.media_id, b.media_id AS other, count(*) AS shared
        FROM aud a JOIN aud b ON a.visitor_id = b.visitor_id AND a.media_id <> b.media_id GROUP BY 1, 2),
scored AS (SELECT met.*, shared / (x.n + y.n - shared) AS similarity
           FROM met JOIN n x ON x.media_id = met.media_id JOIN n y ON y.media_id = other),
placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY media_id ORDER BY similarity DESC, shared DESC, other) AS INT) AS position FROM scored)
SELECT p.media_id, position, other, m.title, shared, similarity
FROM placed p LEFT JOIN dim_media m ON m.media_id = other WHERE position <= 10
"""

VISITOR_RETENTION_SQL = STAR_CTES + """
, w AS (SELECT DISTINCT visitor_id, CAST(date_trunc('week', date) AS DATE) AS week FROM sel WHERE visitor_id IS NOT NULL),
c AS (SELECT visitor_id, min(week) AS cohort FROM w GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT cohort, CAST(date_diff('day', cohort, week) // 7 AS INT), count(*), any_value(size), count(*) / any_value(size)
FROM w JOIN c USING (visitor_id) JOIN s USING (cohort) GROUP BY 1, 2
"""

REPORT_DAY_RANGE_SQL = STAR_CTES + """
SELECT DATE '2025-04-01', DATE '2025-04-14', count(*), count(DISTINCT visitor_id), avg(watched_percent), count(DISTINCT media_id)
FROM fact WHERE CAST(date AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-14'
"""

#: Ranks all rows landed by each load date anew.
KPI_HISTORY_SQL = STAR_CTES + """
, d AS (SELECT DISTINCT load_date AS day FROM landed_events),
then_ranked AS (
  SELECT day, media_id, visitor_id, watched_percent, TRY_CAST(captured_timestamp AS TIMESTAMPTZ) AS seen, row_number() OVER (
           PARTITION BY day, surrogate_key
           ORDER BY TRY_CAST(extracted_at AS TIMESTAMPTZ) DESC NULLS LAST, watched_percent DESC NULLS LAST,
                    title ASC NULLS LAST, ip_address ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM d JOIN conformed ON load_date <= day)
SELECT d.day, count(seen), count(DISTINCT visitor_id), avg(watched_percent), count(DISTINCT media_id)
FROM d LEFT JOIN then_ranked r ON r.day = d.day AND rn = 1 AND seen IS NOT NULL GROUP BY 1
"""

DIM_MEDIA_HISTORY_SQL = STAR_CTES + """
, named AS (
  SELECT media_id, looked_up_at AT TIME ZONE 'UTC' AS looked, lookup_id, json_extract_string(body, '$.name') AS title
  FROM title_lookups
  WHERE status = 200 AND contains(content_type, 'application/json') AND json_valid(body)
    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.name') = 'VARCHAR'),
lagged AS (SELECT *, lag(title) OVER (PARTITION BY media_id ORDER BY looked, lookup_id) AS prior FROM named),
v AS (SELECT media_id, title, looked, CAST(row_number() OVER w AS INT) AS version, lead(looked) OVER w AS until
      FROM lagged WHERE prior IS DISTINCT FROM title WINDOW w AS (PARTITION BY media_id ORDER BY looked, lookup_id))
SELECT v.media_id, version, v.title, looked, until, count(event_ts)
FROM v LEFT JOIN silver s ON s.media_id = v.media_id AND (event_ts >= looked OR version = 1) AND (until IS NULL OR event_ts < until)
GROUP BY ALL
"""

#: The enriched rows without the visitor who has most landed rows.
VISITOR_ERASURE_SQL = STAR_CTES.replace(
    "FROM landed_events",
    """FROM landed_events WHERE visitor_key IS NULL OR lower(visitor_key) <> (
         SELECT lower(visitor_key) FROM landed_events WHERE visitor_key IS NOT NULL
         GROUP BY visitor_key ORDER BY count(*) DESC, visitor_key LIMIT 1)""",
    1,
) + """
SELECT surrogate_key, media_id, visitor_id, date, play_count, play_rate, total_watch_time, watched_percent,
       title, channel, created_at, ip_address, country FROM enriched
"""

#: Replays all runs from the epoch on with three days of lookback, then builds the star.
DAILY_REFRESH_SQL = PAGE_CTES + """
, fetch_max AS (
  SELECT run_id, media_id, max(event_time) AS max_t FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2
), fetches AS (
  SELECT DISTINCT k.run_id, k.media_id, k.ended_cleanly, s.run_start FROM kept k JOIN starts s USING (run_id)
), ordered AS (
  SELECT f.*, max(CASE WHEN f.ended_cleanly THEN x.max_t END) OVER (
           PARTITION BY f.media_id ORDER BY f.run_start, f.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM fetches f LEFT JOIN fetch_max x USING (run_id, media_id)
), landed_events AS (
  SELECT t.media_id AS target_media_id, visitor_key, ip, country, time_text AS received_at, percent_viewed,
         o.run_start AS extracted_at, CAST(o.run_start AS DATE) AS load_date,
         CASE WHEN l.status = 200 AND contains(l.content_type, 'application/json')
                   AND CASE WHEN json_valid(l.body) THEN json_type(l.body, '$.name') = 'VARCHAR' END
              THEN json_extract_string(l.body, '$.name') ELSE 'Unknown Title' END AS media_name
  FROM timed t JOIN ordered o USING (run_id, media_id)
  LEFT JOIN title_lookups l ON l.run_id = t.run_id AND l.media_id = t.media_id
  WHERE event_time > TIMESTAMP '1970-01-01' AND (mark IS NULL OR event_time > mark - INTERVAL 3 DAY)
)""" + STAR_CTES.replace("WITH conformed", ", conformed", 1) + """
SELECT surrogate_key, media_id, visitor_id, date, play_count, play_rate, total_watch_time, watched_percent,
       title, channel, created_at, ip_address, country FROM enriched
"""

#: The star of the daily refresh without the visitor who has most served events.
REFRESH_WITH_ERASURES_SQL = DAILY_REFRESH_SQL.replace("WHERE event_time > TIMESTAMP '1970-01-01'", """WHERE (visitor_key IS NULL OR lower(visitor_key) <> (
    SELECT lower(visitor_key) FROM timed WHERE visitor_key IS NOT NULL GROUP BY visitor_key ORDER BY count(*) DESC, visitor_key LIMIT 1))
  AND event_time > TIMESTAMP '1970-01-01'""")
