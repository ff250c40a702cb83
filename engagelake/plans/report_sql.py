"""Independent SQL (DuckDB dialect) for the silver, gold and report jobs.

Each constant states in plain SQL what the matching job returns, over the raw
tables registered as views under their own names. Tests run both and compare.
Times are read as instants and shown as naive UTC timestamps.
"""

from __future__ import annotations

STAR_CTES = """
WITH conformed AS (
  SELECT target_media_id AS media_id, media_name AS title, visitor_key AS visitor_id,
         ip AS ip_address, country, received_at AS captured_timestamp,
         CASE WHEN isfinite(TRY_CAST(percent_viewed AS DOUBLE)) THEN TRY_CAST(percent_viewed AS DOUBLE) END
           AS watched_percent,
         md5(concat_ws('||', target_media_id, visitor_key, received_at)) AS surrogate_key,
         extracted_at, load_date
  FROM landed_events
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY surrogate_key
           ORDER BY TRY_CAST(extracted_at AS TIMESTAMPTZ) DESC NULLS LAST, watched_percent DESC NULLS LAST,
                    title ASC NULLS LAST, ip_address ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM conformed
), silver AS (
  SELECT surrogate_key, media_id, title, visitor_id, ip_address, country, captured_timestamp,
         watched_percent,
         TRY_CAST(captured_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_ts
  FROM ranked WHERE rn = 1
), dim_media AS (
  SELECT media_id, title, 'On-Site Embedded Channel' AS channel, event_ts AS created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY event_ts ASC NULLS LAST, surrogate_key) AS rn
        FROM silver) WHERE rn = 1
), dim_visitor AS (
  SELECT visitor_id, ip_address, country
  FROM (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts ASC NULLS LAST, surrogate_key) AS rn
        FROM silver) WHERE rn = 1
), fact AS (
  SELECT surrogate_key, media_id, visitor_id, event_ts AS date, CAST(1 AS BIGINT) AS play_count,
         CAST(1.0 AS DOUBLE) AS play_rate, CAST(45 AS BIGINT) AS total_watch_time, watched_percent
  FROM silver
), enriched AS (
  SELECT f.*, m.title, m.channel, m.created_at, v.ip_address, v.country
  FROM fact f
  LEFT JOIN dim_media m ON f.media_id IS NOT DISTINCT FROM m.media_id
  LEFT JOIN dim_visitor v ON f.visitor_id IS NOT DISTINCT FROM v.visitor_id
), sel AS (
  SELECT * FROM enriched WHERE date IS NOT NULL
)
"""

MEAN = "AVG(watched_percent)"
DAY = "CAST(date AS DATE)"

CONFORM_EVENTS_SQL = STAR_CTES + """
SELECT media_id, title, visitor_id, ip_address, country, captured_timestamp, watched_percent, surrogate_key,
       extracted_at FROM conformed
"""

SILVER_EVENTS_SQL = STAR_CTES + """
SELECT surrogate_key, media_id, title, visitor_id, ip_address, country, captured_timestamp, watched_percent,
       event_ts FROM silver
"""

DIM_MEDIA_SQL = STAR_CTES + "SELECT * FROM dim_media"
DIM_VISITOR_SQL = STAR_CTES + "SELECT * FROM dim_visitor"
FACT_MEDIA_ENGAGEMENT_SQL = STAR_CTES + "SELECT * FROM fact"
ENRICHED_ENGAGEMENT_SQL = STAR_CTES + "SELECT * FROM enriched"

MASKED_VISITORS_SQL = STAR_CTES + r"""
SELECT visitor_id,
       CASE WHEN regexp_full_match(ip_address,
              '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
            THEN regexp_replace(ip_address, '\.[0-9]+$', '.0') END AS ip_address,
       country
FROM dim_visitor
"""

GOLD_REGISTRATION_SQL = STAR_CTES + """
SELECT 'dim_media' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_media
UNION ALL SELECT 'dim_visitor', CAST(count(*) AS BIGINT) FROM dim_visitor
UNION ALL SELECT 'fact_media_engagement', CAST(count(*) AS BIGINT) FROM fact
"""

KPI_SUMMARY_SQL = STAR_CTES + f"""
SELECT CAST(coalesce(sum(play_count), 0) AS BIGINT) AS total_plays,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors,
       {MEAN} AS avg_watched_pct,
       CAST(count(DISTINCT media_id) AS BIGINT) AS active_videos
FROM sel
"""

DATE_BOUNDS_SQL = STAR_CTES + f"SELECT min({DAY}) AS first_day, max({DAY}) AS last_day FROM enriched"

TITLE_OPTIONS_SQL = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY title) AS INTEGER) AS position, title
FROM (SELECT DISTINCT title FROM enriched WHERE title IS NOT NULL)
"""

COUNTRY_OPTIONS_SQL = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position, country
FROM (SELECT DISTINCT country FROM enriched WHERE country IS NOT NULL)
"""

DAILY_TREND_SQL = STAR_CTES + f"""
SELECT {DAY} AS day, CAST(sum(play_count) AS BIGINT) AS plays,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
FROM sel GROUP BY 1 ORDER BY 1
"""

BIN = """CASE WHEN watched_percent < 0 THEN 0 WHEN watched_percent > 100 THEN 21
              WHEN watched_percent = 100 THEN 20
              ELSE CAST(floor(watched_percent / 5) AS INTEGER) + 1 END"""

WATCH_HISTOGRAM_SQL = STAR_CTES + f"""
SELECT bin, CASE WHEN bin BETWEEN 1 AND 20 THEN CAST(5 * (bin - 1) AS DOUBLE) END AS bin_start,
       CAST(count(*) AS BIGINT) AS events
FROM (SELECT {BIN} AS bin FROM sel WHERE watched_percent IS NOT NULL) GROUP BY bin
"""

VIDEO_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, title) AS INTEGER) AS position, *
FROM (SELECT title, CAST(sum(play_count) AS BIGINT) AS plays,
             CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors, {MEAN} AS avg_watched_pct
      FROM sel WHERE title IS NOT NULL GROUP BY title)
"""

MEDIA_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, p.media_id) AS INTEGER) AS position,
       p.media_id, m.title, plays, unique_visitors, avg_watched_pct
FROM (SELECT media_id, CAST(sum(play_count) AS BIGINT) AS plays,
             CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors, {MEAN} AS avg_watched_pct
      FROM sel WHERE media_id IS NOT NULL GROUP BY media_id) p
LEFT JOIN dim_media m ON p.media_id = m.media_id
"""

VISITORS_BY_COUNTRY_SQL = STAR_CTES + """
SELECT country, CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
FROM sel WHERE country IS NOT NULL GROUP BY country
"""

TOP_COUNTRIES_SQL = STAR_CTES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY unique_visitors DESC, country) AS INTEGER) AS position,
         country, unique_visitors
  FROM (SELECT country, CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
        FROM sel WHERE country IS NOT NULL GROUP BY country))
WHERE position <= 20
"""

PLAYS_PER_VISITOR_SQL = STAR_CTES + """
SELECT visitor_id, CAST(sum(play_count) AS BIGINT) AS plays FROM sel WHERE visitor_id IS NOT NULL GROUP BY 1
"""

LOYALTY_SPLIT_SQL = STAR_CTES + """
SELECT CAST(count(*) FILTER (WHERE plays > 1) AS BIGINT) AS returning,
       CAST(count(*) FILTER (WHERE plays = 1) AS BIGINT) AS one_time
FROM (SELECT visitor_id, sum(play_count) AS plays FROM sel WHERE visitor_id IS NOT NULL GROUP BY 1)
"""

VISITOR_FREQUENCY_SQL = STAR_CTES + """
SELECT plays, CAST(count(*) AS BIGINT) AS visitors
FROM (SELECT visitor_id, CAST(sum(play_count) AS BIGINT) AS plays FROM sel WHERE visitor_id IS NOT NULL GROUP BY 1)
GROUP BY plays
"""

VIDEO_DAILY_TREND_SQL = STAR_CTES + f"""
SELECT title, {DAY} AS day, CAST(sum(play_count) AS BIGINT) AS plays,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
FROM sel WHERE title IS NOT NULL GROUP BY 1, 2
"""

SHARED_TITLES_SQL = STAR_CTES + """
SELECT title, CAST(count(*) AS BIGINT) AS media_count, list_sort(list(media_id)) AS media_ids
FROM dim_media WHERE title IS NOT NULL AND media_id IS NOT NULL
GROUP BY title HAVING count(*) >= 2
"""

VISITOR_COUNTRY_CONFLICTS_SQL = STAR_CTES + """
SELECT c.visitor_id, c.countries, v.country AS kept_country
FROM (SELECT visitor_id, list_sort(list(DISTINCT country)) AS countries
      FROM silver WHERE visitor_id IS NOT NULL AND country IS NOT NULL
      GROUP BY visitor_id HAVING count(DISTINCT country) >= 2) c
LEFT JOIN dim_visitor v ON c.visitor_id = v.visitor_id
"""

STAR_INTEGRITY_SQL = STAR_CTES + """
SELECT 'dim_media_duplicate_keys' AS "check", CAST(count(*) - count(DISTINCT coalesce(media_id, '<null>')) AS BIGINT) AS violations FROM dim_media
UNION ALL SELECT 'dim_visitor_duplicate_keys', CAST(count(*) - count(DISTINCT coalesce(visitor_id, '<null>')) AS BIGINT) FROM dim_visitor
UNION ALL SELECT 'dim_media_null_keys', CAST(count(*) FILTER (WHERE media_id IS NULL) AS BIGINT) FROM dim_media
UNION ALL SELECT 'dim_visitor_null_keys', CAST(count(*) FILTER (WHERE visitor_id IS NULL) AS BIGINT) FROM dim_visitor
UNION ALL SELECT 'fact_media_orphans', CAST(count(*) AS BIGINT) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_media m WHERE m.media_id IS NOT DISTINCT FROM f.media_id)
UNION ALL SELECT 'fact_visitor_orphans', CAST(count(*) AS BIGINT) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_visitor v WHERE v.visitor_id IS NOT DISTINCT FROM f.visitor_id)
"""

LATE_EVENT_AUDIT_SQL = """
SELECT load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag >= 2) AS BIGINT) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT load_date,
             CAST(load_date AS DATE) - CAST(TRY_CAST(received_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS lag
      FROM landed_events)
GROUP BY load_date
"""

REDELIVERY_REPORT_SQL = STAR_CTES + """
, keys AS (
  SELECT DISTINCT surrogate_key, load_date FROM conformed
), firsts AS (
  SELECT surrogate_key, min(load_date) AS first FROM keys GROUP BY 1
), key_counts AS (
  SELECT k.load_date, count(*) AS keys, count(*) FILTER (WHERE k.load_date > f.first) AS redelivered_keys
  FROM keys k JOIN firsts f USING (surrogate_key) GROUP BY 1
), row_counts AS (
  SELECT load_date, count(*) AS rows FROM landed_events GROUP BY 1
), distinct_counts AS (
  SELECT load_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM landed_events) GROUP BY 1
)
SELECT r.load_date, CAST(r.rows AS BIGINT) AS rows, CAST(k.keys AS BIGINT) AS keys,
       CAST(k.redelivered_keys AS BIGINT) AS redelivered_keys, CAST(r.rows - d.distinct_rows AS BIGINT) AS repeated_rows
FROM row_counts r JOIN key_counts k USING (load_date) JOIN distinct_counts d USING (load_date)
"""

# Saved selections: the rows of each selection tagged with its id.
SELECTION_CTES = STAR_CTES + f"""
, srows AS (
  SELECT s.selection_id, e.*
  FROM enriched e JOIN report_selections s
    ON (s.title IS NULL OR e.title = s.title)
   AND (s.country IS NULL OR e.country = s.country)
   AND CASE WHEN s.start_day IS NULL AND s.end_day IS NULL THEN e.date IS NOT NULL
            WHEN s.start_day IS NOT NULL AND s.end_day IS NOT NULL
              THEN {DAY.replace('date', 'e.date')} BETWEEN s.start_day AND s.end_day
            ELSE TRUE END
)
"""

SELECTION_KPIS_SQL = SELECTION_CTES + f"""
SELECT s.selection_id,
       CAST(coalesce(k.total_plays, 0) AS BIGINT) AS total_plays,
       CAST(coalesce(k.unique_visitors, 0) AS BIGINT) AS unique_visitors,
       k.avg_watched_pct,
       CAST(coalesce(k.active_videos, 0) AS BIGINT) AS active_videos
FROM report_selections s LEFT JOIN (
  SELECT selection_id, sum(play_count) AS total_plays, count(DISTINCT visitor_id) AS unique_visitors,
         {MEAN} AS avg_watched_pct, count(DISTINCT media_id) AS active_videos
  FROM srows GROUP BY 1) k USING (selection_id)
"""

SELECTION_DAILY_TREND_SQL = SELECTION_CTES + f"""
SELECT selection_id, {DAY} AS day, CAST(sum(play_count) AS BIGINT) AS plays,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
FROM srows WHERE date IS NOT NULL GROUP BY 1, 2
"""

SELECTION_VIDEO_PERFORMANCE_SQL = SELECTION_CTES + f"""
SELECT selection_id,
       CAST(row_number() OVER (PARTITION BY selection_id ORDER BY plays DESC, title) AS INTEGER) AS position,
       title, plays, unique_visitors, avg_watched_pct
FROM (SELECT selection_id, title, CAST(sum(play_count) AS BIGINT) AS plays,
             CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors, {MEAN} AS avg_watched_pct
      FROM srows WHERE title IS NOT NULL GROUP BY 1, 2)
"""

SELECTION_TOP_COUNTRIES_SQL = SELECTION_CTES + """
SELECT * FROM (
  SELECT selection_id,
         CAST(row_number() OVER (PARTITION BY selection_id ORDER BY unique_visitors DESC, country) AS INTEGER)
           AS position, country, unique_visitors
  FROM (SELECT selection_id, country, CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
        FROM srows WHERE country IS NOT NULL GROUP BY 1, 2))
WHERE position <= 20
"""

SELECTION_LOYALTY_SQL = SELECTION_CTES + """
SELECT s.selection_id, CAST(coalesce(l.returning, 0) AS BIGINT) AS returning,
       CAST(coalesce(l.one_time, 0) AS BIGINT) AS one_time
FROM report_selections s LEFT JOIN (
  SELECT selection_id, count(*) FILTER (WHERE plays > 1) AS returning, count(*) FILTER (WHERE plays = 1) AS one_time
  FROM (SELECT selection_id, visitor_id, sum(play_count) AS plays FROM srows
        WHERE visitor_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1) l USING (selection_id)
"""

SELECTION_HISTOGRAM_SQL = SELECTION_CTES + f"""
SELECT selection_id, bin, CASE WHEN bin BETWEEN 1 AND 20 THEN CAST(5 * (bin - 1) AS DOUBLE) END AS bin_start,
       CAST(count(*) AS BIGINT) AS events
FROM (SELECT selection_id, {BIN} AS bin FROM srows WHERE watched_percent IS NOT NULL) GROUP BY 1, 2
"""

DATA_PRESENCE_SQL = SELECTION_CTES + """
SELECT s.selection_id,
       coalesce(p.has_rows, FALSE) AS has_rows,
       coalesce(p.has_dated_rows, FALSE) AS has_dated_rows,
       coalesce(v.has_viewers, FALSE) AS has_viewers
FROM report_selections s
LEFT JOIN (SELECT selection_id, count(*) > 0 AS has_rows, count(date) > 0 AS has_dated_rows
           FROM srows GROUP BY 1) p USING (selection_id)
LEFT JOIN (SELECT selection_id, bool_or(plays >= 1) AS has_viewers
           FROM (SELECT selection_id, visitor_id, sum(play_count) AS plays FROM srows
                 WHERE visitor_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1) v USING (selection_id)
"""

FILTERED_RECORDS_SQL = SELECTION_CTES + """
SELECT media_id, visitor_id, date, play_count, play_rate, total_watch_time, watched_percent, title, channel,
       created_at, ip_address, country
FROM srows WHERE selection_id = (SELECT min(selection_id) FROM report_selections)
"""

ENGAGEMENT_REPORT_SQL = SELECTION_KPIS_SQL.replace(
    "FROM report_selections s LEFT JOIN",
    "FROM (SELECT * FROM report_selections WHERE selection_id = (SELECT min(selection_id) FROM report_selections)) s LEFT JOIN",
)

DAILY_PLAYS_SQL = STAR_CTES + """
SELECT CAST(event_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS plays
FROM silver WHERE event_ts IS NOT NULL GROUP BY 1
"""

HOURLY_MEDIA_PLAYS_SQL = STAR_CTES + """
SELECT media_id, date_trunc('hour', event_ts) AS window_start, CAST(count(*) AS BIGINT) AS plays
FROM silver WHERE event_ts IS NOT NULL AND media_id IS NOT NULL GROUP BY 1, 2
"""

MEDIA_DAILY_TREND_SQL = STAR_CTES + f"""
SELECT media_id, {DAY} AS day, CAST(sum(play_count) AS BIGINT) AS plays,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
FROM sel WHERE media_id IS NOT NULL GROUP BY 1, 2
"""

MEDIA_TITLE_CHANGES_SQL = STAR_CTES + """
SELECT c.media_id, c.titles, m.title AS kept_title
FROM (SELECT media_id, list_sort(list(DISTINCT title)) AS titles
      FROM silver WHERE media_id IS NOT NULL AND title IS NOT NULL
      GROUP BY media_id HAVING count(DISTINCT title) >= 2) c
LEFT JOIN dim_media m ON c.media_id = m.media_id
"""

MEDIA_COMPLETION_SQL = STAR_CTES + """
SELECT media_id, CAST(sum(play_count) AS BIGINT) AS plays, CAST(count(watched_percent) AS BIGINT) AS with_percent,
       CAST(count(*) FILTER (WHERE watched_percent >= 25) AS BIGINT) AS reached_25,
       CAST(count(*) FILTER (WHERE watched_percent >= 50) AS BIGINT) AS reached_50,
       CAST(count(*) FILTER (WHERE watched_percent >= 75) AS BIGINT) AS reached_75,
       CAST(count(*) FILTER (WHERE watched_percent >= 100) AS BIGINT) AS completed,
       CASE WHEN count(watched_percent) > 0
            THEN CAST(count(*) FILTER (WHERE watched_percent >= 100) AS DOUBLE) / count(watched_percent) END
         AS completion_rate
FROM sel WHERE media_id IS NOT NULL GROUP BY media_id
"""
