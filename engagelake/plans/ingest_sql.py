"""Independent SQL (DuckDB dialect) for the page-ingestion and landing-file jobs.

Over the raw tables registered as views under their own names. Times are read
as instants and shown as naive UTC timestamps.
"""

from __future__ import annotations

PAGE_CTES = """
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END) END
           AS len
  FROM api_pages
), validated AS (
  SELECT *, reason IS NULL AS valid, CASE WHEN reason IS NULL THEN CAST(len AS INTEGER) END AS elements
  FROM (SELECT *, CASE WHEN status <> 200 THEN 'status'
                       WHEN content_type IS NULL OR NOT contains(content_type, 'application/json') THEN 'content_type'
                       WHEN len IS NULL THEN 'unparseable' END AS reason
        FROM parsed)
), terminal AS (
  SELECT *, (NOT valid OR elements < 100) AS is_stop FROM validated
), stops AS (
  SELECT t.run_id, t.media_id, t.page AS stop_page, t.valid AS stop_valid, t.response_id AS stop_response, t.reason
  FROM terminal t
  JOIN (SELECT run_id, media_id, min(page) AS p FROM terminal WHERE is_stop GROUP BY 1, 2) f
    ON t.run_id = f.run_id AND t.media_id = f.media_id AND t.page = f.p
), kept AS (
  SELECT v.*, coalesce(s.stop_valid, FALSE) AS ended_cleanly
  FROM validated v LEFT JOIN stops s ON v.run_id = s.run_id AND v.media_id = s.media_id
  WHERE s.stop_page IS NULL OR v.page < s.stop_page OR (v.page = s.stop_page AND s.stop_valid AND v.elements > 0)
), elems AS (
  SELECT k.response_id, k.run_id, k.media_id, k.page, k.ended_cleanly, k.requested_at,
         CAST(i + 1 AS INTEGER) AS position, json_extract(k.body, '$[' || i || ']') AS raw_event
  FROM kept k, LATERAL range(CAST(k.elements AS BIGINT)) r(i)
), decoded AS (
  SELECT response_id, position, run_id, media_id, page, ended_cleanly, requested_at,
         json_extract_string(raw_event, '$.event_key') AS event_key,
         json_extract_string(raw_event, '$.visitor_key') AS visitor_key,
         json_extract_string(raw_event, '$.ip') AS ip,
         json_extract_string(raw_event, '$.country') AS country,
         json_extract_string(raw_event, '$.received_at') AS received_at,
         json_extract_string(raw_event, '$.created_at') AS created_at,
         CASE WHEN json_type(raw_event, '$.percent_viewed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(raw_event, '$.percent_viewed') AS DOUBLE) END AS percent_viewed,
         CAST(raw_event AS VARCHAR) AS raw_event
  FROM elems
), timed AS (
  SELECT *, coalesce(received_at, created_at, '1970-01-01T00:00:00Z') AS time_text,
         TRY_CAST(coalesce(received_at, created_at, '1970-01-01T00:00:00Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           AS event_time
  FROM decoded
), marks AS (
  SELECT ids.media_id,
         coalesce(CASE WHEN p.m IS NULL THEN g.m WHEN g.m IS NULL THEN p.m ELSE greatest(p.m, g.m) END,
                  TIMESTAMP '1970-01-01 00:00:00') AS mark
  FROM (SELECT DISTINCT media_id FROM api_pages) ids
  LEFT JOIN (SELECT media_id, max(mark AT TIME ZONE 'UTC') AS m FROM ingest_marks
             WHERE media_id IS NOT NULL GROUP BY 1) p ON ids.media_id = p.media_id
  CROSS JOIN (SELECT max(mark AT TIME ZONE 'UTC') AS m FROM ingest_marks WHERE media_id IS NULL) g
), fresh AS (
  SELECT t.* FROM timed t JOIN marks m ON t.media_id = m.media_id
  WHERE t.event_time IS NOT NULL AND t.event_time > m.mark
), titles AS (
  SELECT media_id,
         CASE WHEN status = 200 AND contains(coalesce(content_type, ''), 'application/json')
                   AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.name') = 'VARCHAR' END, FALSE)
              THEN json_extract_string(body, '$.name') ELSE 'Unknown Title' END AS title
  FROM media_lookups
), starts AS (
  SELECT run_id, min(requested_at) AT TIME ZONE 'UTC' AS run_start FROM api_pages GROUP BY 1
), landed AS (
  SELECT f.response_id, f.position, f.run_id, f.media_id AS target_media_id,
         coalesce(t.title, 'Unknown Title') AS media_name, f.event_key, f.visitor_key, f.ip, f.country,
         f.time_text AS received_at, f.created_at, f.percent_viewed, s.run_start AS extracted_at,
         CAST(s.run_start AS DATE) AS load_date, f.page, f.event_time, f.ended_cleanly
  FROM fresh f LEFT JOIN titles t ON f.media_id = t.media_id JOIN starts s ON f.run_id = s.run_id
)
"""

PAGE_VALIDATION_SQL = PAGE_CTES + "SELECT response_id, valid, reason, elements FROM validated"

PAGINATION_CUTOFF_SQL = PAGE_CTES + "SELECT response_id, run_id, media_id, page, ended_cleanly FROM kept"

DECODE_PAGES_SQL = PAGE_CTES + """
SELECT response_id, position, media_id, event_key, visitor_key, ip, country, received_at, created_at,
       percent_viewed, raw_event FROM decoded
"""

MEDIA_TITLES_SQL = PAGE_CTES + "SELECT media_id, title FROM titles"

EVENT_TIME_RESOLUTION_SQL = PAGE_CTES + "SELECT response_id, position, time_text, event_time FROM timed"

CURRENT_MARKS_SQL = PAGE_CTES + "SELECT media_id, mark FROM marks"

NEW_EVENTS_SINCE_MARK_SQL = PAGE_CTES + "SELECT response_id, position, media_id, event_time FROM fresh"

INCREMENTAL_INGEST_SQL = PAGE_CTES + """
SELECT response_id, position, run_id, target_media_id, media_name, event_key, visitor_key, ip, country,
       received_at, created_at, percent_viewed, extracted_at, load_date FROM landed
"""

INGEST_ERROR_REPORT_SQL = PAGE_CTES + """
SELECT stop_response AS response_id, CAST(NULL AS INTEGER) AS position, reason FROM stops WHERE NOT stop_valid
UNION ALL
SELECT response_id, position, 'bad_time' FROM timed WHERE event_time IS NULL
"""

INGEST_FRESHNESS_SQL = PAGE_CTES + """
SELECT m.media_id, m.mark, l.latest_event_time, CAST(coalesce(n.new_events, 0) AS BIGINT) AS new_events
FROM marks m
LEFT JOIN (SELECT media_id, max(event_time) AS latest_event_time FROM timed GROUP BY 1) l USING (media_id)
LEFT JOIN (SELECT media_id, count(*) AS new_events FROM fresh GROUP BY 1) n USING (media_id)
"""

LANDING_SINK_FILES_COUNTS_SQL = PAGE_CTES + """
SELECT run_id, target_media_id AS media_id, page, min(load_date) AS load_date, CAST(count(*) AS BIGINT) AS events
FROM landed GROUP BY 1, 2, 3
"""

# Replay with state: runs in start order; a fetch lands its events above the
# mark in force, and a cleanly ended fetch that landed something moves the mark.
RUN_REPLAY_SQL = PAGE_CTES + """
, fetch_max AS (
  SELECT run_id, media_id, max(event_time) AS max_t FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2
), fetches AS (
  SELECT DISTINCT k.run_id, k.media_id, k.ended_cleanly, s.run_start FROM kept k JOIN starts s USING (run_id)
), ordered AS (
  SELECT f.*, x.max_t, m.mark AS init,
         max(CASE WHEN f.ended_cleanly THEN x.max_t END) OVER (
           PARTITION BY f.media_id ORDER BY f.run_start, f.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS earlier
  FROM fetches f LEFT JOIN fetch_max x USING (run_id, media_id) LEFT JOIN marks m USING (media_id)
), in_force AS (
  SELECT run_id, media_id,
         CASE WHEN earlier IS NULL THEN init WHEN init IS NULL THEN earlier ELSE greatest(init, earlier) END AS mif
  FROM ordered
)
SELECT t.response_id, t.position, t.run_id, t.media_id, t.event_time
FROM timed t JOIN in_force i USING (run_id, media_id)
WHERE t.event_time IS NOT NULL AND t.event_time > i.mif
"""

LANDING_CTES = r"""
WITH files AS (
  SELECT file_path, load_date, content, ends_with(file_path, '.jsonl') AS is_lines FROM landing_files
), docs AS (
  SELECT *, CASE WHEN json_valid(content) THEN json_type(content) END AS doc_type FROM files WHERE NOT is_lines
), wrapped AS (
  SELECT file_path, CASE WHEN doc_type = 'OBJECT' THEN json_type(content, '$.events') = 'ARRAY' ELSE FALSE END AS has_events
  FROM docs
), doc_events AS (
  SELECT file_path, load_date,
         CASE WHEN doc_type = 'ARRAY' THEN content
              WHEN doc_type = 'OBJECT' THEN
                (CASE WHEN json_type(content, '$.events') = 'ARRAY' THEN json_extract(content, '$.events') END)
         END AS arr
  FROM docs
), units AS (
  SELECT d.file_path, d.load_date, CAST(i + 1 AS INTEGER) AS position,
         CAST(json_extract(d.arr, '$[' || i || ']') AS VARCHAR) AS raw_event
  FROM doc_events d, LATERAL range(CAST(json_array_length(d.arr) AS BIGINT)) r(i)
  WHERE d.arr IS NOT NULL
  UNION ALL
  SELECT file_path, load_date, CAST(position AS INTEGER), line
  FROM (SELECT file_path, load_date, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line,
               generate_subscripts(string_split(content, chr(10)), 1) AS position
        FROM files WHERE is_lines)
  WHERE trim(line) <> '' AND json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'
), bad_lines AS (
  SELECT file_path, CAST(position AS INTEGER) AS position, load_date, line AS corrupt_record
  FROM (SELECT file_path, load_date, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line,
               generate_subscripts(string_split(content, chr(10)), 1) AS position
        FROM files WHERE is_lines)
  WHERE trim(line) <> '' AND NOT coalesce((CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT', FALSE)
), scan AS (
  SELECT file_path, position, load_date,
         json_extract_string(raw_event, '$.target_media_id') AS target_media_id,
         json_extract_string(raw_event, '$.media_name') AS media_name,
         json_extract_string(raw_event, '$.event_key') AS event_key,
         json_extract_string(raw_event, '$.visitor_key') AS visitor_key,
         json_extract_string(raw_event, '$.ip') AS ip,
         json_extract_string(raw_event, '$.country') AS country,
         json_extract_string(raw_event, '$.received_at') AS received_at,
         json_extract_string(raw_event, '$.created_at') AS created_at,
         CASE WHEN json_type(raw_event, '$.percent_viewed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(raw_event, '$.percent_viewed') AS DOUBLE) END AS percent_viewed,
         json_extract_string(raw_event, '$.extracted_at') AS extracted_at,
         raw_event
  FROM units
), quarantine AS (
  SELECT file_path, CAST(NULL AS INTEGER) AS position, load_date, content AS corrupt_record
  FROM docs d JOIN wrapped w USING (file_path) WHERE trim(content) <> ''
    AND NOT json_valid(content)
  UNION ALL SELECT * FROM bad_lines
)
"""

LANDING_SCAN_SQL = LANDING_CTES + "SELECT * FROM scan"

LANDING_QUARANTINE_SQL = LANDING_CTES + "SELECT * FROM quarantine"

BRONZE_FILE_AUDIT_SQL = LANDING_CTES + """
SELECT f.file_path,
       CASE WHEN f.is_lines THEN 'lines'
            WHEN trim(f.content) = '' THEN 'empty'
            WHEN d.doc_type = 'ARRAY' THEN (CASE WHEN json_array_length(f.content) = 0 THEN 'empty' ELSE 'array' END)
            WHEN d.doc_type = 'ARRAY' THEN 'array'
            WHEN w.has_events THEN 'wrapped'
            WHEN json_valid(f.content) THEN 'other'
            ELSE 'corrupt' END AS format,
       CAST(coalesce(e.n, 0) AS BIGINT) AS events,
       CAST(coalesce(q.n, 0) AS BIGINT) AS quarantined
FROM files f
LEFT JOIN docs d USING (file_path)
LEFT JOIN wrapped w USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS n FROM scan GROUP BY 1) e USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS n FROM quarantine GROUP BY 1) q USING (file_path)
"""

UNKNOWN_FIELD_REPORT_SQL = LANDING_CTES + """
SELECT field, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM (SELECT file_path, unnest(list_distinct(json_keys(raw_event))) AS field FROM scan)
WHERE field NOT IN ('target_media_id', 'media_name', 'visitor_key', 'ip', 'country', 'received_at', 'percent_viewed')
GROUP BY field
"""

INGEST_RUN_SUMMARY_SQL = PAGE_CTES + """
SELECT s.run_id, s.run_start,
       CAST(coalesce(p.pages, 0) AS BIGINT) AS pages,
       CAST(coalesce(k.kept_pages, 0) AS BIGINT) AS kept_pages,
       CAST(coalesce(p.fetches, 0) AS BIGINT) AS fetches,
       CAST(coalesce(c.clean_fetches, 0) AS BIGINT) AS clean_fetches,
       CAST(coalesce(e.events, 0) AS BIGINT) AS events,
       CAST(coalesce(n.new_events, 0) AS BIGINT) AS new_events,
       CAST(coalesce(e.bad_times, 0) AS BIGINT) AS bad_times
FROM starts s
LEFT JOIN (SELECT run_id, count(*) AS pages, count(DISTINCT media_id) AS fetches FROM validated GROUP BY 1) p USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS kept_pages FROM kept GROUP BY 1) k USING (run_id)
LEFT JOIN (SELECT run_id, count(DISTINCT media_id) AS clean_fetches FROM kept WHERE ended_cleanly GROUP BY 1) c
  USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS events, count(*) FILTER (WHERE event_time IS NULL) AS bad_times
           FROM timed GROUP BY 1) e USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS new_events FROM fresh GROUP BY 1) n USING (run_id)
"""

# Medallion from landing files: silver and fact built from the scanned events;
# a field whose key occurs in no event takes its default.
MEDALLION_FROM_FILES_SQL = LANDING_CTES + """
, present AS (
  SELECT bool_or(list_contains(json_keys(raw_event), 'target_media_id')) AS has_media,
         bool_or(list_contains(json_keys(raw_event), 'media_name')) AS has_title,
         bool_or(list_contains(json_keys(raw_event), 'visitor_key')) AS has_visitor,
         bool_or(list_contains(json_keys(raw_event), 'ip')) AS has_ip,
         bool_or(list_contains(json_keys(raw_event), 'country')) AS has_country,
         bool_or(list_contains(json_keys(raw_event), 'percent_viewed')) AS has_percent
  FROM scan
), conformed AS (
  SELECT CASE WHEN coalesce(p.has_media, FALSE) THEN s.target_media_id ELSE 'unknown_media' END AS media_id,
         CASE WHEN coalesce(p.has_title, FALSE) THEN s.media_name ELSE 'Untitled Video' END AS title,
         CASE WHEN coalesce(p.has_visitor, FALSE) THEN s.visitor_key ELSE 'anonymous_visitor' END AS visitor_id,
         CASE WHEN coalesce(p.has_ip, FALSE) THEN s.ip ELSE '127.0.0.1' END AS ip_address,
         CASE WHEN coalesce(p.has_country, FALSE) THEN s.country ELSE 'US' END AS country,
         s.received_at AS captured_timestamp,
         CASE WHEN coalesce(p.has_percent, FALSE)
              THEN (CASE WHEN isfinite(s.percent_viewed) THEN s.percent_viewed END) ELSE 100.0 END AS watched_percent,
         s.extracted_at
  FROM scan s CROSS JOIN present p
), keyed AS (
  SELECT *, md5(concat_ws('||', media_id, visitor_id, captured_timestamp)) AS surrogate_key FROM conformed
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY surrogate_key
           ORDER BY TRY_CAST(extracted_at AS TIMESTAMPTZ) DESC NULLS LAST, watched_percent DESC NULLS LAST,
                    title ASC NULLS LAST, ip_address ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM keyed
)
SELECT surrogate_key, media_id, visitor_id,
       TRY_CAST(captured_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS date,
       CAST(1 AS BIGINT) AS play_count, CAST(1.0 AS DOUBLE) AS play_rate, CAST(45 AS BIGINT) AS total_watch_time,
       watched_percent
FROM ranked WHERE rn = 1
"""
