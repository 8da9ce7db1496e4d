"""Expected-result SQL (DuckDB dialect) stating what the access-log queries return.

Each constant is a standalone query over a view named ``access_log``
(line_id, log_file, line).  The test suite runs them in DuckDB, whose RE2
regex engine is independent of Spark's Java engine, and compares the results
with the Spark operators.
"""

from kestrel.functions.accesslog import ACCESS_FIELDS, LINE_GRAMMAR

_FIELD_LIST = ", ".join(f"'{f}'" for f in ACCESS_FIELDS)

PARSED_ACCESS_CTE = f"""
WITH stripped AS (
  SELECT line_id, log_file,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l
  FROM access_log
), groups AS (
  SELECT line_id, log_file, l,
         regexp_full_match(l, '{LINE_GRAMMAR}') AS parsed,
         regexp_extract(l, '{LINE_GRAMMAR}', [{_FIELD_LIST}]) AS g
  FROM stripped
), parsed_access AS (
  SELECT line_id, log_file, l AS line, parsed,
         CASE WHEN parsed THEN g.client END AS client,
         CASE WHEN parsed THEN g.ident END AS ident,
         CASE WHEN parsed THEN g.remote_user END AS remote_user,
         CASE WHEN parsed THEN g.time_text END AS time_text,
         CASE WHEN parsed THEN g.method END AS method,
         CASE WHEN parsed AND g.url <> '' THEN g.url END AS url,
         CASE WHEN parsed THEN g.protocol END AS protocol,
         CASE WHEN parsed THEN g.status END AS status,
         CASE WHEN parsed THEN g.bytes_sent END AS bytes_sent,
         CASE WHEN parsed THEN g.extra END AS extra,
         CASE WHEN parsed AND g.extra <> '' THEN g.referer END AS referer,
         CASE WHEN parsed AND g.extra <> '' THEN g.user_agent END AS user_agent
  FROM groups
), timed_access AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text,
                '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
                AND CAST(substr(time_text, 13, 2) AS INT) < 24
                AND CAST(substr(time_text, 16, 2) AS INT) < 60
                AND CAST(substr(time_text, 19, 2) AS INT) < 60
                AND CAST(substr(time_text, 23, 2) AS INT) < 24
                AND CAST(substr(time_text, 25, 2) AS INT) < 60
              THEN try_strptime(substr(time_text, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS local_time,
         CASE WHEN substr(time_text, 22, 1) = '-' THEN -1 ELSE 1 END
           * (CAST(substr(time_text, 23, 2) AS INT) * 3600 + CAST(substr(time_text, 25, 2) AS INT) * 60)
           AS offset_seconds
  FROM parsed_access
)
"""

_FIELDS = ", ".join(ACCESS_FIELDS)

PARSE_ACCESS_LINES_SQL = PARSED_ACCESS_CTE + f"SELECT line_id, parsed, {_FIELDS} FROM parsed_access"

PARSE_ACCESS_LINES_BLANK_SQL = PARSED_ACCESS_CTE + "SELECT line_id, " + ", ".join(
    f"CASE WHEN parsed THEN {f} ELSE '' END AS {f}" for f in ACCESS_FIELDS
) + " FROM parsed_access"

STATUS_PER_LINE_SQL = PARSED_ACCESS_CTE + "SELECT line_id, coalesce(status, '0') AS status FROM parsed_access"
CLIENT_PER_LINE_SQL = PARSED_ACCESS_CTE + "SELECT line_id, coalesce(client, '') AS client FROM parsed_access"
METHOD_PER_LINE_SQL = PARSED_ACCESS_CTE + "SELECT line_id, coalesce(method, '') AS method FROM parsed_access"
METHOD_OR_NULL_PER_LINE_SQL = PARSED_ACCESS_CTE + "SELECT line_id, method FROM parsed_access"

REQUESTS_BY_STATUS_SQL = PARSED_ACCESS_CTE + (
    "SELECT coalesce(status, '0') AS status, count(*) AS requests FROM parsed_access GROUP BY 1"
)
REQUESTS_BY_CLIENT_SQL = PARSED_ACCESS_CTE + (
    "SELECT coalesce(client, '') AS client, count(*) AS requests FROM parsed_access GROUP BY 1"
)
REQUESTS_BY_METHOD_SQL = PARSED_ACCESS_CTE + (
    "SELECT coalesce(method, '') AS method, count(*) AS requests FROM parsed_access GROUP BY 1"
)
COUNT_UNAUTHORIZED_SQL = PARSED_ACCESS_CTE + (
    "SELECT '401' AS status, count(*) FILTER (WHERE parsed AND status = '401') AS requests FROM parsed_access"
)
UNAUTHORIZED_LINES_SQL = PARSED_ACCESS_CTE + (
    f"SELECT line_id, {_FIELDS} FROM parsed_access WHERE parsed AND status = '401'"
)
METHODS_FOR_UNAUTHORIZED_SQL = PARSED_ACCESS_CTE + (
    "SELECT DISTINCT method FROM parsed_access WHERE parsed AND status = '401'"
)
UNAUTHORIZED_BY_CLIENT_SQL = PARSED_ACCESS_CTE + """
SELECT client, count(*) FILTER (WHERE status = '401') AS unauthorized, count(*) AS requests
FROM parsed_access WHERE parsed GROUP BY client HAVING count(*) FILTER (WHERE status = '401') > 0
"""
BAD_ACCESS_LINES_SQL = PARSED_ACCESS_CTE + "SELECT line_id, log_file, line FROM parsed_access WHERE NOT parsed"
DUPLICATE_ACCESS_LINES_SQL = PARSED_ACCESS_CTE + """
SELECT log_file, line, count(*) AS occurrences FROM parsed_access GROUP BY log_file, line HAVING count(*) > 1
"""
SPLIT_REQUEST_LINES_SQL = """
WITH req AS (
  SELECT line_id,
         CASE WHEN length(line) - length(replace(line, '"', '')) >= 2
              THEN rtrim(split_part(line, '"', 2), ' ') END AS request
  FROM access_log
), tok AS (
  SELECT line_id, string_split(request, ' ') AS t FROM req
)
SELECT line_id,
       CASE WHEN len(t) = 3 THEN t[1] END AS method,
       CASE WHEN len(t) = 3 THEN t[2] END AS url,
       CASE WHEN len(t) = 3 THEN t[3] END AS protocol
FROM tok
"""
PARSE_ACCESS_TIMES_SQL = PARSED_ACCESS_CTE + """
SELECT line_id, local_time,
       CASE WHEN local_time IS NOT NULL THEN local_time - to_seconds(offset_seconds) END AS event_time
FROM timed_access
"""
HOURLY_REQUESTS_BY_STATUS_SQL = PARSED_ACCESS_CTE + """
SELECT date_trunc('hour', local_time - to_seconds(offset_seconds)) AS hour_start, status, count(*) AS requests
FROM timed_access WHERE parsed AND local_time IS NOT NULL GROUP BY 1, 2
"""
DAILY_REQUESTS_BY_CLIENT_SQL = PARSED_ACCESS_CTE + """
SELECT CAST(local_time AS DATE) AS log_date, client, count(*) AS requests
FROM timed_access WHERE parsed AND local_time IS NOT NULL GROUP BY 1, 2
"""
ACCESS_LOG_REPORT_SQL = PARSED_ACCESS_CTE + """
SELECT 'client' AS dimension, coalesce(client, '') AS value, count(*) AS requests FROM parsed_access GROUP BY 2
UNION ALL
SELECT 'method', coalesce(method, ''), count(*) FROM parsed_access GROUP BY 2
UNION ALL
SELECT 'status', coalesce(status, '0'), count(*) FROM parsed_access GROUP BY 2
UNION ALL
SELECT 'unauthorized', '401', count(*) FILTER (WHERE parsed AND status = '401') FROM parsed_access
"""
ACCESS_LOG_INGEST_SQL = PARSED_ACCESS_CTE + """
SELECT line_id, log_file, CAST(local_time AS DATE) AS log_date, client, ident, remote_user, method, url,
       protocol, CAST(status AS INT) AS status, TRY_CAST(bytes_sent AS BIGINT) AS bytes_sent,
       referer, user_agent, local_time,
       CASE WHEN local_time IS NOT NULL THEN local_time - to_seconds(offset_seconds) END AS event_time
FROM timed_access WHERE parsed
"""
READ_ACCESS_TEXT_SQL = """
SELECT log_file, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
FROM access_log
"""

RAW_LOG_INGEST_SQL = f"SELECT * EXCLUDE (line_id) FROM ({ACCESS_LOG_INGEST_SQL})"

STRICT_HOST_REJECTS_SQL = PARSED_ACCESS_CTE + """
SELECT client, count(*) AS requests FROM parsed_access WHERE parsed AND client NOT LIKE '%.%' GROUP BY client
"""

CLIENT_SESSIONS_SQL = PARSED_ACCESS_CTE + """, used AS (
  SELECT client, status, local_time - to_seconds(offset_seconds) AS t
  FROM timed_access WHERE parsed AND local_time IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY client ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
  FROM used
), numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY client ORDER BY t) AS visit FROM marked
)
SELECT client, min(t) AS started, max(t) AS ended, count(*) AS requests,
       count(*) FILTER (WHERE status = '401') AS unauthorized
FROM numbered GROUP BY client, visit
"""

PAGE_TRANSITIONS_SQL = PARSED_ACCESS_CTE + """, used AS (
  SELECT client, line_id, url, local_time - to_seconds(offset_seconds) AS t
  FROM timed_access WHERE parsed AND local_time IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY client ORDER BY t, line_id) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
  FROM used
), numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY client ORDER BY t, line_id) AS visit FROM marked
), pages AS (
  SELECT client, visit, t, line_id, split_part(url, '?', 1) AS page FROM numbered WHERE url IS NOT NULL
), steps AS (
  SELECT page AS from_page, lead(page) OVER (PARTITION BY client, visit ORDER BY t, line_id) AS to_page FROM pages
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE to_page IS NOT NULL GROUP BY 1, 2
"""

GUESSED_PASSWORDS_SQL = PARSED_ACCESS_CTE + """, used AS (
  SELECT *, local_time - to_seconds(offset_seconds) AS t
  FROM timed_access WHERE parsed AND local_time IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE status <> '401') OVER (
              PARTITION BY client ORDER BY t, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM used
), runs AS (
  SELECT client, run, min(t) AS first_refused, count(*) AS refusals FROM numbered WHERE status = '401' GROUP BY 1, 2
)
SELECT n.line_id, client, first_refused, refusals, n.t AS accepted_at, n.remote_user, n.url
FROM runs JOIN numbered n USING (client, run)
WHERE refusals >= 3 AND n.status LIKE '2%'
"""

_ENTRY = r"\[([^\]]+)\] (\[([^\] ]+)\] )?(\[client ([^\]]+)\] )?([\s\S]*)"

ERROR_LOG_ENTRIES_SQL = f"""
WITH error_lines AS (
  SELECT line_id, log_file, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l
  FROM error_log
), entries AS (
  SELECT line_id, log_file, regexp_extract(l, '{_ENTRY}', ['time', 'a', 'level', 'b', 'client', 'message']) AS g
  FROM error_lines WHERE regexp_full_match(l, '{_ENTRY}')
)
SELECT line_id, log_file,
       CASE WHEN regexp_full_match(g.time, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) +[A-Z][a-z]{{2}} +[0-9]{{1,2}} +[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} +[0-9]{{4}}')
            THEN try_strptime(regexp_replace(ltrim(substr(g.time, 4)), ' +', ' ', 'g'), '%b %d %H:%M:%S %Y') END AS logged_at,
       nullif(g.level, '') AS level, nullif(g.client, '') AS client, g.message AS message
FROM entries
"""

ERROR_LOG_REQUESTS_SQL = PARSED_ACCESS_CTE + f""", errors AS (
  SELECT *, regexp_extract(log_file, '^(.*)/', 1) AS server
  FROM ({ERROR_LOG_ENTRIES_SQL}) WHERE client IS NOT NULL AND logged_at IS NOT NULL
), requests AS (
  SELECT *, regexp_extract(log_file, '^(.*)/', 1) AS server FROM timed_access WHERE parsed AND local_time IS NOT NULL
)
SELECT e.line_id AS error_line_id, e.logged_at, e.client, e.message,
       r.line_id AS request_line_id, r.local_time, r.method, r.url, r.status
FROM errors e LEFT JOIN requests r
  ON r.server = e.server AND r.client = e.client AND r.local_time <= e.logged_at
QUALIFY row_number() OVER (PARTITION BY e.line_id ORDER BY r.local_time DESC NULLS LAST, r.line_id DESC) = 1
"""
