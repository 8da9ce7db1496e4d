"""Expected-result SQL (DuckDB dialect) for the document and accounts-JSON queries.

Views: ``log_messages``, ``account_docs`` (nested address list) and
``account_json`` (line_id, body).  JSON is checked with DuckDB's own JSON
reader, independent of Spark's.
"""

LOG_MESSAGE_FIELDS = (
    "_id, timestamp, level, facility, source, title, message, full_message, ex, file, line, "
    "function, pid, process_name, thread_name, project, environment, app_version, version, "
    "domain, username, log_type, log_for, currency, send_email, customer_settings, input, "
    "output, gl2_source_input, gl2_source_node, streams"
)
ACCOUNT_DOC_FIELDS = "_id, account_number, firstname, lastname, age, gender, balance, email, employer, address"

SCAN_LOG_MESSAGES_SQL = f"SELECT {LOG_MESSAGE_FIELDS} FROM log_messages"
SCAN_ACCOUNT_DOCUMENTS_SQL = f"SELECT {ACCOUNT_DOC_FIELDS} FROM account_docs"
QUERY_LOG_MESSAGES_SQL = "SELECT _id, timestamp, level, facility, message FROM log_messages WHERE level <= 3"
COUNT_ERROR_MESSAGES_SQL = "SELECT count(*) AS matching FROM log_messages WHERE level <= 3"
FIRST_LOG_MESSAGE_SQL = f"SELECT {LOG_MESSAGE_FIELDS} FROM log_messages ORDER BY _id LIMIT 1"
LOG_MESSAGE_CENSUS_SQL = "SELECT count(*) AS documents, min(_id) AS first_id FROM log_messages"
DOCUMENT_CENSUS_SQL = """
SELECT 'account_docs' AS collection, count(*) AS documents FROM account_docs
UNION ALL
SELECT 'log_messages', count(*) FROM log_messages
"""
FIRST_ADDRESS_CITY_SQL = "SELECT _id, address[1].city AS city FROM account_docs"
CITY_COUNTS_EXPORT_SQL = "SELECT address[1].city AS city, count(*) AS documents FROM account_docs GROUP BY 1"
ACCOUNT_WRITE_READBACK_SQL = "SELECT count(*) AS documents FROM account_docs"
UPSERT_ACCOUNT_DOCUMENTS_SQL = """
SELECT _id, account_number, firstname, lastname, age, gender,
       CASE WHEN age IS NULL OR age > 60 THEN balance + 1 ELSE balance END AS balance,
       email, employer, address
FROM account_docs
"""

_VALID = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

ACCOUNT_JSON_QUARANTINE_SQL = f"SELECT line_id, body FROM account_json WHERE NOT coalesce({_VALID}, false)"

_STRING_COLUMNS = ("account_number", "address", "age", "city", "email", "employer", "firstname", "gender",
                   "lastname", "phone", "state")


def _typed_select() -> str:
    cols = []
    for c in ("account_number", "address", "age", "balance", "city", "email", "employer", "firstname",
              "gender", "lastname", "phone", "state"):
        if c == "balance":
            cols.append(f"CASE WHEN v THEN TRY_CAST(json_extract(body, '$.balance') AS DOUBLE) END AS balance")
        else:
            cols.append(f"CASE WHEN v THEN json_extract_string(body, '$.{c}') END AS {c}")
    return ", ".join(cols)


PARSE_ACCOUNT_JSON_STRINGS_SQL = f"""
WITH checked AS (SELECT line_id, body, coalesce({_VALID}, false) AS v FROM account_json)
SELECT line_id, v AS valid, {_typed_select()} FROM checked
"""

ACCOUNT_JSON_PROFILE_SQL = f"""
WITH checked AS (SELECT line_id, body, coalesce({_VALID}, false) AS v FROM account_json),
typed AS (SELECT {_typed_select()} FROM checked WHERE v)
SELECT *, count(*) AS occurrences FROM typed
GROUP BY ALL
"""

IMPORT_ACCOUNT_EXPORT_SQL = f"""
WITH checked AS (SELECT body, coalesce({_VALID}, false) AS v FROM account_json),
typed AS (SELECT DISTINCT {_typed_select()} FROM checked WHERE v),
numbered AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(account_number, '-?[0-9]+') THEN TRY_CAST(account_number AS BIGINT) END AS account_number,
                    CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS BIGINT) END AS age)
  FROM typed
), stored AS (
  SELECT * FROM numbered WHERE account_number IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY account_number) = 1
)
SELECT account_number, firstname, lastname, age, gender, balance, email, employer, phone,
       [{{'street': address, 'city': city, 'state': state, 'postcode': CAST(NULL AS VARCHAR)}}] AS address
FROM stored
UNION ALL
SELECT account_number, firstname, lastname, age, gender, balance, email, employer, NULL, address
FROM account_docs d WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.account_number = d.account_number)
"""

ACCOUNTS_AS_STRINGS_SQL = f"""
WITH checked AS (SELECT line_id, body, coalesce({_VALID}, false) AS v FROM account_json)
SELECT line_id,
       CASE WHEN v THEN json_extract_string(body, '$.accountNum') END AS accountNum,
       CASE WHEN v THEN json_extract_string(body, '$.balance') END AS balance,
       CASE WHEN v THEN json_extract_string(body, '$.firstname') END AS firstname,
       CASE WHEN v THEN json_extract_string(body, '$.lastname') END AS lastname,
       CASE WHEN v THEN json_extract_string(body, '$.age') END AS age,
       CASE WHEN v THEN json_extract_string(body, '$.gender') END AS gender,
       CASE WHEN v THEN json_extract_string(body, '$.address') END AS address
FROM checked
"""

INFER_ACCOUNT_JSON_SCHEMA_SQL = f"""
WITH valid AS (SELECT body FROM account_json WHERE coalesce({_VALID}, false)),
pairs AS (
  SELECT k AS field, json_type(body, '$."' || k || '"') AS t
  FROM (SELECT body, unnest(json_keys(body)) AS k FROM valid)
), flags AS (
  SELECT field,
         bool_or(t = 'VARCHAR') AS s, bool_or(t = 'DOUBLE') AS d,
         bool_or(t IN ('BIGINT', 'UBIGINT')) AS b, bool_or(t = 'BOOLEAN') AS bo,
         bool_or(t = 'ARRAY') AS a, bool_or(t = 'OBJECT') AS o,
         bool_or(t <> 'NULL') AS any_value
  FROM pairs GROUP BY field
)
SELECT field,
  CASE WHEN s OR NOT any_value THEN 'string'
       WHEN NOT (bo OR a OR o) AND d THEN 'double'
       WHEN NOT (bo OR a OR o) AND b THEN 'bigint'
       WHEN bo AND NOT (a OR o OR d OR b) THEN 'boolean'
       WHEN a AND NOT (bo OR o OR d OR b) THEN 'array'
       WHEN o AND NOT (bo OR a OR d OR b) THEN 'struct'
       ELSE 'string' END AS type
FROM flags
"""

TYPED_MESSAGES_SQL = r"""
SELECT _id,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%g')
            WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
       level, facility, message
FROM log_messages
"""

LOG_MESSAGE_PATTERNS_SQL = f"""
SELECT facility, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS documents,
       count(*) FILTER (WHERE level <= 3) AS errors, min(event_time) AS first_time, max(event_time) AS last_time
FROM ({TYPED_MESSAGES_SQL}) GROUP BY 1, 2
"""

APPEND_LOCAL_RECORDS_SQL = """
SELECT NULL AS name, account_number, firstname, lastname, age, gender, balance, email, employer, address FROM account_docs
UNION ALL
SELECT name, NULL, NULL, NULL, 25, NULL, NULL, NULL, NULL, NULL FROM (VALUES ('Ronald'), ('Dany')) AS people(name)
"""
