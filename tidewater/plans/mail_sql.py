"""Plain SQL statements of what several mail jobs return, for DuckDB over the landed mail tables.

Each statement reads the tables under their own names (``mail_documents``,
``mail_responses``) and restates a job's rules independently of the
DataFrame code, so tests can compare them.
"""

PARSE_ENRICHMENTS_SQL = r"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY document_id
                                     ORDER BY responded_ts DESC NULLS LAST, response_text DESC) AS rn
        FROM mail_responses WHERE kind = 'enrichment'
    ) WHERE rn = 1
),
bodies AS (
    SELECT *, regexp_replace(
                  regexp_replace(
                      regexp_replace(regexp_replace(response_text, '^\s+|\s+$', '', 'g'), '^```[A-Za-z0-9_-]*', ''),
                      '```$', ''),
                  '^\s+|\s+$', '', 'g') AS body
    FROM latest
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND starts_with(body, '{') THEN CAST(body AS JSON) END AS j FROM bodies
)
SELECT
    document_id,
    j IS NOT NULL AS parse_ok,
    j->>'$.document_type' AS document_type,
    coalesce(j->>'$.sender', j->>'$.sender_raw') AS sender_raw,
    CASE WHEN regexp_matches(j->>'$.document_date', '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(j->>'$.document_date' AS DATE)
    END AS document_date,
    CASE WHEN j IS NOT NULL THEN coalesce(
        from_json(j->'$.dollar_amounts', '[{"label": "VARCHAR", "value": "DECIMAL(12,2)"}]'),
        CAST([] AS STRUCT(label VARCHAR, value DECIMAL(12, 2))[])) END AS dollar_amounts,
    CASE WHEN j IS NOT NULL THEN coalesce(TRY_CAST(j->>'$.action_required' AS BOOLEAN), false) END AS action_required,
    j->>'$.action_description' AS action_description,
    j->>'$.summary' AS summary,
    j->>'$.addressee_name' AS addressee_name,
    CASE WHEN j IS NOT NULL THEN coalesce(j->>'$.mail_owner', 'unknown') END AS mail_owner,
    CASE WHEN j IS NOT NULL THEN CAST(input_tokens + output_tokens AS INT) END AS tokens_used,
    responded_ts AS enriched_ts
FROM parsed
"""

# The as-of date the marts below are stated for (the jobs' default).
AS_OF = "2025-04-01"

STAGE_MAIL_SQL = rf"""
WITH e AS (SELECT * FROM ({PARSE_ENRICHMENTS_SQL}) WHERE parse_ok)
SELECT
    d.id,
    coalesce(e.document_type, 'unknown') AS document_type,
    coalesce(NULLIF(regexp_replace(e.sender_raw, '^\s+|\s+$', '', 'g'), ''), 'Unknown Sender') AS sender,
    e.document_date,
    coalesce(e.dollar_amounts, CAST([] AS STRUCT(label VARCHAR, value DECIMAL(12, 2))[])) AS dollar_amounts,
    coalesce(e.action_required, false) AS action_required,
    e.summary,
    coalesce(DATE '{AS_OF}' - e.document_date BETWEEN 0 AND 30, false) AS is_recent,
    CAST(year(e.document_date) AS INT) AS year,
    CAST(month(e.document_date) AS INT) AS month
FROM mail_documents d LEFT JOIN e ON e.document_id = d.id
WHERE d.extraction_status = 'complete'
"""

SENDER_ROLLUP_SQL = f"""
WITH s AS ({STAGE_MAIL_SQL}),
per_doc AS (
    SELECT *, CASE WHEN document_type IN ('statement', 'utility', 'insurance')
                   THEN coalesce(list_sum(list_transform(dollar_amounts, lambda x: coalesce(x.value, 0))), 0)
                   ELSE 0 END AS billed
    FROM s
)
SELECT sender, document_type, count(*) AS document_count, min(document_date) AS first_date,
       max(document_date) AS last_date, count(*) FILTER (WHERE action_required) AS action_count,
       CAST(DATE '{AS_OF}' - max(document_date) AS INT) AS days_since_last,
       DATE '{AS_OF}' - max(document_date) <= 90 AS is_active,
       CAST(sum(billed) AS DECIMAL(22, 2)) AS billed_total
FROM per_doc GROUP BY sender, document_type
"""

ACTION_INBOX_SQL = f"""
WITH s AS ({STAGE_MAIL_SQL})
SELECT id, sender, document_type, document_date,
       CAST(DATE '{AS_OF}' - document_date AS INT) AS days_old,
       CASE WHEN DATE '{AS_OF}' - document_date <= 7 THEN 'This Week'
            WHEN DATE '{AS_OF}' - document_date <= 30 THEN 'This Month'
            WHEN DATE '{AS_OF}' - document_date <= 90 THEN 'Last 90 Days' ELSE 'Older' END AS age_bucket,
       CAST(list_sum(list_filter(list_transform(dollar_amounts, lambda x: x.value), lambda v: v IS NOT NULL))
            AS DECIMAL(22, 2)) AS total_amount,
       CAST(row_number() OVER (ORDER BY document_date DESC, id ASC) AS INT) AS inbox_rank
FROM s
WHERE document_date IS NOT NULL AND action_required
"""

PARSE_TRANSACTIONS_SQL = r"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY document_id, chunk_no
                                     ORDER BY responded_ts DESC NULLS LAST, response_text DESC) AS rn
        FROM mail_responses WHERE kind = 'transactions'
    ) WHERE rn = 1
),
bodies AS (
    SELECT document_id, chunk_no, regexp_replace(
               regexp_replace(
                   regexp_replace(regexp_replace(response_text, '^\s+|\s+$', '', 'g'), '^```[A-Za-z0-9_-]*', ''),
                   '```$', ''),
               '^\s+|\s+$', '', 'g') AS body
    FROM latest
),
arrays AS (
    SELECT document_id, chunk_no, CASE WHEN json_valid(body) AND starts_with(body, '[') THEN CAST(body AS JSON) END AS j
    FROM bodies
),
items AS (
    SELECT document_id, chunk_no, u.it, u.pos - 1 AS position
    FROM arrays, unnest(CAST(j AS JSON[])) WITH ORDINALITY AS u(it, pos)
    WHERE j IS NOT NULL
),
typed AS (
    SELECT document_id, chunk_no, position, it->>'$.date' AS date_text, it->>'$.payee' AS payee_raw,
           TRY_CAST(CASE WHEN json_type(it, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                         THEN it->>'$.amount' END AS DECIMAL(12, 2)) AS amount,
           it->>'$.type' AS type_text
    FROM items
)
SELECT document_id,
       CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(date_text AS DATE) END AS transaction_date,
       trim(payee_raw) AS payee, amount,
       CASE WHEN lower(trim(type_text)) IN ('debit', 'credit') THEN lower(trim(type_text)) END AS transaction_type,
       CAST(chunk_no AS INT) AS chunk_no, CAST(position AS INT) AS position
FROM (
    SELECT *, row_number() OVER (PARTITION BY document_id, date_text, lower(trim(payee_raw)), amount
                                 ORDER BY chunk_no, position) AS rn
    FROM typed
) WHERE rn = 1
"""

_PAGES = """
pages AS (SELECT DISTINCT document_id, page_no, text_layer, ocr_text, ocr_confidences FROM mail_pages)"""

ASSEMBLE_TEXT_SQL = f"""
WITH {_PAGES.strip()}
SELECT document_id,
       coalesce(string_agg(CASE WHEN length(text_layer) > 0 THEN text_layer END, chr(10) || chr(10)
                           ORDER BY page_no, text_layer), '') AS text,
       CAST(count(*) AS INT) AS page_count
FROM pages GROUP BY document_id
"""

ROUTE_EXTRACTION_SQL = rf"""
WITH {_PAGES.strip()},
per_doc AS (
    SELECT document_id,
           coalesce(string_agg(CASE WHEN length(text_layer) > 0 THEN text_layer END, chr(10) || chr(10)
                               ORDER BY page_no, text_layer), '') AS layer_text,
           coalesce(string_agg(coalesce(ocr_text, ''), chr(10) || chr(10) ORDER BY page_no, coalesce(ocr_text, '')),
                    '') AS ocr_joined,
           count(*) AS page_count,
           coalesce(avg(coalesce(list_avg(list_filter(ocr_confidences, lambda c: c > 0)), 0.0)), 0.0) AS conf,
           count(*) FILTER (WHERE ocr_text IS NULL) AS missing_ocr
    FROM pages GROUP BY document_id
),
routed AS (
    SELECT *, length(regexp_replace(layer_text, '^\s+|\s+$', '', 'g')) < page_count * 50 AS use_ocr FROM per_doc
)
SELECT document_id,
       CASE WHEN NOT use_ocr THEN 'text_layer' WHEN conf < 60 THEN 'tesseract_low_confidence' ELSE 'tesseract' END
           AS extraction_method,
       CASE WHEN use_ocr AND missing_ocr > 0 THEN 'failed' ELSE 'complete' END AS extraction_status,
       CASE WHEN use_ocr AND missing_ocr > 0 THEN '' WHEN use_ocr THEN ocr_joined ELSE layer_text END AS text,
       CASE WHEN use_ocr THEN conf END AS confidence
FROM routed
"""

# payee_totals with its default parameters: payees containing 'market', debits, any owner.
PAYEE_TOTALS_SQL = f"""
WITH t AS ({PARSE_TRANSACTIONS_SQL})
SELECT lower(trim(payee)) AS payee, CAST(sum(amount) AS DECIMAL(22, 2)) AS total, count(*) AS transaction_count
FROM t
WHERE transaction_type = 'debit' AND contains(lower(trim(payee)), 'market')
GROUP BY 1
ORDER BY total DESC NULLS LAST, payee ASC
LIMIT 50
"""

# mail_freshness as of 2025-04-01 00:00 UTC (the job's default).
MAIL_FRESHNESS_SQL = """
SELECT 'mail_documents' AS source, max(ingest_ts) AS newest,
       epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' - max(ingest_ts)) / 86400.0 AS age_days,
       CASE WHEN max(ingest_ts) IS NULL THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' - max(ingest_ts)) / 86400.0 <= 7 THEN 'pass'
            WHEN epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00' - max(ingest_ts)) / 86400.0 <= 30 THEN 'warn'
            ELSE 'error' END AS status
FROM mail_documents
"""
