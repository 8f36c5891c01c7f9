-- DuckDB definitions of the five loaded claims tables over the raw feeds
-- (claim_records, payment_records, premium_records, claim_documents), written
-- as common table expressions. Used as an independent statement of the load
-- rules: latest versions by window ranking, region and status by an explicit
-- longest-common-prefix count, dates by strptime patterns in rule order.
missing_tokens AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS token
),
raw_dates AS (
    SELECT DISTINCT t AS raw FROM (
        SELECT claim_date AS t FROM claim_records UNION ALL
        SELECT policy_start_date FROM claim_records UNION ALL
        SELECT policy_end_date FROM claim_records UNION ALL
        SELECT payment_date FROM payment_records UNION ALL
        SELECT last_payment_date FROM premium_records
    ) WHERE t IS NOT NULL AND t NOT IN (SELECT token FROM missing_tokens)
),
normalized_dates AS (
    SELECT raw,
           CASE WHEN regexp_full_match(replace(raw, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN lpad(split_part(replace(raw, '/', '-'), '-', 1), 2, '0') || '-' ||
                     lpad(split_part(replace(raw, '/', '-'), '-', 2), 2, '0') || '-' ||
                     split_part(replace(raw, '/', '-'), '-', 3)
                ELSE replace(raw, '/', '-') END AS n
    FROM raw_dates
),
date_parse AS (
    SELECT raw, n AS normalized_text,
           CAST(COALESCE(
               CASE WHEN regexp_full_match(n, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(n, '%d-%m-%Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(n, '%m-%d-%Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(n, '%Y-%d-%m') END,
               CASE WHEN regexp_full_match(n, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(n, '%Y-%m-%d') END,
               CASE WHEN regexp_full_match(n, '[0-9]{8}') THEN try_strptime(n, '%Y%d%m') END,
               CASE WHEN regexp_full_match(n, '[0-9]{8}') THEN try_strptime(n, '%Y%m%d') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN try_strptime(n, '%d %b %Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN try_strptime(n, '%d %B %Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN try_strptime(n, '%d-%b-%Y') END,
               CASE WHEN regexp_full_match(n, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(n, '%b %d, %Y') END,
               CASE WHEN regexp_full_match(n, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(n, '%B %d, %Y') END
           ) AS DATE) AS parsed_date
    FROM normalized_dates
),
region_values AS (
    SELECT raw, t, lower(t) AS l FROM (
        SELECT DISTINCT region AS raw, regexp_replace(region, '^\s+|\s+$', '', 'g') AS t
        FROM claim_records WHERE region IS NOT NULL AND region NOT IN (SELECT token FROM missing_tokens))
),
region_overlap AS (
    SELECT raw, t,
           coalesce(list_max([k FOR k IN range(1, 7) IF left(l, k) = left('europe', k)]), 0) AS o1,
           coalesce(list_max([k FOR k IN range(1, 10) IF left(l, k) = left('australia', k)]), 0) AS o2,
           coalesce(list_max([k FOR k IN range(1, 5) IF left(l, k) = left('asia', k)]), 0) AS o3,
           coalesce(list_max([k FOR k IN range(1, 14) IF left(l, k) = left('north america', k)]), 0) AS o4
    FROM region_values
),
region_map AS (
    SELECT raw,
           CASE WHEN greatest(o1, o2, o3, o4) = 0 THEN t
                WHEN o1 = greatest(o1, o2, o3, o4) THEN 'Europe'
                WHEN o2 = greatest(o1, o2, o3, o4) THEN 'Australia'
                WHEN o3 = greatest(o1, o2, o3, o4) THEN 'Asia'
                ELSE 'North America' END AS canonical
    FROM region_overlap
),
status_values AS (
    SELECT raw, t, lower(t) AS l FROM (
        SELECT DISTINCT payment_status AS raw, regexp_replace(payment_status, '^\s+|\s+$', '', 'g') AS t
        FROM payment_records
        WHERE payment_status IS NOT NULL AND payment_status NOT IN (SELECT token FROM missing_tokens))
),
status_overlap AS (
    SELECT raw, t,
           coalesce(list_max([k FOR k IN range(1, 5) IF left(l, k) = left('paid', k)]), 0) AS o1,
           coalesce(list_max([k FOR k IN range(1, 8) IF left(l, k) = left('pending', k)]), 0) AS o2,
           coalesce(list_max([k FOR k IN range(1, 9) IF left(l, k) = left('rejected', k)]), 0) AS o3
    FROM status_values
),
status_map AS (
    SELECT raw,
           CASE WHEN greatest(o1, o2, o3) = 0 THEN t
                WHEN o1 = greatest(o1, o2, o3) THEN 'Paid'
                WHEN o2 = greatest(o1, o2, o3) THEN 'Pending'
                ELSE 'Rejected' END AS canonical
    FROM status_overlap
),
key_texts AS (
    SELECT DISTINCT k AS raw FROM (
        SELECT claim_id AS k FROM claim_records UNION ALL SELECT policy_id FROM claim_records UNION ALL
        SELECT customer_id FROM claim_records UNION ALL SELECT payment_id FROM payment_records UNION ALL
        SELECT claim_id FROM payment_records UNION ALL SELECT policy_id FROM premium_records UNION ALL
        SELECT customer_id FROM premium_records
    ) WHERE k IS NOT NULL
),
key_map AS (
    SELECT raw,
           CASE WHEN raw IN (SELECT token FROM missing_tokens) THEN 'missing'
                WHEN regexp_full_match(t, '\{[0-9a-fA-F]{32}\}|\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                THEN 'valid' ELSE 'invalid' END AS key_class,
           lower(replace(replace(replace(t, '{', ''), '}', ''), '-', '')) AS hex
    FROM (SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS t FROM key_texts)
),
canonical_keys AS (
    SELECT raw, key_class,
           CASE WHEN key_class = 'valid' THEN substr(hex, 1, 8) || '-' || substr(hex, 9, 4) || '-' ||
                substr(hex, 13, 4) || '-' || substr(hex, 17, 4) || '-' || substr(hex, 21, 12) END AS canonical
    FROM key_map
),
claim_lines AS (
    SELECT k1.canonical AS claim_id, k2.canonical AS policy_id, k3.canonical AS customer_id,
           d1.parsed_date AS claim_date,
           CASE WHEN regexp_full_match(r.claim_amount, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN round_even(CAST(trim(r.claim_amount) AS DOUBLE) * 100, 0) / 100 END AS claim_amount,
           CASE WHEN r.claim_type NOT IN (SELECT token FROM missing_tokens) THEN r.claim_type END AS claim_type,
           rm.canonical AS region,
           CASE WHEN regexp_full_match(r.customer_age, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 AND CAST(trim(r.customer_age) AS DOUBLE) = floor(CAST(trim(r.customer_age) AS DOUBLE))
                 AND abs(CAST(trim(r.customer_age) AS DOUBLE)) < 2147483648
                THEN CAST(CAST(trim(r.customer_age) AS DOUBLE) AS INTEGER) END AS customer_age,
           CASE WHEN lower(r.customer_gender) IN ('male', 'female') THEN r.customer_gender END AS customer_gender,
           d2.parsed_date AS policy_start_date, d3.parsed_date AS policy_end_date,
           r.received_at, r.src_file, r.src_line
    FROM claim_records r
    JOIN canonical_keys k1 ON k1.raw = r.claim_id AND k1.key_class = 'valid'
    LEFT JOIN canonical_keys k2 ON k2.raw = r.policy_id
    LEFT JOIN canonical_keys k3 ON k3.raw = r.customer_id
    LEFT JOIN date_parse d1 ON d1.raw = r.claim_date
    LEFT JOIN date_parse d2 ON d2.raw = r.policy_start_date
    LEFT JOIN date_parse d3 ON d3.raw = r.policy_end_date
    LEFT JOIN region_map rm ON rm.raw = r.region
),
claims_master AS (
    SELECT claim_id, policy_id, customer_id, claim_date, claim_amount, claim_type, region, customer_age,
           customer_gender, policy_start_date, policy_end_date
    FROM claim_lines
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1
),
payment_lines AS (
    SELECT k1.canonical AS payment_id, k2.canonical AS claim_id, d.parsed_date AS payment_date,
           CASE WHEN regexp_full_match(r.payment_amount, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN round_even(CAST(trim(r.payment_amount) AS DOUBLE) * 100, 0) / 100 END AS payment_amount,
           sm.canonical AS payment_status,
           r.received_at, r.src_file, r.src_line
    FROM payment_records r
    JOIN canonical_keys k1 ON k1.raw = r.payment_id AND k1.key_class = 'valid'
    LEFT JOIN canonical_keys k2 ON k2.raw = r.claim_id
    LEFT JOIN date_parse d ON d.raw = r.payment_date
    LEFT JOIN status_map sm ON sm.raw = r.payment_status
),
claims_payment AS (
    SELECT payment_id, claim_id, payment_date, payment_amount, payment_status
    FROM payment_lines
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1
),
premium_lines AS (
    SELECT k1.canonical AS policy_id, k2.canonical AS customer_id,
           CASE WHEN regexp_full_match(r.premium_amount, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN round_even(CAST(trim(r.premium_amount) AS DOUBLE) * 100, 0) / 100 END AS premium_amount,
           CASE WHEN r.payment_frequency NOT IN (SELECT token FROM missing_tokens) THEN r.payment_frequency END
               AS payment_frequency,
           d.parsed_date AS last_payment_date,
           r.received_at, r.src_file, r.src_line
    FROM premium_records r
    JOIN canonical_keys k1 ON k1.raw = r.policy_id AND k1.key_class = 'valid'
    LEFT JOIN canonical_keys k2 ON k2.raw = r.customer_id
    LEFT JOIN date_parse d ON d.raw = r.last_payment_date
),
policy_premium AS (
    SELECT policy_id, customer_id, premium_amount, payment_frequency, last_payment_date
    FROM premium_lines
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1
),
documents AS (
    SELECT doc_path, received_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM claim_documents
),
document_fields AS (
    SELECT doc_path, received_at, body,
           json_type(body, '$.ClaimID') AS cid_type,
           body ->> '$.ClaimID' AS cid,
           json_type(body, '$.Details') AS det_type,
           json_type(body, '$.Details.Diagnosis') AS diag_type,
           json_type(body, '$.Details.Provider') AS prov_type,
           json_type(body, '$.Details.ServiceDate') AS sd_type
    FROM documents WHERE json_type(body) = 'OBJECT'
),
accepted_documents AS (
    SELECT f.doc_path, f.received_at, f.body,
           k.canonical AS claim_id,
           CASE WHEN diag_type IS NULL THEN '' WHEN diag_type = 'VARCHAR' THEN body ->> '$.Details.Diagnosis' END AS diagnosis,
           CASE WHEN prov_type IS NULL THEN '' WHEN prov_type = 'VARCHAR' THEN body ->> '$.Details.Provider' END AS provider,
           CASE WHEN sd_type = 'VARCHAR' THEN body ->> '$.Details.ServiceDate' END AS service_text
    FROM document_fields f
    JOIN (SELECT raw, canonical FROM (
              SELECT raw, CASE WHEN regexp_full_match(t, '\{[0-9a-fA-F]{32}\}|\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                   THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS canonical
              FROM (SELECT raw, t, lower(replace(replace(replace(t, '{', ''), '}', ''), '-', '')) AS h
                    FROM (SELECT DISTINCT body ->> '$.ClaimID' AS raw,
                                 regexp_replace(body ->> '$.ClaimID', '^\s+|\s+$', '', 'g') AS t
                          FROM document_fields WHERE cid_type = 'VARCHAR')))
          WHERE canonical IS NOT NULL) k ON k.raw = f.cid
    WHERE f.cid_type = 'VARCHAR' AND f.cid <> '' AND f.det_type = 'OBJECT'
),
document_service_dates AS (
    SELECT DISTINCT service_text AS raw FROM accepted_documents WHERE service_text IS NOT NULL
),
service_date_parse AS (
    SELECT raw, CAST(COALESCE(
               CASE WHEN regexp_full_match(n, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(n, '%d-%m-%Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(n, '%m-%d-%Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(n, '%Y-%d-%m') END,
               CASE WHEN regexp_full_match(n, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(n, '%Y-%m-%d') END,
               CASE WHEN regexp_full_match(n, '[0-9]{8}') THEN try_strptime(n, '%Y%d%m') END,
               CASE WHEN regexp_full_match(n, '[0-9]{8}') THEN try_strptime(n, '%Y%m%d') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN try_strptime(n, '%d %b %Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN try_strptime(n, '%d %B %Y') END,
               CASE WHEN regexp_full_match(n, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN try_strptime(n, '%d-%b-%Y') END,
               CASE WHEN regexp_full_match(n, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(n, '%b %d, %Y') END,
               CASE WHEN regexp_full_match(n, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(n, '%B %d, %Y') END
           ) AS DATE) AS parsed_date
    FROM (SELECT raw,
                 CASE WHEN regexp_full_match(replace(raw, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                      THEN lpad(split_part(replace(raw, '/', '-'), '-', 1), 2, '0') || '-' ||
                           lpad(split_part(replace(raw, '/', '-'), '-', 2), 2, '0') || '-' ||
                           split_part(replace(raw, '/', '-'), '-', 3)
                      ELSE replace(raw, '/', '-') END AS n
          FROM document_service_dates
          WHERE raw NOT IN (SELECT token FROM missing_tokens))
),
claim_details AS (
    SELECT a.claim_id, a.diagnosis, s.parsed_date AS service_date, a.provider, 'USA' AS country
    FROM accepted_documents a LEFT JOIN service_date_parse s ON s.raw = a.service_text
    QUALIFY row_number() OVER (PARTITION BY a.claim_id ORDER BY a.received_at DESC, a.doc_path DESC) = 1
),
procedure_codes AS (
    SELECT claim_id, code ->> '$' AS procedure_code
    FROM (SELECT claim_id, unnest(CAST(json_extract(body, '$.Details.ProcedureCodes') AS JSON[])) AS code
          FROM accepted_documents
          WHERE json_type(body, '$.Details.ProcedureCodes') = 'ARRAY')
    WHERE json_type(code) = 'VARCHAR'
)
