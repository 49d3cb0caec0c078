-- standalone
-- Bare sale keys produced by two or more distinct (invoice, model) pairs.
WITH p AS (
    SELECT DISTINCT Invoice_number, Invoice_model_number, Invoice_number || Invoice_model_number AS bare_key,
        lower(regexp_replace(Final_UTM_Campaign, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k
    FROM invoice_lines WHERE Invoice_number IS NOT NULL AND Invoice_model_number IS NOT NULL
)
SELECT bare_key, CAST(count(DISTINCT (Invoice_number, Invoice_model_number)) AS BIGINT) AS pair_count,
    CAST(count(DISTINCT k) AS BIGINT) AS utm_keys
FROM p GROUP BY bare_key HAVING count(DISTINCT (Invoice_number, Invoice_model_number)) >= 2
