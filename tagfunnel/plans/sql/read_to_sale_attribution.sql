-- Every line with every message its buyer had read by then; the last one is credited.
WITH messages AS ({{message_dedup}}), numbered AS (
    SELECT row_number() OVER () AS line, __inv_date AS day,
        regexp_replace(Lead_Number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS number,
        Invoice_number || '_' || COALESCE(Invoice_model_number, 'NA') AS sale,
        CASE WHEN regexp_full_match(__amt, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(__amt AS DOUBLE) END AS amount
    FROM invoice_typed
), credited AS (
    SELECT line, UTM_Campaign_Name AS tag FROM numbered
    JOIN recipient_leads r ON number = CAST(r.Lead_Id AS VARCHAR)
    JOIN messages m ON m.Recipient = r.Recipient AND CAST(m.READ AS DATE) <= day
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY m.READ DESC, m.message_id) = 1
)
SELECT lower(regexp_replace(tag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key, c.line IS NOT NULL AS read_before,
    count(*) AS line_count, count(DISTINCT sale) AS sales, COALESCE(sum(amount), 0) AS revenue
FROM numbered LEFT JOIN credited c USING (line) GROUP BY ALL
