-- Lines per campaign key, linked to a lead by Lead_Number, and to a lead exported with the same key.
WITH lines AS (
    SELECT lower(regexp_replace(Final_UTM_Campaign, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
        TRY_CAST(regexp_replace(Lead_Number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS BIGINT) AS lead,
        CASE WHEN regexp_full_match(regexp_replace(Invoice_billing_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                    '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(Invoice_billing_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS amount
    FROM invoice_lines
), flagged AS (
    SELECT l.*, l.lead IN (SELECT Lead_Id FROM leads_clean) AS linked,
        EXISTS (SELECT 1 FROM leads_clean c WHERE c.Lead_Id = l.lead AND c.utm_key = l.utm_key) AS same
    FROM lines l
)
SELECT utm_key, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE linked) AS BIGINT) AS linked_lines,
    CAST(count(*) FILTER (WHERE same) AS BIGINT) AS same_key_lines,
    CAST(sum(CAST(amount AS DOUBLE)) AS DOUBLE) AS revenue,
    CAST(sum(CAST(amount AS DOUBLE)) FILTER (WHERE linked) AS DOUBLE) AS linked_revenue,
    CAST(sum(CAST(amount AS DOUBLE)) FILTER (WHERE same) AS DOUBLE) AS same_key_revenue
FROM flagged GROUP BY utm_key
