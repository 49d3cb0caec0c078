-- standalone
-- Distinct raw brands with display form, grouping key and row counts over three feeds.
WITH raw AS (
    SELECT Brand_Name AS raw_brand FROM campaign_sends
    UNION ALL SELECT Lead_Brand FROM crm_leads
    UNION ALL SELECT Invoice_brand_name FROM invoice_lines
), c AS (
    SELECT raw_brand, lower(regexp_replace(raw_brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS t, count(*) AS n
    FROM raw WHERE raw_brand IS NOT NULL GROUP BY 1
)
SELECT raw_brand,
    array_to_string(list_transform(range(1, length(t) + 1), lambda i: CASE WHEN i = 1
        OR regexp_full_match(substr(t, i - 1, 1), '[\s\p{Z}!-&(-/:-@\[-`{-~]')
        THEN upper(substr(t, i, 1)) ELSE substr(t, i, 1) END), '') AS brand,
    t AS brand_key, CAST(n AS BIGINT) AS row_count
FROM c
