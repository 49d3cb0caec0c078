-- standalone
-- Raw tag spellings per feed with their key, row counts and spellings per key.
WITH tags AS (
    SELECT 'campaign_sends' AS feed, UTM_Campaign_Name AS raw_tag FROM campaign_sends
    UNION ALL SELECT 'crm_leads', Final_UTM_Campaign FROM crm_leads
    UNION ALL SELECT 'invoice_lines', Final_UTM_Campaign FROM invoice_lines
), per AS (
    SELECT feed, raw_tag, lower(regexp_replace(raw_tag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
        count(*) AS row_count FROM tags GROUP BY feed, raw_tag
), sp AS (
    SELECT utm_key, count(DISTINCT raw_tag) AS key_spellings FROM per WHERE raw_tag IS NOT NULL GROUP BY 1
)
SELECT per.feed, per.raw_tag, per.utm_key, CAST(per.row_count AS BIGINT) AS row_count,
    CAST(sp.key_spellings AS BIGINT) AS key_spellings
FROM per LEFT JOIN sp ON per.utm_key = sp.utm_key
