-- Distinct source and medium pairs of leads and invoices with their reporting channel.
WITH lead_side AS (
    SELECT l.Marketing_Source, l.Marketing_Medium, count(*) AS n FROM crm_leads l GROUP BY ALL
), inv_side AS (
    SELECT marketing_source AS Marketing_Source, marketing_medium AS Marketing_Medium, count(*) AS n
    FROM invoice_lines GROUP BY ALL
), allp AS (
    SELECT Marketing_Source, Marketing_Medium FROM lead_side UNION SELECT Marketing_Source, Marketing_Medium FROM inv_side
), classified AS (
    SELECT a.Marketing_Source, a.Marketing_Medium,
        CASE WHEN lower(regexp_replace(a.Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'gupshup' THEN 'WhatsApp'
             WHEN lower(regexp_replace(a.Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('whatsapp', 'whtsapp')
                  AND NOT (lower(regexp_replace(a.Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'whatsapp'
                           AND lower(regexp_replace(a.Marketing_Medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'whatsapp')
                  THEN 'WhatsApp'
             WHEN lower(regexp_replace(a.Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('email', 'emailer', 'newsletter')
                  OR lower(regexp_replace(a.Marketing_Medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('email', 'emailer', 'newsletter')
                  THEN 'Email'
             WHEN lower(a.Marketing_Source) LIKE '%rcs%' OR lower(a.Marketing_Medium) LIKE '%rcs%' THEN 'RCS'
             WHEN lower(a.Marketing_Source) LIKE '%push%' THEN 'Push Notification' END AS channel
    FROM allp a
)
SELECT c.Marketing_Source, c.Marketing_Medium, c.channel, CAST(COALESCE(l.n, 0) AS BIGINT) AS lead_rows,
    CAST(COALESCE(i.n, 0) AS BIGINT) AS invoice_rows
FROM classified c
LEFT JOIN lead_side l ON c.Marketing_Source IS NOT DISTINCT FROM l.Marketing_Source
    AND c.Marketing_Medium IS NOT DISTINCT FROM l.Marketing_Medium
LEFT JOIN inv_side i ON c.Marketing_Source IS NOT DISTINCT FROM i.Marketing_Source
    AND c.Marketing_Medium IS NOT DISTINCT FROM i.Marketing_Medium
