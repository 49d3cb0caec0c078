-- standalone
-- Per feed: rows, distinct rows, repeats and repeated first-column values.
SELECT 'campaign_sends' AS feed, CAST((SELECT count(*) FROM campaign_sends) AS BIGINT) AS row_count,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_sends)) AS BIGINT) AS distinct_rows,
    CAST((SELECT count(*) FROM campaign_sends) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_sends)) AS BIGINT) AS repeated_rows,
    CAST((SELECT count(*) FROM (SELECT Month FROM campaign_sends WHERE Month IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_first_values
UNION ALL
SELECT 'crm_leads', (SELECT count(*) FROM crm_leads), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_leads)),
    (SELECT count(*) FROM crm_leads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_leads)),
    (SELECT count(*) FROM (SELECT Lead_Id FROM crm_leads WHERE Lead_Id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)),
    (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)),
    (SELECT count(*) FROM (SELECT Lead_Number FROM invoice_lines WHERE Lead_Number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'message_log', (SELECT count(*) FROM message_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM message_log)),
    (SELECT count(*) FROM message_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM message_log)),
    (SELECT count(*) FROM (SELECT message_id FROM message_log WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
