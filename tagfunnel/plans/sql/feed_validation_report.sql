-- Rows, NULLs and values the cleaning turns into NULL, per parsed feed column.
WITH s AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE Sent_Date IS NULL) AS n1,
        count(*) FILTER (WHERE Sent_Date IS NOT NULL AND NOT (regexp_full_match(Sent_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(Sent_Date, '%Y-%m-%d') IS NOT NULL)) AS b1,
        count(*) FILTER (WHERE Spend IS NULL) AS n2,
        count(*) FILTER (WHERE Spend IS NOT NULL AND NOT regexp_full_match(regexp_replace(Spend, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
            '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS b2,
        count(*) FILTER (WHERE UTM_Campaign_Name IS NULL) AS n3,
        count(*) FILTER (WHERE regexp_replace(UTM_Campaign_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS b3
    FROM campaign_sends
), l AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE Lead_Created_At IS NULL) AS n1,
        count(*) FILTER (WHERE Lead_Created_At IS NOT NULL AND Lead_Date IS NULL) AS b1,
        count(*) FILTER (WHERE Close_Date IS NULL) AS n2,
        count(*) FILTER (WHERE Close_Date IS NOT NULL AND Invoice_Date_clean IS NULL) AS b2,
        count(*) FILTER (WHERE Final_UTM_Campaign IS NULL) AS n3,
        count(*) FILTER (WHERE utm_key = '') AS b3
    FROM leads_clean
), i AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE created IS NULL) AS n1,
        count(*) FILTER (WHERE created IS NOT NULL AND NOT (regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(created, '%Y-%m-%d') IS NOT NULL)) AS b1,
        count(*) FILTER (WHERE Date_of_invoice IS NULL) AS n2,
        count(*) FILTER (WHERE Date_of_invoice IS NOT NULL AND __inv_date IS NULL) AS b2,
        count(*) FILTER (WHERE Invoice_billing_amount IS NULL) AS n3,
        count(*) FILTER (WHERE Invoice_billing_amount IS NOT NULL AND NOT regexp_full_match(__amt,
            '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS b3,
        count(*) FILTER (WHERE Final_UTM_Campaign IS NULL) AS n4,
        count(*) FILTER (WHERE regexp_replace(Final_UTM_Campaign, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS b4
    FROM (SELECT *, COALESCE(
            CASE WHEN regexp_full_match(__di, '([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.[0-9]{1,9})?)?)?')
                  AND COALESCE(TRY_CAST(regexp_extract(__di, '[ T]([0-9]{1,2}):', 1) AS INTEGER), 0) <= 23
                  AND COALESCE(TRY_CAST(regexp_extract(__di, ':([0-9]{2})', 1) AS INTEGER), 0) <= 59
                  AND COALESCE(TRY_CAST(regexp_extract(__di, ':[0-9]{2}:([0-9]{2})', 1) AS INTEGER), 0) <= 59
                 THEN CAST(try_strptime(regexp_extract(__di, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(Date_of_invoice, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(Date_of_invoice, '%d-%m-%Y') AS DATE) END) AS __inv_date
        FROM invoice_raw)
)
SELECT k.feed, k.column_name, CAST(v.n AS BIGINT) AS row_count, CAST(v.nn AS BIGINT) AS null_count,
    CAST(v.bb AS BIGINT) AS bad_count
FROM (VALUES
    ('campaign_sends', 'Sent_Date'), ('campaign_sends', 'Spend'), ('campaign_sends', 'UTM_Campaign_Name'),
    ('crm_leads', 'Lead_Created_At'), ('crm_leads', 'Close_Date'), ('crm_leads', 'Final_UTM_Campaign'),
    ('invoice_lines', 'created'), ('invoice_lines', 'Date_of_invoice'), ('invoice_lines', 'Invoice_billing_amount'),
    ('invoice_lines', 'Final_UTM_Campaign')) AS k(feed, column_name)
JOIN (
    SELECT 'campaign_sends' AS f, 'Sent_Date' AS c, n, n1 AS nn, b1 AS bb FROM s
    UNION ALL SELECT 'campaign_sends', 'Spend', n, n2, b2 FROM s
    UNION ALL SELECT 'campaign_sends', 'UTM_Campaign_Name', n, n3, b3 FROM s
    UNION ALL SELECT 'crm_leads', 'Lead_Created_At', n, n1, b1 FROM l
    UNION ALL SELECT 'crm_leads', 'Close_Date', n, n2, b2 FROM l
    UNION ALL SELECT 'crm_leads', 'Final_UTM_Campaign', n, n3, b3 FROM l
    UNION ALL SELECT 'invoice_lines', 'created', n, n1, b1 FROM i
    UNION ALL SELECT 'invoice_lines', 'Date_of_invoice', n, n2, b2 FROM i
    UNION ALL SELECT 'invoice_lines', 'Invoice_billing_amount', n, n3, b3 FROM i
    UNION ALL SELECT 'invoice_lines', 'Final_UTM_Campaign', n, n4, b4 FROM i
) v ON k.feed = v.f AND k.column_name = v.c
