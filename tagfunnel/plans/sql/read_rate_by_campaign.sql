-- standalone
-- Per normalised campaign key: sent, delivered, read, read share and sending span.
SELECT lower(regexp_replace(UTM_Campaign_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
    CAST(count(*) AS BIGINT) AS Sent_Count, CAST(count(DELIVERED) AS BIGINT) AS Delivered_Count,
    CAST(count(READ) AS BIGINT) AS Read_Count,
    CAST(round(CAST(count(READ) AS DECIMAL(38, 10)) * 100 / count(*), 2) AS DOUBLE) AS Read_Percent,
    min(SENT) AS first_sent, max(SENT) AS last_sent
FROM message_log GROUP BY 1
