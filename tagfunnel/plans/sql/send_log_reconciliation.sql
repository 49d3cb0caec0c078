-- Per key and day: sheet rows and volume against distinct messages logged, delivered and read.
WITH sheet AS (
    SELECT utm_key, Sent_Date_clean AS day, count(*) AS sheet_rows, sum(Sent) AS sheet_sent
    FROM sends_clean WHERE utm_key IS NOT NULL AND Sent_Date_clean IS NOT NULL GROUP BY ALL
), log AS (
    SELECT lower(regexp_replace(UTM_Campaign_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
        CAST(SENT AS DATE) AS day, count(DISTINCT message_id) AS logged,
        count(DISTINCT CASE WHEN DELIVERED IS NOT NULL THEN message_id END) AS delivered,
        count(DISTINCT CASE WHEN READ IS NOT NULL THEN message_id END) AS "read"
    FROM message_log WHERE UTM_Campaign_Name IS NOT NULL GROUP BY ALL
)
SELECT COALESCE(s.utm_key, l.utm_key) AS utm_key, COALESCE(s.day, l.day) AS day,
    CAST(COALESCE(s.sheet_rows, 0) AS BIGINT) AS sheet_rows,
    CAST(CASE WHEN s.sheet_rows IS NULL THEN 0 ELSE s.sheet_sent END AS BIGINT) AS sheet_sent,
    CAST(COALESCE(l.logged, 0) AS BIGINT) AS logged, CAST(COALESCE(l.delivered, 0) AS BIGINT) AS delivered,
    CAST(COALESCE(l."read", 0) AS BIGINT) AS "read"
FROM sheet s FULL OUTER JOIN log l ON s.utm_key = l.utm_key AND s.day = l.day
