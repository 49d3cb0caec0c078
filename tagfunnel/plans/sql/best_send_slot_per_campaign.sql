-- standalone
-- Best slot per key among slots with at least 100 messages.
WITH cells AS (
    SELECT lower(regexp_replace(UTM_Campaign_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
        CAST(dayofweek(SENT) + 1 AS INTEGER) AS Day_Number, CAST(hour(SENT) AS INTEGER) AS Hour,
        CAST(count(*) AS BIGINT) AS Sent_Count, CAST(count(READ) AS BIGINT) AS Read_Count
    FROM message_log WHERE UTM_Campaign_Name IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, Read_Count / Sent_Count AS read_share,
        row_number() OVER (PARTITION BY utm_key ORDER BY Read_Count / Sent_Count DESC, Sent_Count DESC,
                           Day_Number, Hour) AS rn
    FROM cells WHERE Sent_Count >= 100
)
SELECT utm_key, Day_Number, Hour, Sent_Count, Read_Count, read_share FROM ranked WHERE rn = 1
