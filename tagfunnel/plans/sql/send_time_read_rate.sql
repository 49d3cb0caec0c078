-- standalone
-- Messages sent and read by weekday and hour of sending, read share rounded half up.
WITH c AS (
    SELECT CAST(dayofweek(SENT) + 1 AS INTEGER) AS Day_Number, CAST(hour(SENT) AS INTEGER) AS Hour,
        count(*) AS n, count(READ) AS r
    FROM message_log GROUP BY ALL
)
SELECT dayname(make_date(2024, 1, 6 + Day_Number)) AS Day, Day_Number, Hour,
    CASE WHEN Hour % 12 = 0 THEN 12 ELSE Hour % 12 END || CASE WHEN Hour < 12 THEN ' AM' ELSE ' PM' END AS Hour_Label,
    CASE WHEN Hour BETWEEN 4 AND 7 THEN 'Early Morning' WHEN Hour BETWEEN 8 AND 11 THEN 'Morning'
         WHEN Hour BETWEEN 12 AND 15 THEN 'Afternoon' WHEN Hour BETWEEN 16 AND 19 THEN 'Evening'
         WHEN Hour BETWEEN 20 AND 23 THEN 'Night' ELSE 'Late Night' END AS Time_Bucket,
    CAST(CASE WHEN Hour BETWEEN 4 AND 7 THEN 1 WHEN Hour BETWEEN 8 AND 11 THEN 2 WHEN Hour BETWEEN 12 AND 15 THEN 3
         WHEN Hour BETWEEN 16 AND 19 THEN 4 WHEN Hour BETWEEN 20 AND 23 THEN 5 ELSE 6 END AS INTEGER) AS Time_Order,
    CAST(n AS BIGINT) AS Sent_Count, CAST(r AS BIGINT) AS Read_Count,
    CAST(round(CAST(r AS DECIMAL(38, 10)) * 100 / n, 2) AS DOUBLE) AS Read_Percent
FROM c ORDER BY Day_Number, Time_Order, Hour
