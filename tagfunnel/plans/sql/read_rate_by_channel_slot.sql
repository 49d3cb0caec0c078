-- standalone
-- Messages sent and read by raw channel, weekday and hour.
SELECT Channel, CAST(dayofweek(SENT) + 1 AS INTEGER) AS Day_Number, CAST(hour(SENT) AS INTEGER) AS Hour,
    CAST(count(*) AS BIGINT) AS Sent_Count, CAST(count(READ) AS BIGINT) AS Read_Count,
    CAST(round(CAST(count(READ) AS DECIMAL(38, 10)) * 100 / count(*), 2) AS DOUBLE) AS Read_Percent
FROM message_log GROUP BY ALL
