-- standalone
-- Read count, mean and lower median read delay in seconds by hour of sending.
WITH d AS (
    SELECT CAST(hour(SENT) AS INTEGER) AS Hour, date_diff('microsecond', SENT, READ) AS us
    FROM message_log WHERE READ IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY Hour ORDER BY us) AS pos, count(*) OVER (PARTITION BY Hour) AS n FROM d
)
SELECT Hour, CAST(count(*) AS BIGINT) AS Read_Count, CAST(sum(CAST(us AS HUGEINT)) AS DOUBLE) / count(*) / 1e6 AS mean_delay_s,
    max(CASE WHEN pos = CAST(ceil(n / 2) AS BIGINT) THEN us END) / 1e6 AS median_delay_s
FROM r GROUP BY Hour
