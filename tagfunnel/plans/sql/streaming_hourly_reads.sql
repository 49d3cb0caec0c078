-- standalone
-- Distinct messages and distinct read messages per hour of sending.
SELECT CAST(date_trunc('hour', SENT) AS TIMESTAMP) AS window_start, CAST(count(DISTINCT message_id) AS BIGINT) AS messages,
    CAST(count(DISTINCT CASE WHEN READ IS NOT NULL THEN message_id END) AS BIGINT) AS reads
FROM message_log GROUP BY 1
