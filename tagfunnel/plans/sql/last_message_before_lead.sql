-- The latest message of the lead's campaign sent before the day after the lead's.
WITH messages AS ({{message_dedup}}), sent AS (
    SELECT lower(regexp_replace(UTM_Campaign_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS key, SENT,
        min(message_id) AS message_id, arg_min(struct_pack(c := Channel, t := Template_Name), message_id) AS rest
    FROM messages GROUP BY ALL
)
SELECT l.Lead_Id, l.utm_key, l.Lead_Date, s.message_id, s.rest.c AS Channel, s.rest.t AS Template_Name, s.SENT,
    CAST(date_diff('day', CAST(s.SENT AS DATE), l.Lead_Date) AS INTEGER) AS lag_days
FROM (SELECT *, CAST(Lead_Date AS TIMESTAMP) + INTERVAL 1 DAY AS next_day FROM leads_clean) l
ASOF LEFT JOIN sent s ON l.utm_key = s.key AND l.next_day > s.SENT
