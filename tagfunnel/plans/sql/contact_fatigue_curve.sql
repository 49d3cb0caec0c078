-- Each message with the others its recipient got in the seven days before, counted pair by pair.
WITH once AS (
    SELECT message_id, Recipient, SENT, READ FROM ({{message_dedup}}) WHERE Recipient IS NOT NULL
), counted AS (
    SELECT m.message_id, any_value(m.READ) AS READ, count(o.message_id) AS recent_messages
    FROM once m LEFT JOIN once o
        ON o.Recipient = m.Recipient AND o.SENT < m.SENT AND o.SENT >= m.SENT - INTERVAL 7 DAY
    GROUP BY m.message_id
)
SELECT recent_messages, count(*) AS messages, count(READ) AS reads, count(READ) / count(*) AS read_share
FROM counted GROUP BY recent_messages
