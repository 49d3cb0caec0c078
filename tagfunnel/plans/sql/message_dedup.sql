-- standalone
-- First logged copy of each message.
SELECT message_id, UTM_Campaign_Name, Recipient, Channel, Template_Name, Status, SENT, DELIVERED, READ, Logged_At
FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY Logged_At, SENT NULLS LAST, DELIVERED NULLS LAST,
        READ NULLS LAST, Status NULLS LAST, Template_Name NULLS LAST, Recipient NULLS LAST,
        UTM_Campaign_Name NULLS LAST, Channel NULLS LAST) AS rn
    FROM message_log
) WHERE rn = 1
