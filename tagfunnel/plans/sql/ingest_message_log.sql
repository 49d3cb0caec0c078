-- standalone
-- The typed message log, every row as logged.
SELECT message_id, UTM_Campaign_Name, Recipient, Channel, Template_Name, Status, SENT, DELIVERED, READ, Logged_At
FROM message_log
