-- standalone
-- The stream, once the whole log has arrived, keeps the first logged copy of each message.
{{message_dedup}}
