-- The stream, once the whole log has arrived, equals the comparison over the log as a table.
{{send_log_reconciliation}}
