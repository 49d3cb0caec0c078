-- standalone
-- The stream, once the whole log has arrived, equals the weekday-and-hour read rate.
{{send_time_read_rate}}
