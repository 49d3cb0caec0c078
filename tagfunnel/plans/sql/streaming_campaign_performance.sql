-- The streams, once all leads and lines have arrived, equal the campaign performance table.
{{campaign_performance}}
