-- Every lead row with its key's campaign, or unattributed.
SELECT l.Lead_Id, l.utm_key, l.Lead_Date, r.Master_Campaign_Name, r.UTM_Campaign_Name, r.Channel,
    r.Sent_Date, r.utm_key IS NOT NULL AS attributed,
    CAST(date_diff('day', r.Sent_Date, l.Lead_Date) AS INTEGER) AS lag_days
FROM leads_clean l LEFT JOIN (SELECT * FROM campaign_rollup WHERE utm_key IS NOT NULL) r ON l.utm_key = r.utm_key
