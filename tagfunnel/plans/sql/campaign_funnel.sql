-- Six stages per row of the performance table, NULL values kept.
WITH lead_agg AS (
    SELECT utm_key, count(DISTINCT Lead_Id) AS Lead FROM leads_clean
    WHERE utm_key IS NOT NULL GROUP BY utm_key
), sale_agg AS (
    SELECT utm_key, count(DISTINCT Invoice_number || Invoice_model_number) AS Sale
    FROM invoices_clean WHERE utm_key IS NOT NULL GROUP BY utm_key
), perf AS (
    SELECT r.*, COALESCE(l.Lead, 0) AS Lead, COALESCE(s.Sale, 0) AS Sale
    FROM campaign_rollup r
    LEFT JOIN lead_agg l ON r.utm_key = l.utm_key
    LEFT JOIN sale_agg s ON r.utm_key = s.utm_key
)
SELECT Month, Business, Channel, Master_Campaign_Name, Sent_Date, st.Stage,
    CAST(st.Value AS BIGINT) AS Value, CAST(st.Stage_Order AS INTEGER) AS Stage_Order
FROM perf, LATERAL (VALUES ('Sent', Sent, 1), ('Delivered', Delivered, 2), ('Opened', Opened, 3),
    ('Clicked', Clicked, 4), ('Lead', Lead, 5), ('Sale', Sale, 6)) AS st(Stage, Value, Stage_Order)
