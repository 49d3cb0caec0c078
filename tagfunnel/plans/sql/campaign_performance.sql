-- Per campaign key: volumes, cost, distinct leads, distinct unguarded sales, revenue, ROAS.
WITH lead_agg AS (
    SELECT utm_key, count(DISTINCT Lead_Id) AS Lead FROM leads_clean
    WHERE utm_key IS NOT NULL GROUP BY utm_key
), sale_agg AS (
    SELECT utm_key, count(DISTINCT Invoice_number || Invoice_model_number) AS Sale,
        CAST(sum(CAST(Invoice_billing_amount AS DOUBLE)) AS DOUBLE) AS Revenue
    FROM invoices_clean WHERE utm_key IS NOT NULL GROUP BY utm_key
)
SELECT r.Month, r.Business, r.Channel, r.Master_Campaign_Name, r.Sent_Date, r.Brand_Name,
    r.UTM_Campaign_Name, r.Sent, r.Delivered, r.Opened, r.Clicked, r.Cost,
    CAST(COALESCE(l.Lead, 0) AS BIGINT) AS Lead, CAST(COALESCE(s.Sale, 0) AS BIGINT) AS Sale,
    COALESCE(s.Revenue, 0.0) AS Revenue,
    COALESCE(s.Revenue, 0.0) / NULLIF(r.Cost, 0) AS ROAS
FROM campaign_rollup r
LEFT JOIN lead_agg l ON r.utm_key = l.utm_key
LEFT JOIN sale_agg s ON r.utm_key = s.utm_key
