-- Brute force: every dated lead paired with every dated line of its key, then counted.
WITH pairs AS (
    SELECT l.utm_key, l.Lead_Id,
        i.Invoice_number || '_' || COALESCE(i.Invoice_model_number, 'NA') AS sk,
        greatest(date_diff('day', l.Lead_Date, i.Invoice_Date), 1) AS lag
    FROM leads_clean l JOIN invoices_clean i ON l.utm_key = i.utm_key
    WHERE l.Lead_Date IS NOT NULL AND i.Invoice_Date IS NOT NULL
), named AS (
    SELECT p.*, r.Master_Campaign_Name AS m FROM pairs p LEFT JOIN campaign_rollup r ON p.utm_key = r.utm_key
), conv AS (
    SELECT m, lag, count(DISTINCT sk) AS conversions FROM named GROUP BY m, lag
), den AS (
    SELECT r.Master_Campaign_Name AS m, count(DISTINCT l.Lead_Id) AS n
    FROM leads_clean l JOIN campaign_rollup r ON l.utm_key = r.utm_key
    WHERE l.Lead_Date IS NOT NULL AND r.Master_Campaign_Name IS NOT NULL GROUP BY 1
), cum AS (
    SELECT m, lag, conversions, sum(conversions) OVER (PARTITION BY m ORDER BY lag) AS cumulative FROM conv
)
SELECT c.m AS Master_Campaign_Name, CAST(c.lag AS INTEGER) AS conversion_days,
    CAST(c.conversions AS BIGINT) AS conversions, CAST(c.cumulative AS BIGINT) AS cumulative_conversions,
    c.cumulative / NULLIF(d.n, 0) AS cumulative_conversion_pct
FROM cum c LEFT JOIN den d ON c.m = d.m
ORDER BY c.m NULLS FIRST, c.lag
