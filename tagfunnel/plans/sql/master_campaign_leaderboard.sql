-- Top 20 masters by revenue, ties by name.
WITH lead_agg AS (
    SELECT utm_key, count(DISTINCT Lead_Id) AS Lead FROM leads_clean WHERE utm_key IS NOT NULL GROUP BY 1
), sale_agg AS (
    SELECT utm_key, count(DISTINCT Invoice_number || Invoice_model_number) AS Sale,
        CAST(sum(CAST(Invoice_billing_amount AS DOUBLE)) AS DOUBLE) AS Revenue
    FROM invoices_clean WHERE utm_key IS NOT NULL GROUP BY 1
), perf AS (
    SELECT r.Master_Campaign_Name, r.Cost, COALESCE(l.Lead, 0) AS Lead, COALESCE(s.Sale, 0) AS Sale,
        COALESCE(s.Revenue, 0.0) AS Revenue
    FROM campaign_rollup r LEFT JOIN lead_agg l ON r.utm_key = l.utm_key LEFT JOIN sale_agg s ON r.utm_key = s.utm_key
), m AS (
    SELECT Master_Campaign_Name, count(*) AS keys, sum(Lead) AS Lead, sum(Sale) AS Sale,
        CAST(sum(CAST(Revenue AS DOUBLE)) AS DOUBLE) AS Revenue,
        CAST(sum(CAST(Cost AS DOUBLE)) AS DOUBLE) AS Cost
    FROM perf WHERE Master_Campaign_Name IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY Revenue DESC, Master_Campaign_Name) AS rnk FROM m
)
SELECT CAST(rnk AS INTEGER) AS rank, Master_Campaign_Name, CAST(keys AS BIGINT) AS keys,
    CAST(Lead AS BIGINT) AS Lead, CAST(Sale AS BIGINT) AS Sale, Revenue, Cost, Revenue / NULLIF(Cost, 0) AS ROAS
FROM ranked WHERE rnk <= 20
