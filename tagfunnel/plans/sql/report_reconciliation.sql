-- Totals of leads, sales and revenue of the five reports that carry them.
WITH perf AS ({{campaign_performance}}),
aging AS ({{campaign_aging}}),
kpis AS ({{monthly_channel_kpis}}),
maging AS ({{monthly_aging}}),
fin AS ({{monthly_financial_summary}})
SELECT 'campaign_performance' AS report_name, CAST(sum(Lead) AS DOUBLE) AS total_lead,
    CAST(sum(Sale) AS DOUBLE) AS total_sale, CAST(sum(CAST(Revenue AS DOUBLE)) AS DOUBLE) AS total_revenue
FROM perf
UNION ALL SELECT 'campaign_aging', CAST(sum(Lead) AS DOUBLE), CAST(sum(Sale) AS DOUBLE),
    CAST(sum(CAST(Revenue AS DOUBLE)) AS DOUBLE) FROM aging
UNION ALL SELECT 'monthly_channel_kpis', CAST(sum(Lead) AS DOUBLE), CAST(sum(Sale) AS DOUBLE),
    CAST(sum(CAST(Revenue AS DOUBLE)) AS DOUBLE) FROM kpis
UNION ALL SELECT 'monthly_aging', CAST(sum(Lead) AS DOUBLE), CAST(sum(Sale) AS DOUBLE),
    CAST(sum(CAST(Revenue AS DOUBLE)) AS DOUBLE) FROM maging
UNION ALL SELECT 'monthly_financial_summary',
    CAST(sum(CAST(Total_Value AS DOUBLE)) FILTER (WHERE Metric = 'Lead') AS DOUBLE),
    CAST(sum(CAST(Total_Value AS DOUBLE)) FILTER (WHERE Metric = 'Sale') AS DOUBLE),
    CAST(sum(CAST(Total_Value AS DOUBLE)) FILTER (WHERE Metric = 'Revenue') AS DOUBLE) FROM fin
