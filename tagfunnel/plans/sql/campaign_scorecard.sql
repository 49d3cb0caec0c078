-- Ten metrics per master: leads and cost of the performance table, sales in and after the send month.
WITH lead_agg AS (
    SELECT utm_key, count(DISTINCT Lead_Id) AS Lead FROM leads_clean WHERE utm_key IS NOT NULL GROUP BY 1
), perf AS (
    SELECT r.Master_Campaign_Name, r.Cost, COALESCE(l.Lead, 0) AS Lead
    FROM campaign_rollup r LEFT JOIN lead_agg l ON r.utm_key = l.utm_key
), totals AS (
    SELECT Master_Campaign_Name AS m, CAST(sum(Lead) AS DOUBLE) AS L,
        CAST(sum(CAST(Cost AS DOUBLE)) AS DOUBLE) AS C
    FROM perf GROUP BY 1
), lines AS (
    SELECT r.Master_Campaign_Name AS m, i.Invoice_billing_amount AS amount,
        i.Invoice_number || '_' || COALESCE(i.Invoice_model_number, 'NA') AS sk,
        CASE WHEN i.Invoice_Date <= last_day(r.Sent_Date) THEN 'Current'
             WHEN i.Invoice_Date > last_day(r.Sent_Date) THEN 'Rolling' END AS p
    FROM invoices_clean i JOIN campaign_rollup r ON i.utm_key = r.utm_key
), sales AS (
    SELECT m, count(DISTINCT CASE WHEN p = 'Current' THEN sk END) AS CS,
        count(DISTINCT CASE WHEN p = 'Rolling' THEN sk END) AS RS,
        CAST(sum(CASE WHEN p = 'Current' THEN CAST(amount AS DOUBLE) END) AS DOUBLE) AS CR,
        CAST(sum(CASE WHEN p = 'Rolling' THEN CAST(amount AS DOUBLE) END) AS DOUBLE) AS RR
    FROM lines WHERE m IS NOT NULL GROUP BY m
), b AS (
    SELECT t.m, t.L, t.C, CAST(COALESCE(s.CS, 0) AS DOUBLE) AS CS, CAST(COALESCE(s.RS, 0) AS DOUBLE) AS RS,
        COALESCE(s.CR, 0.0) AS CR, COALESCE(s.RR, 0.0) AS RR
    FROM totals t LEFT JOIN sales s ON t.m = s.m
)
SELECT b.m AS Master_Campaign_Name, CAST(v.o AS INTEGER) AS Metric_Order, v.metric AS Metric,
    CAST(v.cur AS DOUBLE) AS Current_Value, CAST(v.rol AS DOUBLE) AS Rolling_Value,
    CAST(v.del AS DOUBLE) AS Delta_Value, CAST(v.tot AS DOUBLE) AS Total_Value
FROM b, LATERAL (VALUES
    (1, 'Lead', NULLIF(b.L, 0), NULL, NULL, b.L),
    (2, 'Cost', NULLIF(b.C, 0), NULL, NULL, b.C),
    (3, 'Sale', NULLIF(b.CS, 0), NULLIF(b.RS, 0), NULLIF(b.RS, 0), b.CS + b.RS),
    (4, 'Revenue', NULLIF(b.CR, 0), NULLIF(b.RR, 0), NULLIF(b.RR, 0), b.CR + b.RR),
    (5, 'Current L2S', b.CS / NULLIF(b.L, 0), NULL, NULL, b.CS / NULLIF(b.L, 0)),
    (6, 'Rolling L2S', NULL, CASE WHEN b.RS > 0 THEN b.RS / NULLIF(b.L, 0) END, NULL, (b.CS + b.RS) / NULLIF(b.L, 0)),
    (7, 'ROAS', b.CR / NULLIF(b.C, 0), CASE WHEN b.RR > 0 THEN b.RR / NULLIF(b.C, 0) END,
        CASE WHEN b.RR > 0 THEN b.RR / NULLIF(b.C, 0) END, (b.CR + b.RR) / NULLIF(b.C, 0)),
    (8, 'AOV', b.CR / NULLIF(b.CS, 0), CASE WHEN b.RS > 0 THEN b.RR / NULLIF(b.RS, 0) END,
        CASE WHEN b.RS > 0 THEN b.RR / NULLIF(b.RS, 0) END, (b.CR + b.RR) / NULLIF(b.CS + b.RS, 0)),
    (9, 'CPL', b.C / NULLIF(b.L, 0), NULL, NULL, b.C / NULLIF(b.L, 0)),
    (10, 'CPS', b.C / NULLIF(b.CS, 0), NULL, NULL, b.C / NULLIF(b.CS, 0))
) AS v(o, metric, cur, rol, del, tot)
