-- Four metrics per month and channel with invoice lines; cost spread by revenue share.
WITH bt AS (
    SELECT ev_month, ev_channel, conversion_type_new AS t, count(DISTINCT sk) AS S,
        sum(CAST(Invoice_billing_amount AS DOUBLE)) AS R
    FROM sale_events WHERE ev_channel IS NOT NULL GROUP BY ALL
), g AS (
    SELECT ev_month, ev_channel,
        CAST(sum(CASE WHEN t = 'Current' THEN S ELSE 0 END) AS DOUBLE) AS CS,
        CAST(sum(CASE WHEN t = 'Rolling' THEN S ELSE 0 END) AS DOUBLE) AS RS,
        CAST(sum(CASE WHEN t = 'Current' THEN R ELSE 0 END) AS DOUBLE) AS CR,
        CAST(sum(CASE WHEN t = 'Rolling' THEN R ELSE 0 END) AS DOUBLE) AS RR,
        sum(R) AS TR
    FROM bt GROUP BY ALL
), lc AS (
    SELECT ev_month, ev_channel, count(DISTINCT Lead_Id) AS n FROM lead_events WHERE ev_channel IS NOT NULL GROUP BY ALL
), mc AS (
    SELECT CAST(date_trunc('month', Sent_Date_clean) AS DATE) AS m, CAST(sum(CAST(Cost AS DOUBLE)) AS DOUBLE) AS c
    FROM sends_clean WHERE Sent_Date_clean IS NOT NULL GROUP BY 1
), x AS (
    SELECT g.*, CAST(COALESCE(lc.n, 0) AS DOUBLE) AS L,
        TR / NULLIF(sum(TR) OVER (PARTITION BY g.ev_month), 0) * mc.c AS C
    FROM g LEFT JOIN lc ON g.ev_month = lc.ev_month AND g.ev_channel = lc.ev_channel
    LEFT JOIN mc ON g.ev_month = mc.m
)
SELECT ev_month AS Month, ev_channel AS Channel, CAST(v.o AS INTEGER) AS metric_order, v.metric AS Metric,
    CAST(v.cur AS DOUBLE) AS Current_Value, CAST(v.rol AS DOUBLE) AS Rolling_Value, CAST(v.tot AS DOUBLE) AS Total_Value
FROM x, LATERAL (VALUES (1, 'Lead', L, NULL, L), (2, 'Cost', C, NULL, C), (3, 'Sale', CS, RS, CS + RS),
    (4, 'Revenue', CR, RR, CR + RR)) AS v(o, metric, cur, rol, tot)
ORDER BY Month NULLS FIRST, Channel, metric_order
