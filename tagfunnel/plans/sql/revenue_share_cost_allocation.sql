-- Each month's whole send cost spread over reporting channels by invoice revenue share.
WITH per AS (
    SELECT ev_month, ev_channel, CAST(sum(CAST(Invoice_billing_amount AS DOUBLE)) AS DOUBLE) AS channel_revenue
    FROM sale_events WHERE ev_channel IS NOT NULL GROUP BY ALL
), mc AS (
    SELECT CAST(date_trunc('month', Sent_Date_clean) AS DATE) AS m, CAST(sum(CAST(Cost AS DOUBLE)) AS DOUBLE) AS month_cost
    FROM sends_clean WHERE Sent_Date_clean IS NOT NULL GROUP BY 1
), w AS (
    SELECT *, sum(channel_revenue) OVER (PARTITION BY ev_month) AS month_revenue FROM per
)
SELECT w.ev_month AS Month, w.ev_channel AS Channel, channel_revenue, month_revenue,
    channel_revenue / NULLIF(month_revenue, 0) AS revenue_share, mc.month_cost,
    channel_revenue / NULLIF(month_revenue, 0) * mc.month_cost AS allocated_cost
FROM w LEFT JOIN mc ON w.ev_month = mc.m
