-- Recent months by channel and brand: leads, quality, sales, and which sides are present.
WITH cutoff AS (
    SELECT CAST(date_trunc('month', current_date - INTERVAL 3 MONTH) AS DATE) AS c
), stacked AS (
    SELECT ev_month, ev_channel, lower(regexp_replace(Lead_Brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS t,
        count(DISTINCT Lead_Id) AS tl, 0 AS ts, CAST(0 AS DOUBLE) AS rev,
        count(DISTINCT CASE WHEN Lead_Status = 'Qualified' THEN Lead_Id END) AS q,
        count(DISTINCT CASE WHEN Lead_Status = 'Unqualified' THEN Lead_Id END) AS u, 1 AS has_l, 0 AS has_s
    FROM lead_events WHERE ev_channel IS NOT NULL AND ev_month >= (SELECT c FROM cutoff) GROUP BY ALL
    UNION ALL
    SELECT ev_month, ev_channel, lower(regexp_replace(Invoice_brand_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')),
        0, count(DISTINCT sk), sum(CAST(Invoice_billing_amount AS DOUBLE)), 0, 0, 0, 1
    FROM sale_events WHERE ev_channel IS NOT NULL AND Invoice_Date IS NOT NULL AND ev_month >= (SELECT c FROM cutoff)
    GROUP BY ALL
), g AS (
    SELECT ev_month, ev_channel, t, sum(tl) AS tl, sum(ts) AS ts, CAST(sum(rev) AS DOUBLE) AS rev, sum(q) AS q,
        sum(u) AS u, max(has_l) AS has_l, max(has_s) AS has_s
    FROM stacked GROUP BY ALL
)
SELECT ev_month AS Month, strftime(ev_month, '%b''%y') AS Month_Label, ev_channel AS Channel,
    array_to_string(list_transform(range(1, length(t) + 1), lambda i: CASE WHEN i = 1
        OR regexp_full_match(substr(t, i - 1, 1), '[\s\p{Z}!-&(-/:-@\[-`{-~]')
        THEN upper(substr(t, i, 1)) ELSE substr(t, i, 1) END), '') AS Brand,
    CASE WHEN has_l = 1 AND has_s = 1 THEN 'Current' WHEN has_l = 1 THEN 'Lead Only' ELSE 'Sale Only' END AS Brand_Type,
    CAST(tl AS BIGINT) AS Total_Lead, CAST(ts AS BIGINT) AS Total_Sale, rev AS Revenue,
    CAST(tl - q - u AS BIGINT) AS Open_Lead, CAST(q AS BIGINT) AS Qualified_Lead, CAST(u AS BIGINT) AS Unqualified_Lead
FROM g
