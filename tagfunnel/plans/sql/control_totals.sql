-- Grand totals of the campaign aging table (fan-out rows included); NULLs when it is empty.
WITH lead_rows AS (
    SELECT c.Master_Campaign_Name, c.Sent_Date, c.Month, c.Business, c.Channel, l.Lead_Id,
        date_diff('day', c.Sent_Date, l.Lead_Date) AS lag
    FROM campaign_rollup c LEFT JOIN leads_clean l ON c.utm_key = l.utm_key
), sale_rows AS (
    SELECT c.Master_Campaign_Name, c.Sent_Date, c.Month, c.Business, c.Channel,
        i.Invoice_number || '_' || COALESCE(i.Invoice_model_number, 'NA') AS sk,
        i.Invoice_billing_amount AS amount, date_diff('day', c.Sent_Date, i.Invoice_Date) AS lag
    FROM campaign_rollup c LEFT JOIN invoices_clean i ON c.utm_key = i.utm_key
), buckets(lo, hi, b) AS (
    VALUES (-1000000000, -1, 'Pre-Campaign'), (0, 1, 'D0-D1'), (2, 7, 'D2-D7'), (8, 15, 'D8-D15'),
        (16, 30, 'D16-D30'), (31, 45, 'D31-D45'), (46, 60, 'D46-D60'), (61, 75, 'D61-D75'),
        (76, 90, 'D76-D90')
), l AS (
    SELECT Month, Business, Channel, Master_Campaign_Name, Sent_Date, COALESCE(k.b, 'D90+') AS b,
        count(DISTINCT Lead_Id) AS Lead
    FROM lead_rows LEFT JOIN buckets k ON lag BETWEEN k.lo AND k.hi GROUP BY ALL
), s AS (
    SELECT Month, Business, Channel, Master_Campaign_Name, Sent_Date, COALESCE(k.b, 'D90+') AS b,
        count(DISTINCT sk) AS Sale, sum(CAST(amount AS DOUBLE)) AS Revenue
    FROM sale_rows LEFT JOIN buckets k ON lag BETWEEN k.lo AND k.hi GROUP BY ALL
)
SELECT CAST(sum(COALESCE(l.Lead, 0)) AS BIGINT) AS total_lead,
    CAST(sum(COALESCE(s.Sale, 0)) AS BIGINT) AS total_sale,
    CAST(sum(COALESCE(s.Revenue, 0)) AS DOUBLE) AS total_revenue
FROM l FULL OUTER JOIN s
    ON l.Master_Campaign_Name = s.Master_Campaign_Name AND l.b = s.b AND l.Sent_Date = s.Sent_Date
