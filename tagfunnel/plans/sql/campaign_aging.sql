-- Leads and sales by days since a campaign's first send, merged on master, bucket and day.
WITH lead_rows AS (
    SELECT c.Month, c.Business, c.Channel, c.Master_Campaign_Name, c.Sent_Date, l.Lead_Id,
        date_diff('day', c.Sent_Date, l.Lead_Date) AS lag
    FROM campaign_rollup c LEFT JOIN leads_clean l ON c.utm_key = l.utm_key
), sale_rows AS (
    SELECT c.Month, c.Business, c.Channel, c.Master_Campaign_Name, c.Sent_Date,
        i.Invoice_number || '_' || COALESCE(i.Invoice_model_number, 'NA') AS sk,
        i.Invoice_billing_amount AS amount,
        date_diff('day', c.Sent_Date, i.Invoice_Date) AS lag
    FROM campaign_rollup c LEFT JOIN invoices_clean i ON c.utm_key = i.utm_key
), bucketed_l AS (
    SELECT *, CASE WHEN lag IS NULL THEN 'D90+' WHEN lag < 0 THEN 'Pre-Campaign'
        WHEN lag <= 1 THEN 'D0-D1' WHEN lag <= 7 THEN 'D2-D7' WHEN lag <= 15 THEN 'D8-D15'
        WHEN lag <= 30 THEN 'D16-D30' WHEN lag <= 45 THEN 'D31-D45' WHEN lag <= 60 THEN 'D46-D60'
        WHEN lag <= 75 THEN 'D61-D75' WHEN lag <= 90 THEN 'D76-D90' ELSE 'D90+' END AS b,
        CASE WHEN lag IS NULL THEN 9 WHEN lag < 0 THEN 0 WHEN lag <= 1 THEN 1 WHEN lag <= 7 THEN 2
        WHEN lag <= 15 THEN 3 WHEN lag <= 30 THEN 4 WHEN lag <= 45 THEN 5 WHEN lag <= 60 THEN 6
        WHEN lag <= 75 THEN 7 WHEN lag <= 90 THEN 8 ELSE 9 END AS o
    FROM lead_rows
), bucketed_s AS (
    SELECT *, CASE WHEN lag IS NULL THEN 'D90+' WHEN lag < 0 THEN 'Pre-Campaign'
        WHEN lag <= 1 THEN 'D0-D1' WHEN lag <= 7 THEN 'D2-D7' WHEN lag <= 15 THEN 'D8-D15'
        WHEN lag <= 30 THEN 'D16-D30' WHEN lag <= 45 THEN 'D31-D45' WHEN lag <= 60 THEN 'D46-D60'
        WHEN lag <= 75 THEN 'D61-D75' WHEN lag <= 90 THEN 'D76-D90' ELSE 'D90+' END AS b,
        CASE WHEN lag IS NULL THEN 9 WHEN lag < 0 THEN 0 WHEN lag <= 1 THEN 1 WHEN lag <= 7 THEN 2
        WHEN lag <= 15 THEN 3 WHEN lag <= 30 THEN 4 WHEN lag <= 45 THEN 5 WHEN lag <= 60 THEN 6
        WHEN lag <= 75 THEN 7 WHEN lag <= 90 THEN 8 ELSE 9 END AS o
    FROM sale_rows
), l AS (
    SELECT Month, Business, Channel, Master_Campaign_Name, Sent_Date, b, o, count(DISTINCT Lead_Id) AS Lead
    FROM bucketed_l GROUP BY ALL
), s AS (
    SELECT Month, Business, Channel, Master_Campaign_Name, Sent_Date, b, o, count(DISTINCT sk) AS Sale,
        CAST(sum(CAST(amount AS DOUBLE)) AS DOUBLE) AS Revenue
    FROM bucketed_s GROUP BY ALL
)
SELECT COALESCE(l.Month, s.Month) AS Month, COALESCE(l.Business, s.Business) AS Business,
    COALESCE(l.Channel, s.Channel) AS Channel,
    COALESCE(l.Master_Campaign_Name, s.Master_Campaign_Name) AS Master_Campaign_Name,
    COALESCE(l.Sent_Date, s.Sent_Date) AS Sent_Date, COALESCE(l.b, s.b) AS Aging_Bucket,
    CAST(COALESCE(l.o, s.o) AS INTEGER) AS Bucket_Order,
    CAST(COALESCE(l.Lead, 0) AS BIGINT) AS Lead, CAST(COALESCE(s.Sale, 0) AS BIGINT) AS Sale,
    COALESCE(s.Revenue, 0.0) AS Revenue,
    COALESCE(s.Sale, 0) / NULLIF(COALESCE(l.Lead, 0), 0) AS Conversion_Rate,
    COALESCE(s.Revenue, 0.0) / NULLIF(COALESCE(s.Sale, 0), 0) AS AOV
FROM l FULL OUTER JOIN s
    ON l.Master_Campaign_Name = s.Master_Campaign_Name AND l.b = s.b AND l.Sent_Date = s.Sent_Date
