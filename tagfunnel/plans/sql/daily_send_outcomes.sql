-- Per send day and raw channel: engagement and leads and sales of the sent keys, by period.
WITH days AS (
    SELECT Sent_Date_clean AS Sent_Date, utm_key, Channel, sum(Sent) AS Sent, sum(Delivered) AS Delivered,
        sum(Open_Count) AS Opened, sum(Click_Count) AS Clicks
    FROM sends_clean WHERE Sent > 0 AND Sent_Date_clean IS NOT NULL GROUP BY ALL
), base AS (
    SELECT Sent_Date, Channel, sum(Sent) AS Sent, sum(Delivered) AS Delivered, sum(Opened) AS Opened,
        sum(Clicks) AS Clicks FROM days GROUP BY ALL
), keys AS (
    SELECT DISTINCT Sent_Date, Channel, utm_key FROM days WHERE Channel IS NOT NULL AND utm_key IS NOT NULL
), lo AS (
    SELECT k.Sent_Date, k.Channel,
        count(DISTINCT CASE WHEN date_trunc('month', l.Lead_Date) = date_trunc('month', k.Sent_Date) THEN l.Lead_Id END) AS cl,
        count(DISTINCT CASE WHEN date_trunc('month', l.Lead_Date) > date_trunc('month', k.Sent_Date) THEN l.Lead_Id END) AS rl
    FROM keys k JOIN leads_clean l ON k.utm_key = l.utm_key WHERE l.Lead_Date IS NOT NULL GROUP BY ALL
), so AS (
    SELECT k.Sent_Date, k.Channel,
        count(DISTINCT CASE WHEN date_trunc('month', i.Invoice_Date) = date_trunc('month', k.Sent_Date)
            THEN i.Invoice_number || '_' || COALESCE(i.Invoice_model_number, 'NA') END) AS cs,
        count(DISTINCT CASE WHEN date_trunc('month', i.Invoice_Date) > date_trunc('month', k.Sent_Date)
            THEN i.Invoice_number || '_' || COALESCE(i.Invoice_model_number, 'NA') END) AS rs
    FROM keys k JOIN invoices_clean i ON k.utm_key = i.utm_key WHERE i.Invoice_Date IS NOT NULL GROUP BY ALL
)
SELECT b.Sent_Date, strftime(b.Sent_Date, '%b''%y') AS Month_Label, b.Channel, CAST(b.Sent AS BIGINT) AS Sent,
    CAST(b.Delivered AS BIGINT) AS Delivered, CAST(b.Opened AS BIGINT) AS Opened, CAST(b.Clicks AS BIGINT) AS Clicks,
    CAST(COALESCE(lo.cl, 0) AS BIGINT) AS Current_Leads, CAST(COALESCE(lo.rl, 0) AS BIGINT) AS Rolling_Leads,
    CAST(COALESCE(lo.cl, 0) + COALESCE(lo.rl, 0) AS BIGINT) AS Total_Leads,
    CAST(COALESCE(so.cs, 0) AS BIGINT) AS Current_Sales, CAST(COALESCE(so.rs, 0) AS BIGINT) AS Rolling_Sales,
    CAST(COALESCE(so.cs, 0) + COALESCE(so.rs, 0) AS BIGINT) AS Total_Sales
FROM base b LEFT JOIN lo ON b.Sent_Date = lo.Sent_Date AND b.Channel = lo.Channel
LEFT JOIN so ON b.Sent_Date = so.Sent_Date AND b.Channel = so.Channel
