-- Lead quality, sales and revenue per campaign key and event brand (title-cased per word).
WITH lb AS (
    SELECT *, lower(regexp_replace(Lead_Brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS t FROM leads_clean
    WHERE utm_key IS NOT NULL
), lf AS (
    SELECT utm_key,
        array_to_string(list_transform(range(1, length(t) + 1), lambda i: CASE WHEN i = 1
            OR regexp_full_match(substr(t, i - 1, 1), '[\s\p{Z}!-&(-/:-@\[-`{-~]')
            THEN upper(substr(t, i, 1)) ELSE substr(t, i, 1) END), '') AS brand,
        count(DISTINCT Lead_Id) AS Total_Lead,
        count(DISTINCT CASE WHEN lower(Lead_Status) = 'open' THEN Lead_Id END) AS Open_Lead,
        count(DISTINCT CASE WHEN lower(Lead_Status) = 'qualified' THEN Lead_Id END) AS Qualified_Lead,
        count(DISTINCT CASE WHEN lower(Lead_Status) = 'unqualified' THEN Lead_Id END) AS Unqualified_Lead
    FROM lb GROUP BY ALL
), ib AS (
    SELECT *, lower(regexp_replace(Invoice_brand_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS t
    FROM invoices_clean WHERE utm_key IS NOT NULL
), sf AS (
    SELECT utm_key,
        array_to_string(list_transform(range(1, length(t) + 1), lambda i: CASE WHEN i = 1
            OR regexp_full_match(substr(t, i - 1, 1), '[\s\p{Z}!-&(-/:-@\[-`{-~]')
            THEN upper(substr(t, i, 1)) ELSE substr(t, i, 1) END), '') AS brand,
        count(DISTINCT Invoice_number || '_' || COALESCE(Invoice_model_number, 'NA')) AS Total_Sale,
        CAST(sum(CAST(Invoice_billing_amount AS DOUBLE)) AS DOUBLE) AS Revenue
    FROM ib GROUP BY ALL
), facts AS (
    SELECT COALESCE(l.utm_key, s.utm_key) AS utm_key, COALESCE(l.brand, s.brand) AS Brand_Name,
        CAST(COALESCE(l.Total_Lead, 0) AS BIGINT) AS Total_Lead,
        CAST(COALESCE(s.Total_Sale, 0) AS BIGINT) AS Total_Sale, COALESCE(s.Revenue, 0.0) AS Revenue,
        CAST(COALESCE(l.Open_Lead, 0) AS BIGINT) AS Open_Lead,
        CAST(COALESCE(l.Qualified_Lead, 0) AS BIGINT) AS Qualified_Lead,
        CAST(COALESCE(l.Unqualified_Lead, 0) AS BIGINT) AS Unqualified_Lead
    FROM lf l FULL OUTER JOIN sf s ON l.utm_key = s.utm_key AND l.brand = s.brand
)
SELECT r.Month, r.Business, r.Channel, r.Master_Campaign_Name, r.Sent_Date, r.Brand_Name AS Primary_Brand,
    f.Brand_Name, f.Total_Lead, f.Total_Sale, f.Revenue, f.Open_Lead, f.Qualified_Lead, f.Unqualified_Lead,
    f.Qualified_Lead / NULLIF(f.Total_Lead, 0) AS Qualified_Pct,
    f.Open_Lead / NULLIF(f.Total_Lead, 0) AS Open_Pct,
    f.Unqualified_Lead / NULLIF(f.Total_Lead, 0) AS Unqualified_Pct
FROM campaign_rollup r LEFT JOIN facts f ON r.utm_key = f.utm_key
