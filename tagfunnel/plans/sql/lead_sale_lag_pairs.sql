-- Brute force over all (lead, line) pairs of a key.
WITH pairs AS (
    SELECT l.utm_key, l.Lead_Id,
        i.Invoice_number || '_' || COALESCE(i.Invoice_model_number, 'NA') AS sk,
        greatest(date_diff('day', l.Lead_Date, i.Invoice_Date), 1) AS lag
    FROM leads_clean l JOIN invoices_clean i ON l.utm_key = i.utm_key
    WHERE l.Lead_Date IS NOT NULL AND i.Invoice_Date IS NOT NULL
)
SELECT utm_key, CAST(lag AS INTEGER) AS lag, CAST(count(DISTINCT sk) AS BIGINT) AS sales,
    CAST(count(DISTINCT Lead_Id) AS BIGINT) AS leads,
    CAST(count(DISTINCT CASE WHEN sk IS NOT NULL AND Lead_Id IS NOT NULL
        THEN CAST(Lead_Id AS VARCHAR) || chr(1) || sk END) AS BIGINT) AS pair_count
FROM pairs GROUP BY utm_key, lag
