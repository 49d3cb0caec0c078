-- Every lead's time under watch, then the leads still at risk on each day with a sale.
WITH started AS (
    SELECT r.Master_Campaign_Name, l.Lead_Id, min(l.Lead_Date) AS start
    FROM leads_clean l LEFT JOIN (SELECT * FROM campaign_rollup WHERE utm_key IS NOT NULL) r ON l.utm_key = r.utm_key
    WHERE l.Lead_Date <= DATE '2024-09-30' GROUP BY ALL
), sales AS (
    SELECT regexp_replace(Lead_Number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS number, min(__inv_date) AS sold
    FROM invoice_typed WHERE Invoice_number IS NOT NULL AND __inv_date <= DATE '2024-09-30' GROUP BY ALL
), watched AS (
    SELECT Master_Campaign_Name, sold IS NOT NULL AS bought,
        CASE WHEN sold IS NOT NULL THEN greatest(date_diff('day', start, sold), 1)
             ELSE date_diff('day', start, DATE '2024-09-30') END AS days
    FROM started LEFT JOIN sales ON CAST(Lead_Id AS VARCHAR) = number
), points AS (
    SELECT Master_Campaign_Name, days, count(*) FILTER (bought) AS sold FROM watched GROUP BY ALL HAVING sold > 0
), risks AS (
    SELECT p.*, (SELECT count(*) FROM watched w WHERE w.days >= p.days
                 AND w.Master_Campaign_Name IS NOT DISTINCT FROM p.Master_Campaign_Name) AS at_risk
    FROM points p
)
SELECT Master_Campaign_Name, CAST(days AS INTEGER) AS days, at_risk, sold,
    1 - product(1 - sold / at_risk) OVER (PARTITION BY Master_Campaign_Name ORDER BY days) AS sold_share
FROM risks
