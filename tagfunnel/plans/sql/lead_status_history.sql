-- One status per lead and export time, then the exports where it changes.
WITH seen AS (
    SELECT Lead_Id, Updated_At, max(Lead_Status) AS Lead_Status FROM crm_leads GROUP BY ALL
), steps AS (
    SELECT *, row_number() OVER w AS n, lag(Lead_Status) OVER w AS before
    FROM seen WINDOW w AS (PARTITION BY Lead_Id ORDER BY Updated_At)
)
SELECT Lead_Id, Lead_Status, Updated_At AS valid_from,
    lead(Updated_At) OVER (PARTITION BY Lead_Id ORDER BY Updated_At) AS valid_to, valid_to IS NULL AS is_current
FROM steps WHERE n = 1 OR Lead_Status IS DISTINCT FROM before
