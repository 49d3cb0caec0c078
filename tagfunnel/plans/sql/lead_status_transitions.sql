-- standalone
-- Status changes between successive distinct exports of each lead.
WITH d AS (SELECT DISTINCT * FROM crm_leads), o AS (
    SELECT Lead_Id, Lead_Status,
        lag(Lead_Status) OVER (PARTITION BY Lead_Id ORDER BY Updated_At, Lead_Status NULLS FIRST) AS prev,
        row_number() OVER (PARTITION BY Lead_Id ORDER BY Updated_At, Lead_Status NULLS FIRST) AS rn
    FROM d
)
SELECT prev AS from_status, Lead_Status AS to_status, CAST(count(*) AS BIGINT) AS transitions,
    CAST(count(DISTINCT Lead_Id) AS BIGINT) AS leads
FROM o WHERE rn > 1 AND prev IS DISTINCT FROM Lead_Status GROUP BY ALL
