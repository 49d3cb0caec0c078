-- Month by channel volumes, outcomes and ratios.
SELECT *, Lead / NULLIF(Clicked, 0) AS Click_to_Lead_pct, Sale / NULLIF(Lead, 0) AS Lead_to_Sale_pct,
    Sale / NULLIF(Clicked, 0) AS Click_to_Sale_pct, Cost / NULLIF(Lead, 0) AS CPL, Cost / NULLIF(Sale, 0) AS CPS,
    Revenue / NULLIF(Sale, 0) AS AOV, Revenue / NULLIF(Cost, 0) AS ROAS, 'Current' AS Stage
FROM monthly_kpis
