-- Customer totals, ranked among all customers; rank() - 1 is the number with a strictly worse value.
WITH totals AS (
    SELECT regexp_replace(Invoice_costomer_number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS customer,
        max(Invoice_Date) AS last_purchase,
        count(DISTINCT Invoice_number || '_' || COALESCE(Invoice_model_number, 'NA')) AS sales,
        COALESCE(sum(Invoice_billing_amount), 0) AS revenue
    FROM invoices_clean WHERE Invoice_Date IS NOT NULL GROUP BY 1 HAVING customer <> ''
)
SELECT customer, last_purchase, sales, revenue,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS sales_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY round(revenue, 2)) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM totals
