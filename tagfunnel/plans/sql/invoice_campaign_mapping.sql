-- Every invoice line once per send of its key; unmatched lines once with NULL send columns.
SELECT s.Master_Campaign_Name, s.UTM_Campaign_Name, s.utm_key, i.Invoice_number,
    i.Invoice_billing_amount, i.Invoice_Date
FROM invoices_clean i LEFT JOIN sends_clean s ON i.utm_key = s.utm_key
