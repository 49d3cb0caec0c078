-- Distinct raw date texts of leads and invoices with the date they parse to.
WITH raw AS (
    SELECT 'crm_leads.Lead_Created_At' AS source, Lead_Created_At AS raw_value, Lead_Date AS parsed_date FROM leads_clean
    UNION ALL SELECT 'crm_leads.Close_Date', Close_Date, Invoice_Date_clean FROM leads_clean
    UNION ALL SELECT 'invoice_lines.Date_of_invoice', Date_of_invoice, __inv_date FROM invoice_typed
)
SELECT source, raw_value, any_value(parsed_date) AS parsed_date, CAST(count(*) AS BIGINT) AS row_count
FROM raw GROUP BY source, raw_value
