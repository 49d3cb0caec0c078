-- Cleaned invoice export: the 23 kept columns with typed amount, invoice day and period.
SELECT * FROM invoices_clean
