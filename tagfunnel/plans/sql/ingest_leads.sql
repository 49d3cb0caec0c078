-- Cleaned lead export: every input row with its key and parsed lead and close days.
SELECT * FROM leads_clean
