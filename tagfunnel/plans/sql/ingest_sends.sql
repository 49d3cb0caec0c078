-- Cleaned send sheet: every input row with its key, strict send day and numeric cost.
SELECT * FROM sends_clean
