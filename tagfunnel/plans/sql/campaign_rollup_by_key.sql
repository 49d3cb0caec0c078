-- One row per campaign key of the cleaned sends.
SELECT * FROM campaign_rollup
