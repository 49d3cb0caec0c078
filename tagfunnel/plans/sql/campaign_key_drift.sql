-- Keys whose send rows disagree on master, channel, brand or business.
SELECT * FROM (
    SELECT utm_key, CAST(count(*) AS BIGINT) AS send_rows, CAST(count(DISTINCT UTM_Campaign_Name) AS BIGINT) AS spellings,
        CAST(count(DISTINCT Master_Campaign_Name) AS BIGINT) AS masters, CAST(count(DISTINCT Channel) AS BIGINT) AS channels,
        CAST(count(DISTINCT Brand_Name) AS BIGINT) AS brands, CAST(count(DISTINCT Business) AS BIGINT) AS businesses
    FROM sends_clean WHERE utm_key IS NOT NULL GROUP BY utm_key
) WHERE masters > 1 OR channels > 1 OR brands > 1 OR businesses > 1
