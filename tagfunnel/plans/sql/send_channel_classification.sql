-- standalone
-- Distinct raw send-sheet channel labels with their reporting channel, rows and volume.
SELECT Channel AS raw_channel,
    CASE WHEN lower(Channel) LIKE '%gupshup%' OR lower(Channel) LIKE '%whatsapp%' THEN 'WhatsApp'
         WHEN lower(Channel) LIKE '%email%' THEN 'Email' WHEN lower(Channel) LIKE '%rcs%' THEN 'RCS'
         WHEN lower(Channel) LIKE '%push%' THEN 'Push Notification' END AS channel,
    CAST(count(*) AS BIGINT) AS send_rows, CAST(sum(Sent) AS BIGINT) AS Sent
FROM campaign_sends GROUP BY Channel
