-- Cleaned feeds and the per-key campaign rollup, as common table expressions.
-- Trim removes white space and Unicode separators at both ends; the mixed date rule tries
-- an ISO date or timestamp on the trimmed text first, then a whole-text day-month-year.
sends_clean AS (
    SELECT *,
        lower(regexp_replace(UTM_Campaign_Name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
        CASE WHEN Sent_Date IS NULL THEN NULL
             WHEN regexp_full_match(Sent_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(Sent_Date, '%Y-%m-%d') IS NOT NULL
             THEN CAST(strptime(Sent_Date, '%Y-%m-%d') AS DATE)
             ELSE error('malformed Sent_Date: ' || Sent_Date) END AS Sent_Date_clean,
        CASE WHEN regexp_full_match(regexp_replace(Spend, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                    '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(Spend, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS Cost
    FROM campaign_sends
),
lead_dates AS (
    SELECT *,
        regexp_replace(Lead_Created_At, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS __lc,
        regexp_replace(Close_Date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS __cd
    FROM crm_leads
),
leads_clean AS (
    SELECT * EXCLUDE (__lc, __cd),
        lower(regexp_replace(Final_UTM_Campaign, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
        COALESCE(
            CASE WHEN regexp_full_match(__lc, '([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.[0-9]{1,9})?)?)?')
                  AND COALESCE(TRY_CAST(regexp_extract(__lc, '[ T]([0-9]{1,2}):', 1) AS INTEGER), 0) <= 23
                  AND COALESCE(TRY_CAST(regexp_extract(__lc, ':([0-9]{2})', 1) AS INTEGER), 0) <= 59
                  AND COALESCE(TRY_CAST(regexp_extract(__lc, ':[0-9]{2}:([0-9]{2})', 1) AS INTEGER), 0) <= 59
                 THEN CAST(try_strptime(regexp_extract(__lc, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(Lead_Created_At, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(Lead_Created_At, '%d-%m-%Y') AS DATE) END) AS Lead_Date,
        COALESCE(
            CASE WHEN regexp_full_match(__cd, '([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.[0-9]{1,9})?)?)?')
                  AND COALESCE(TRY_CAST(regexp_extract(__cd, '[ T]([0-9]{1,2}):', 1) AS INTEGER), 0) <= 23
                  AND COALESCE(TRY_CAST(regexp_extract(__cd, ':([0-9]{2})', 1) AS INTEGER), 0) <= 59
                  AND COALESCE(TRY_CAST(regexp_extract(__cd, ':[0-9]{2}:([0-9]{2})', 1) AS INTEGER), 0) <= 59
                 THEN CAST(try_strptime(regexp_extract(__cd, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(Close_Date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(Close_Date, '%d-%m-%Y') AS DATE) END) AS Invoice_Date_clean
    FROM lead_dates
),
invoice_raw AS (
    SELECT *,
        regexp_replace(Date_of_invoice, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS __di,
        regexp_replace(Invoice_billing_amount, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS __amt
    FROM invoice_lines
),
invoice_typed AS (
    SELECT *,
        COALESCE(
            CASE WHEN regexp_full_match(__di, '([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2})(\.[0-9]{1,9})?)?)?')
                  AND COALESCE(TRY_CAST(regexp_extract(__di, '[ T]([0-9]{1,2}):', 1) AS INTEGER), 0) <= 23
                  AND COALESCE(TRY_CAST(regexp_extract(__di, ':([0-9]{2})', 1) AS INTEGER), 0) <= 59
                  AND COALESCE(TRY_CAST(regexp_extract(__di, ':[0-9]{2}:([0-9]{2})', 1) AS INTEGER), 0) <= 59
                 THEN CAST(try_strptime(regexp_extract(__di, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(Date_of_invoice, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(Date_of_invoice, '%d-%m-%Y') AS DATE) END) AS __inv_date,
        CASE WHEN created IS NULL THEN NULL
             WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(created, '%Y-%m-%d') IS NOT NULL
             THEN CAST(strptime(created, '%Y-%m-%d') AS DATE)
             ELSE error('malformed created: ' || created) END AS __created_date
    FROM invoice_raw
),
invoices_clean AS (
    SELECT lead_first_name, close_date, lead_phone, lead_email, city_name, marketing_source,
        marketing_campaign, marketing_medium, lead_os_name, created, Lead_Statuses, Lead_Sub_Statuses,
        Invoice_costomer_number, Invoice_number,
        CASE WHEN regexp_full_match(__amt, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(__amt AS DOUBLE) END AS Invoice_billing_amount,
        Invoice_type, Invoice_brand_name, __inv_date AS Invoice_Date, Invoice_model_number,
        Brands__brand_name, Lead_Brand__brand_name,
        lower(regexp_replace(Final_UTM_Campaign, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS utm_key,
        CASE WHEN date_trunc('month', __created_date) = date_trunc('month', __inv_date)
             THEN 'Current' ELSE 'Rolling' END AS conversion_type_new
    FROM invoice_typed
),
campaign_rollup AS (
    SELECT utm_key,
        min(Month) AS Month, min(Business) AS Business, min(Channel) AS Channel,
        min(Master_Campaign_Name) AS Master_Campaign_Name, min(Sent_Date_clean) AS Sent_Date,
        min(Brand_Name) AS Brand_Name, min(UTM_Campaign_Name) AS UTM_Campaign_Name,
        CAST(sum(Sent) AS BIGINT) AS Sent, CAST(sum(Delivered) AS BIGINT) AS Delivered,
        CAST(sum(Open_Count) AS BIGINT) AS Opened, CAST(sum(Click_Count) AS BIGINT) AS Clicked,
        CAST(sum(CAST(Cost AS DOUBLE)) AS DOUBLE) AS Cost
    FROM sends_clean
    GROUP BY utm_key
),
lead_events AS (
    SELECT *, CAST(date_trunc('month', Lead_Date) AS DATE) AS ev_month,
        CASE WHEN lower(regexp_replace(Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'gupshup' THEN 'WhatsApp'
             WHEN lower(regexp_replace(Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('whatsapp', 'whtsapp')
                  AND NOT (lower(regexp_replace(Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'whatsapp'
                           AND lower(regexp_replace(Marketing_Medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'whatsapp') THEN 'WhatsApp'
             WHEN lower(regexp_replace(Marketing_Source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('email', 'emailer', 'newsletter')
                  OR lower(regexp_replace(Marketing_Medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('email', 'emailer', 'newsletter') THEN 'Email'
             WHEN lower(Marketing_Source) LIKE '%rcs%' OR lower(Marketing_Medium) LIKE '%rcs%' THEN 'RCS'
             WHEN lower(Marketing_Source) LIKE '%push%' THEN 'Push Notification' END AS ev_channel
    FROM leads_clean WHERE Lead_Date IS NOT NULL
),
sale_events AS (
    SELECT *, CAST(date_trunc('month', Invoice_Date) AS DATE) AS ev_month,
        CASE WHEN lower(regexp_replace(marketing_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'gupshup' THEN 'WhatsApp'
             WHEN lower(regexp_replace(marketing_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('whatsapp', 'whtsapp')
                  AND NOT (lower(regexp_replace(marketing_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'whatsapp'
                           AND lower(regexp_replace(marketing_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'whatsapp') THEN 'WhatsApp'
             WHEN lower(regexp_replace(marketing_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('email', 'emailer', 'newsletter')
                  OR lower(regexp_replace(marketing_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('email', 'emailer', 'newsletter') THEN 'Email'
             WHEN lower(marketing_source) LIKE '%rcs%' OR lower(marketing_medium) LIKE '%rcs%' THEN 'RCS'
             WHEN lower(marketing_source) LIKE '%push%' THEN 'Push Notification' END AS ev_channel,
        Invoice_number || '_' || COALESCE(Invoice_model_number, 'NA') AS sk
    FROM invoices_clean
),
monthly_kpis AS (
    SELECT sa.Month, strftime(sa.Month, '%b''%y') AS Month_Label, sa.Channel, sa.Sent, sa.Delivered,
        sa.Opened, sa.Clicked, sa.Cost, CAST(f.Lead AS BIGINT) AS Lead, CAST(f.Sale AS BIGINT) AS Sale,
        CAST(f.Revenue AS DOUBLE) AS Revenue
    FROM (
        SELECT ev_month, ev_channel, sum(Lead) AS Lead, sum(Sale) AS Sale, sum(Revenue) AS Revenue FROM (
            SELECT ev_month, ev_channel, count(DISTINCT Lead_Id) AS Lead, 0 AS Sale, CAST(0 AS DOUBLE) AS Revenue
            FROM lead_events WHERE ev_channel IS NOT NULL GROUP BY ALL
            UNION ALL
            SELECT ev_month, ev_channel, 0, count(DISTINCT sk), sum(CAST(Invoice_billing_amount AS DOUBLE))
            FROM sale_events WHERE ev_channel IS NOT NULL AND Invoice_Date IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    ) f
    LEFT JOIN (
        SELECT CAST(date_trunc('month', Sent_Date_clean) AS DATE) AS Month,
            CASE WHEN lower(Channel) LIKE '%gupshup%' OR lower(Channel) LIKE '%whatsapp%' THEN 'WhatsApp'
                 WHEN lower(Channel) LIKE '%email%' THEN 'Email' WHEN lower(Channel) LIKE '%rcs%' THEN 'RCS'
                 WHEN lower(Channel) LIKE '%push%' THEN 'Push Notification' END AS Channel,
            CAST(sum(Sent) AS BIGINT) AS Sent, CAST(sum(Delivered) AS BIGINT) AS Delivered,
            CAST(sum(Open_Count) AS BIGINT) AS Opened, CAST(sum(Click_Count) AS BIGINT) AS Clicked,
            CAST(sum(CAST(Cost AS DOUBLE)) AS DOUBLE) AS Cost
        FROM sends_clean GROUP BY ALL
    ) sa ON f.ev_month = sa.Month AND f.ev_channel = sa.Channel
)
