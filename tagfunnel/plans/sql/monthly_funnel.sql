-- Six stages per month, label and channel, re-summed from the monthly KPI rows.
WITH g AS (
    SELECT Month, Month_Label, Channel, sum(Sent) AS Sent, sum(Delivered) AS Delivered, sum(Opened) AS Opened,
        sum(Clicked) AS Clicked, sum(Lead) AS Lead, sum(Sale) AS Sale
    FROM monthly_kpis GROUP BY ALL
)
SELECT Month, Month_Label, Channel, st.Stage, CAST(st.Value AS BIGINT) AS Value, CAST(st.o AS INTEGER) AS Stage_Order
FROM g, LATERAL (VALUES ('Sent', Sent, 1), ('Delivered', Delivered, 2), ('Opened', Opened, 3),
    ('Clicked', Clicked, 4), ('Lead', Lead, 5), ('Sale', Sale, 6)) AS st(Stage, Value, o)
