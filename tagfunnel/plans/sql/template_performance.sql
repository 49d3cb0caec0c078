-- Names by id from the latest export, then sheet and log totals side by side.
WITH messages AS ({{message_dedup}}), names AS (
    SELECT Template_Id, min(Template_Name) AS name FROM template_catalog c
    WHERE Updated_At = (SELECT max(Updated_At) FROM template_catalog l WHERE l.Template_Id = c.Template_Id)
    GROUP BY Template_Id
), sheet AS (
    SELECT name, count(*) AS n, sum(Sent) AS sent, sum(Cost) AS cost
    FROM sends_clean LEFT JOIN names USING (Template_Id) GROUP BY name
), log AS (
    SELECT Template_Name AS name, count(*) AS n, count(READ) AS reads FROM messages GROUP BY Template_Name
)
SELECT COALESCE(s.name, l.name) AS Template_Name, COALESCE(s.n, 0) AS sheet_rows,
    CAST(COALESCE(s.sent, 0) AS BIGINT) AS sheet_sent, COALESCE(s.cost, 0) AS cost, COALESCE(l.n, 0) AS messages,
    COALESCE(l.reads, 0) AS reads, l.reads / l.n AS read_share
FROM sheet s FULL JOIN log l ON s.name IS NOT DISTINCT FROM l.name
