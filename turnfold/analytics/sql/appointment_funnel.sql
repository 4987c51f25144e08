-- uses: distinct_turns
WITH matches AS (
    SELECT
        canal,
        min(seq) FILTER (intent_name = 'agendarCita') AS requested,
        list(seq) FILTER (slot_type = 'sucursal') AS branches,
        list(seq) FILTER (slot_type = 'fecha') AS dates,
        list(seq) FILTER (foliocita <> '') AS bookings
    FROM distinct_turns
    GROUP BY load_date, sessionid, canal
),
with_branch AS (SELECT *, list_min([turn FOR turn IN branches IF turn > requested]) AS asked_branch FROM matches),
with_date AS (SELECT *, list_min([turn FOR turn IN dates IF turn > asked_branch]) AS asked_date FROM with_branch)
SELECT
    canal,
    count(*) AS sessions,
    count(requested) AS requested,
    count(asked_branch) AS asked_branch,
    count(asked_date) AS asked_date,
    count(*) FILTER (list_max(bookings) > asked_date) AS booked
FROM with_date
GROUP BY canal
