WITH RECURSIVE links AS (
    SELECT customerid, driverid FROM rides WHERE customerid IS NOT NULL AND driverid IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT rideid) >= 3
), circles (customerid, circle_id) USING KEY (customerid) AS (
    SELECT DISTINCT customerid, customerid FROM links
    UNION ALL
    SELECT l.customerid, min(heard.circle_id)
    FROM (SELECT driverid, min(circle_id) AS circle_id FROM circles JOIN links USING (customerid) GROUP BY driverid) heard
    JOIN links l USING (driverid) JOIN recurring.circles known ON known.customerid = l.customerid
    WHERE heard.circle_id < known.circle_id
    GROUP BY l.customerid
), sizes AS (
    SELECT circle_id, count(DISTINCT customerid) AS customer_count, count(DISTINCT driverid) AS driver_count
    FROM circles JOIN links USING (customerid) GROUP BY circle_id
)
SELECT customerid, circle_id, customer_count, driver_count FROM circles JOIN sizes USING (circle_id)
