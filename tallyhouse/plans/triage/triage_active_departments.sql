SELECT department, row_number() OVER (ORDER BY department NULLS FIRST) AS list_position
FROM (SELECT DISTINCT department FROM patients WHERE status = 'ACTIVE')
ORDER BY list_position
