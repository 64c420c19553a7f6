SELECT rideid, source, destination, distance
FROM rides
ORDER BY distance DESC NULLS LAST, rideid NULLS FIRST, source NULLS FIRST, destination NULLS FIRST LIMIT 3
