SELECT artist_name, row_number() OVER (ORDER BY artist_name NULLS FIRST) AS list_position
FROM (SELECT DISTINCT artist_name FROM music_tracks WHERE status = 'Published')
ORDER BY list_position
