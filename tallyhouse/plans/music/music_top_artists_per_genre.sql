WITH tracks AS (
    SELECT * REPLACE (coalesce(genre, 'Uncategorized') AS genre,
                      CAST(try_strptime(trim(release_date), '%Y-%m-%d') AS DATE) AS release_date)
    FROM music_tracks
), totals AS (
    SELECT genre, CAST(year(release_date) AS INTEGER) AS release_year, artist_name,
           CAST(sum(stream_count) AS BIGINT) AS total_streams
    FROM tracks
    WHERE status = 'Published' AND artist_name IS NOT NULL AND release_date IS NOT NULL AND stream_count IS NOT NULL
    GROUP BY ALL
)
SELECT genre, release_year, CAST(row_number() OVER chart AS INTEGER) AS chart_position, artist_name, total_streams
FROM totals
WINDOW chart AS (PARTITION BY genre, release_year ORDER BY total_streams DESC, artist_name)
QUALIFY chart_position <= 3
