WITH tracks AS (
    SELECT * REPLACE (coalesce(genre, 'Uncategorized') AS genre,
                      CAST(try_strptime(trim(release_date), '%Y-%m-%d') AS DATE) AS release_date)
    FROM music_tracks
)
SELECT track_id, genre, release_date, CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(month(release_date) AS INTEGER) AS release_month,
       CAST(date_trunc('month', release_date) AS TIMESTAMP) AS release_month_start
FROM tracks
