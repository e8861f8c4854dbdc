-- Dates tied for the most shows.
WITH c AS (SELECT show_date, COUNT(*) AS show_count FROM shows GROUP BY show_date)
SELECT show_date, show_count FROM c WHERE show_count = (SELECT MAX(show_count) FROM c)
