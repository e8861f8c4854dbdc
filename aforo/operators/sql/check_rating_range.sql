-- Ratings outside 0 to 5.
SELECT DISTINCT seq, rating FROM attendance WHERE rating < 0 OR rating > 5
