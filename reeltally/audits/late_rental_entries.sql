WITH entries AS (
    SELECT rental_id, rental_date::DATE AS rental_day,
           (row_number() OVER (ORDER BY rental_id) - 1) // 15 AS block
    FROM rental
),
clock AS (
    SELECT block + 1 AS block, quantile_disc(rental_day, 0.5) AS entered_from
    FROM entries
    GROUP BY entries.block
)
SELECT rental_id, rental_day, entered_from, entered_from - rental_day AS days_late
FROM entries JOIN clock USING (block)
WHERE days_late > 0
