WITH RECURSIVE placed AS (
    SELECT date_trunc('week', rental_date)::DATE AS week_start, film_id, title, count(*) AS rentals,
           row_number() OVER (PARTITION BY week_start ORDER BY rentals DESC, film_id) AS place
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    GROUP BY 1, 2, 3
),
runs(week_start, film_id, weeks) AS (
    SELECT week_start, film_id, 1::BIGINT FROM placed WHERE place <= 10
    UNION ALL
    SELECT p.week_start, p.film_id, weeks + 1
    FROM runs r JOIN placed p ON p.film_id = r.film_id AND p.week_start = r.week_start + 7
    WHERE p.place <= 10
)
SELECT p.week_start, p.place, p.film_id, p.title, p.rentals, q.place AS previous_place,
       max(weeks) AS weeks_running
FROM placed p JOIN runs USING (week_start, film_id)
LEFT JOIN placed q ON q.film_id = p.film_id AND q.week_start = p.week_start - 7
GROUP BY ALL
