WITH days AS (
    SELECT rental_date::DATE AS rental_day, lag(rental_day) OVER (ORDER BY rental_day) AS compared_day
    FROM rental GROUP BY 1
),
moves AS (
    SELECT rental_day, compared_day, film_id,
           count(*) FILTER (rental_date::DATE = rental_day) AS rentals,
           count(*) FILTER (rental_date::DATE = compared_day) AS previous_rentals,
           rentals - previous_rentals AS difference
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    JOIN days ON rental_date::DATE BETWEEN compared_day AND rental_day
    GROUP BY 1, 2, 3
)
SELECT rental_day,
       row_number() OVER (PARTITION BY rental_day ORDER BY abs(difference) DESC, film_id) AS place,
       compared_day, film_id, rentals, previous_rentals, difference
FROM moves
WHERE difference <> 0
QUALIFY place <= 3
