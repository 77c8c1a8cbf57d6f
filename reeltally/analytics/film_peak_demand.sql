WITH loans AS (SELECT film_id, rental_date, return_date FROM rental JOIN inventory USING (inventory_id)),
moments AS (SELECT DISTINCT film_id, rental_date AS moment FROM loans),
peaks AS (
    SELECT DISTINCT ON (film_id) film_id, moment, count(*) AS lent
    FROM moments JOIN loans USING (film_id)
    WHERE rental_date <= moment AND (return_date IS NULL OR return_date > moment)
    GROUP BY 1, 2
    ORDER BY 1, 3 DESC, 2
)
SELECT film_id, count(*) AS copies, coalesce(lent, 0) AS peak_out, moment AS peak_at,
       peak_out >= copies AS sold_out
FROM film JOIN inventory USING (film_id) LEFT JOIN peaks USING (film_id)
GROUP BY film_id, lent, moment
