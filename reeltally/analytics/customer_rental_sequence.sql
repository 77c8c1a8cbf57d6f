SELECT rental_id, customer_id,
       row_number() OVER history AS rental_no,
       lag(rental_id) OVER history AS previous_rental_id,
       date_sub('second', lag(rental_date) OVER history, rental_date) AS gap_seconds,
       film_id,
       count(film_id) OVER (PARTITION BY customer_id, film_id ORDER BY rental_date, rental_id) > 1
           AS seen_before
FROM rental LEFT JOIN inventory USING (inventory_id)
WHERE customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
