WITH unreturned AS (
    SELECT *, date_sub('day', rental_date, (SELECT max(rental_date) FROM rental)) AS days_out
    FROM rental WHERE return_date IS NULL
)
SELECT rental_id, customer_id, city, title, days_out, days_out - rental_duration AS days_overdue,
       EXISTS (FROM rental r WHERE r.inventory_id = u.inventory_id AND r.rental_date > u.rental_date)
           AS lent_again
FROM unreturned u JOIN inventory USING (inventory_id) JOIN film USING (film_id)
LEFT JOIN renter USING (customer_id) LEFT JOIN address USING (address_id) LEFT JOIN city USING (city_id)
WHERE days_out > rental_duration
