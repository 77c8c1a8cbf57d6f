WITH names AS (
    SELECT film_id, string_agg(DISTINCT name, '|' ORDER BY name) AS categories
    FROM film_category JOIN category USING (category_id)
    GROUP BY 1
),
paid AS (SELECT rental_id, count(*) AS payments, sum(amount) AS revenue FROM payment GROUP BY 1),
clerks AS (SELECT staff_id, concat(first_name, ' ', last_name) AS staff_name FROM staff)
SELECT rental_id, rental_date::DATE AS rental_day, customer_id, film_id, title, rating, categories,
       active, city, staff_name,
       coalesce(payments, 0) AS payments,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue,
       date_sub('day', rental_date, return_date) AS days_held,
       days_held > rental_duration AS is_late
FROM rental
LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id) LEFT JOIN names USING (film_id)
LEFT JOIN renter USING (customer_id) LEFT JOIN address USING (address_id) LEFT JOIN city USING (city_id)
LEFT JOIN clerks USING (staff_id) LEFT JOIN paid USING (rental_id)
