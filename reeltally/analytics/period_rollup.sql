WITH facts AS (
    SELECT unnest(['week', 'month', 'year', 'all']) AS grain,
           unnest([date_trunc('week', rental_date), date_trunc('month', rental_date),
                   date_trunc('year', rental_date), NULL])::DATE AS period_start,
           rental_id, amount, renter.customer_id, film.film_id
    FROM rental LEFT JOIN payment USING (rental_id)
    LEFT JOIN renter ON renter.customer_id = rental.customer_id
    LEFT JOIN inventory USING (inventory_id) LEFT JOIN film ON film.film_id = inventory.film_id
)
SELECT grain, period_start,
       count(DISTINCT rental_id) AS rentals,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(max(amount), 0)::DECIMAL(12, 2) AS max_paid_amount,
       coalesce(min(amount), 0)::DECIMAL(12, 2) AS min_paid_amount,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT film_id) AS films,
       count(DISTINCT customer_id) FILTER (own_films > 1) AS multi_film_customers
FROM (
    SELECT *, count(DISTINCT film_id) OVER (PARTITION BY grain, period_start, customer_id) AS own_films
    FROM facts
)
GROUP BY 1, 2
