WITH days AS (
    SELECT rental_date::DATE AS rental_day,
           count(*) AS rentals,
           coalesce(sum(paid), 0)::DECIMAL(22, 2) AS revenue,
           count(DISTINCT renter.customer_id) AS customers,
           count(DISTINCT renter.customer_id) FILTER (active = 1) AS actives,
           count(*) FILTER (date_sub('day', rental_date, return_date) <= rental_duration) AS punctual,
           count(*) FILTER (date_sub('day', rental_date, return_date) > rental_duration) AS late
    FROM rental
    LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY 1) USING (rental_id)
    LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    LEFT JOIN renter ON renter.customer_id = rental.customer_id
    GROUP BY 1
)
SELECT rental_day, rentals, revenue,
       CASE WHEN rental_day > (SELECT min(rental_day) FROM days)
            THEN rentals - coalesce((SELECT rentals FROM days y WHERE y.rental_day = d.rental_day - 1), 0)
       END AS rental_difference,
       customers, actives AS active_customers, punctual AS returned_on_time, late AS late_returns,
       ((20000 * late + late + punctual) // nullif(2 * (late + punctual), 0) * 0.01)::DECIMAL(5, 2)
           AS late_percentage,
       ((20000 * actives + customers) // nullif(2 * customers, 0) * 0.01)::DECIMAL(5, 2)
           AS active_percentage
FROM days d
