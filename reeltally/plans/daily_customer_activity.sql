SELECT rental_date::DATE AS rental_day,
       count(*) AS total_customers,
       count(*) FILTER (active = 1) AS total_active_customers,
       ((20000 * total_active_customers + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS active_customers_percentage
FROM rental JOIN renter USING (customer_id)
GROUP BY 1
