WITH customers AS (
    SELECT customer_id,
           max(rental_date)::DATE AS last_day,
           count(DISTINCT rental_date::DATE) AS rental_days,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM rental JOIN renter USING (customer_id)
    LEFT JOIN (SELECT rental_id, amount FROM payment) USING (rental_id)
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY rental_days) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM customers
