SELECT film_id,
       count(DISTINCT inventory_id) AS copies,
       count(DISTINCT rental_id) AS rentals,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
       row_number() OVER best_first AS place,
       (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS running_revenue,
       running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS running_share
FROM film LEFT JOIN inventory USING (film_id)
          LEFT JOIN rental USING (inventory_id) LEFT JOIN payment USING (rental_id)
GROUP BY film_id
WINDOW best_first AS (ORDER BY revenue DESC, film_id)
