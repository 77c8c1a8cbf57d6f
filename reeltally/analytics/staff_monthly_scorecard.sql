WITH shifts AS (
    SELECT staff_id, rental_date::DATE AS day, date_trunc('month', day)::DATE AS month_start,
           count(*) AS handled, sum(paid) AS taken,
           handled = max(handled) OVER (PARTITION BY day) AS best
    FROM rental JOIN staff USING (staff_id)
    LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY 1) USING (rental_id)
    GROUP BY 1, 2
),
grid AS (
    SELECT staff_id, concat(first_name, ' ', last_name) AS staff_name,
           unnest((SELECT list(DISTINCT date_trunc('month', rental_date)::DATE) FROM rental))
               AS month_start
    FROM staff
)
SELECT staff_id, month_start, staff_name,
       coalesce(sum(handled), 0)::BIGINT AS rentals,
       coalesce(sum(taken), 0)::DECIMAL(22, 2) AS revenue,
       count(day) AS days_worked,
       count(*) FILTER (best) AS days_best,
       rank() OVER (PARTITION BY month_start ORDER BY rentals DESC) AS month_rank
FROM grid LEFT JOIN shifts USING (staff_id, month_start)
GROUP BY 1, 2, 3
