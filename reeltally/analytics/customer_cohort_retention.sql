WITH facts AS (
    SELECT customer_id, amount, date_trunc('month', rental_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM rental JOIN renter USING (customer_id)
    LEFT JOIN (SELECT rental_id, amount FROM payment) USING (rental_id)
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM facts))))
               AS months
    FROM facts GROUP BY 1
)
SELECT g.cohort_month, months::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
       customers / cohort_size AS retention
FROM grid g LEFT JOIN facts f
  ON f.cohort_month = g.cohort_month AND date_diff('month', f.cohort_month, f.month) = g.months
GROUP BY 1, 2, 3
