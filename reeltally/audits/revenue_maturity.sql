SELECT date_trunc('month', rental_date)::DATE AS month_start,
       greatest(payment_date::DATE - rental_date::DATE, 0) AS days_after,
       count(*) AS payments,
       sum(amount)::DECIMAL(22, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY month_start ORDER BY days_after))::DOUBLE
           / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS settled_share
FROM payment JOIN rental USING (rental_id)
WHERE payment_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
