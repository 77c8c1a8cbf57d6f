WITH calendar AS (
    SELECT unnest(generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM rental
),
days AS (
    SELECT calendar_day, count(DISTINCT rental_id) AS rentals,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM calendar LEFT JOIN rental ON rental_date::DATE = calendar_day
                  LEFT JOIN payment USING (rental_id)
    GROUP BY 1
)
SELECT d.calendar_day, d.rentals, d.revenue,
       (sum(e.revenue) FILTER (d.calendar_day - e.calendar_day < 7))::DECIMAL(22, 2) AS revenue_7d,
       (sum(e.revenue) FILTER (d.calendar_day - e.calendar_day < 28))::DECIMAL(22, 2) AS revenue_28d,
       (sum(e.revenue) FILTER (e.calendar_day >= date_trunc('month', d.calendar_day)))::DECIMAL(22, 2)
           AS revenue_month_to_date,
       max(e.revenue) FILTER (d.calendar_day - e.calendar_day = 364) AS revenue_year_earlier
FROM days d JOIN days e ON e.calendar_day BETWEEN d.calendar_day - 364 AND d.calendar_day
GROUP BY 1, 2, 3
