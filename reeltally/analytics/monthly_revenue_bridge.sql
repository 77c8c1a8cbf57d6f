WITH present AS (
    SELECT renter.customer_id AS who, date_trunc('month', rental_date)::DATE AS month_start,
           coalesce(sum(amount), 0) AS revenue
    FROM rental
    LEFT JOIN payment USING (rental_id)
    LEFT JOIN renter ON renter.customer_id = rental.customer_id
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS m
    FROM present
),
compared AS (
    SELECT m, who,
           sum(revenue) FILTER (month_start = m) AS now,
           sum(revenue) FILTER (month_start = m - INTERVAL 1 MONTH) AS was,
           coalesce(now, 0) - coalesce(was, 0) AS change,
           CASE WHEN who IS NULL THEN 'unknown'
                WHEN min(month_start) = m THEN 'new'
                WHEN was IS NULL THEN 'won_back'
                WHEN now IS NULL THEN 'lost'
                WHEN now > was THEN 'growing'
                ELSE 'shrinking' END AS cause
    FROM months JOIN present ON month_start <= m
    GROUP BY m, who
)
SELECT m AS month_start,
       coalesce(sum(was), 0)::DECIMAL(22, 2) AS previous_revenue,
       sum(if(cause = 'new', change, 0))::DECIMAL(22, 2) AS from_new,
       sum(if(cause = 'won_back', change, 0))::DECIMAL(22, 2) AS from_won_back,
       sum(if(cause = 'lost', change, 0))::DECIMAL(22, 2) AS from_lost,
       sum(if(cause = 'growing', change, 0))::DECIMAL(22, 2) AS from_growing,
       sum(if(cause = 'shrinking', change, 0))::DECIMAL(22, 2) AS from_shrinking,
       sum(if(cause = 'unknown', change, 0))::DECIMAL(22, 2) AS from_unknown,
       coalesce(sum(now), 0)::DECIMAL(22, 2) AS revenue
FROM compared
GROUP BY m
