WITH visits AS (
    SELECT DISTINCT customer_id, rental_date::DATE AS day,
           min(day) OVER (PARTITION BY customer_id) AS first_day
    FROM rental JOIN renter USING (customer_id)
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_day FROM visits
),
recent AS (
    SELECT calendar_day, first_day, min(calendar_day - day) AS idle, count(*) AS days
    FROM calendar JOIN visits ON day BETWEEN calendar_day - 28 AND calendar_day
    GROUP BY calendar_day, first_day, customer_id
)
SELECT calendar_day,
       count(*) FILTER (idle < 1) AS customers_1d,
       count(*) FILTER (idle < 7) AS customers_7d,
       count(*) FILTER (idle < 28) AS customers_28d,
       count(*) FILTER (first_day = calendar_day) AS new_customers,
       count(*) FILTER (idle = 0 AND days = 1 AND first_day < calendar_day) AS won_back,
       count(*) FILTER (idle = 28) AS lapsed
FROM calendar LEFT JOIN recent USING (calendar_day)
GROUP BY 1
