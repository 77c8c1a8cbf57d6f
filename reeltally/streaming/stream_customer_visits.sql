WITH moments AS (
    SELECT customer_id, rental_date, count(*) AS scans,
           rental_date <= lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date)
               + INTERVAL 30 MINUTE AS continues
    FROM rental WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY customer_id ORDER BY rental_date) AS visit
    FROM moments
)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end,
       sum(scans)::BIGINT AS rentals
FROM numbered
GROUP BY customer_id, visit
