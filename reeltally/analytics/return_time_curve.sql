WITH loans AS (
    SELECT rental_duration,
           (SELECT max(rental_date) FROM rental) AS check_time,
           coalesce(return_date <= (SELECT max(rental_date) FROM rental), false) AS is_back,
           rental_date, return_date
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE return_date IS NULL OR return_date >= rental_date
),
steps AS (
    SELECT rental_duration,
           date_sub('day', rental_date, if(is_back, return_date, check_time)) AS days_held,
           count(*) FILTER (is_back) AS returned,
           count(*) FILTER (NOT is_back) AS still_open
    FROM loans
    GROUP BY ALL
),
risks AS (
    SELECT *, sum(returned + still_open)
                  OVER (PARTITION BY rental_duration ORDER BY days_held DESC)::BIGINT AS at_risk
    FROM steps
)
SELECT rental_duration, days_held, at_risk, returned, still_open,
       product(1 - returned / at_risk)
           OVER (PARTITION BY rental_duration ORDER BY days_held) AS share_out
FROM risks
