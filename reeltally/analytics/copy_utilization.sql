-- Each copy's time is cut at every start and end; a piece counts if some rental covers it.
WITH span AS (SELECT min(rental_date) AS opening, max(rental_date) AS closing FROM rental),
loans AS (
    SELECT inventory_id, rental_date AS since, least(return_date, (SELECT closing FROM span)) AS until
    FROM rental
),
pieces AS (
    SELECT inventory_id, cut, lead(cut) OVER (PARTITION BY inventory_id ORDER BY cut) AS next_cut
    FROM (SELECT inventory_id, unnest([since, until]) AS cut FROM loans)
),
covered AS (
    SELECT inventory_id, sum(epoch_us(next_cut) - epoch_us(cut)) AS micros
    FROM pieces p SEMI JOIN loans l
      ON l.inventory_id = p.inventory_id AND since <= cut AND next_cut <= until
    GROUP BY 1
)
SELECT inventory_id, film_id,
       count(rental_id) AS rentals,
       max(rental_date) AS last_rented,
       coalesce(micros // 1000000, 0)::BIGINT AS seconds_out,
       seconds_out / (SELECT nullif(date_sub('second', opening, closing), 0) FROM span) AS utilization
FROM inventory LEFT JOIN rental USING (inventory_id) LEFT JOIN covered USING (inventory_id)
GROUP BY inventory_id, film_id, micros
