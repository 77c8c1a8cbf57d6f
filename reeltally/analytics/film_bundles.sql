WITH RECURSIVE links AS (
    SELECT unnest([film_a, film_b]) AS one, unnest([film_b, film_a]) AS other
    FROM (${films_rented_together})
    WHERE 20 * together >= greatest(checkouts_a, checkouts_b)
),
reached(film_id, origin) AS (
    SELECT film_id, film_id FROM film
    UNION
    SELECT other, origin FROM reached JOIN links ON one = film_id WHERE origin < other
)
SELECT film_id, min(origin) AS bundle_id, count(*) OVER (PARTITION BY bundle_id) AS bundle_size
FROM reached
GROUP BY 1
