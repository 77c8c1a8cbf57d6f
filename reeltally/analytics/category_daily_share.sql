WITH reached AS (
    SELECT rental_date::DATE AS rental_day, category_id, rental_id
    FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT rental_date::DATE) FROM rental)) AS rental_day FROM category
)
SELECT rental_day, category_id, name,
       count(DISTINCT rental_id) AS rentals,
       rentals / nullif(sum(rentals) OVER (PARTITION BY rental_day), 0) AS share,
       rank() OVER (PARTITION BY rental_day ORDER BY rentals DESC) AS day_rank
FROM grid LEFT JOIN reached USING (rental_day, category_id)
GROUP BY 1, 2, 3
