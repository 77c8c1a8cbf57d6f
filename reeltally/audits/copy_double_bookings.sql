SELECT later.rental_id, later.inventory_id, later.rental_date,
       count(*) AS blockers,
       first(earlier.rental_id ORDER BY earlier.rental_date, earlier.rental_id) AS first_blocker_id
FROM rental later JOIN rental earlier USING (inventory_id)
WHERE (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
  AND (earlier.return_date IS NULL OR earlier.return_date > later.rental_date)
GROUP BY 1, 2, 3
