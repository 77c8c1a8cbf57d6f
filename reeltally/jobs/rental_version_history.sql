WITH steps AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY rental_id ORDER BY change_id NULLS FIRST) AS valid_to
    FROM (
        SELECT * FROM rental
        UNION ALL BY NAME
        SELECT DISTINCT * FROM rental_feed
        WHERE op = 'D' OR (op IN ('I', 'U') AND rental_date IS NOT NULL)
    )
)
SELECT rental_id,
       row_number() OVER (PARTITION BY rental_id ORDER BY change_id NULLS FIRST) AS version_no,
       change_id, rental_date, return_date, inventory_id, customer_id, staff_id,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM steps
WHERE op IS DISTINCT FROM 'D'
