WITH latest AS (
    SELECT DISTINCT ON (rental_id) *
    FROM rental_feed
    WHERE op = 'D' OR (op IN ('I', 'U') AND rental_date IS NOT NULL)
    ORDER BY rental_id, change_id DESC
)
SELECT rental_id, rental_date, return_date, inventory_id, customer_id, staff_id
FROM rental ANTI JOIN latest USING (rental_id)
UNION ALL
SELECT rental_id, rental_date, return_date, inventory_id, customer_id, staff_id
FROM latest WHERE op <> 'D'
