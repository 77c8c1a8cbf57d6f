WITH clerks AS (
    SELECT staff_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name FROM staff
)
SELECT DISTINCT ON (rental_day)
       rental_date::DATE AS rental_day,
       name AS best_staff_name,
       count(rental_id) AS best_staff_rental_count
FROM clerks LEFT JOIN rental USING (staff_id)
GROUP BY 1, 2
ORDER BY 1, 3 DESC, 2
