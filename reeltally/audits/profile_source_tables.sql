-- Each cell becomes its text and a sort key: numbers and times by value, text by its bytes.
WITH tables AS (
    SELECT 'rental' AS table_name, to_json(rental) AS line FROM rental
    UNION ALL SELECT 'payment', to_json(payment) FROM payment
    UNION ALL SELECT 'inventory', to_json(inventory) FROM inventory
    UNION ALL SELECT 'film', to_json(film) FROM film
    UNION ALL SELECT 'film_category', to_json(film_category) FROM film_category
    UNION ALL SELECT 'category', to_json(category) FROM category
    UNION ALL SELECT 'renter', to_json(renter) FROM renter
    UNION ALL SELECT 'address', to_json(address) FROM address
    UNION ALL SELECT 'city', to_json(towns) FROM city AS towns
    UNION ALL SELECT 'staff', to_json(staff) FROM staff
),
listed AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE table_name IN ('rental', 'payment', 'inventory', 'film', 'film_category',
                         'category', 'renter', 'address', 'city', 'staff')
),
counts AS (
    SELECT table_name, column_name, data_type, line ->> column_name AS cell, count(line) AS n
    FROM listed LEFT JOIN tables USING (table_name)
    GROUP BY ALL
),
cells AS (
    SELECT *,
           CASE data_type
               WHEN 'TIMESTAMP' THEN strftime(cell::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f')
               WHEN 'DECIMAL(12,2)' THEN cell::DECIMAL(12, 2)::VARCHAR
               ELSE cell END AS shown,
           (if(data_type = 'VARCHAR', 0, coalesce(try_cast(cell AS DECIMAL(22, 2)), 0)), shown)
               AS position
    FROM counts
)
SELECT table_name, column_name,
       sum(n)::BIGINT AS total_rows,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_rows,
       count(cell) AS distinct_values,
       first(shown ORDER BY position) FILTER (cell IS NOT NULL) AS min_value,
       last(shown ORDER BY position) FILTER (cell IS NOT NULL) AS max_value,
       first(shown ORDER BY n DESC, position) FILTER (cell IS NOT NULL) AS top_value,
       max(if(cell IS NULL, 0, n)) AS top_rows
FROM cells
GROUP BY ALL
