WITH split AS (
    SELECT line_id, raw_line,
           [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS f
    FROM payment_upload
),
checked AS (
    SELECT line_id, f,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN len(f) <> 5 THEN 'bad_shape'
                WHEN f[1] = 'payment_id' THEN 'header'
                WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}')
                  OR NOT regexp_full_match(f[2], '[0-9]{1,18}')
                  OR NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,10}([.][0-9][0-9]?)?') THEN 'bad_amount'
                WHEN length(f[5]) <> 19 OR f[5] < '0001'
                  OR f[5] IS DISTINCT FROM try_strptime(f[5], '%Y-%m-%d %H:%M:%S')::VARCHAR
                THEN 'bad_date' END AS fault
    FROM split
),
typed AS (
    SELECT line_id, fault,
           try_cast(g[1] AS BIGINT) AS payment_id,
           try_cast(g[2] AS BIGINT) AS rental_id,
           try_cast(g[3] AS DECIMAL(12, 2)) AS amount,
           try_cast(g[4] AS BIGINT) AS customer_id,
           try_cast(g[5] AS TIMESTAMP) AS payment_date
    FROM (SELECT *, CASE WHEN fault IS NULL THEN f END AS g FROM checked)
)
SELECT line_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_id < max(line_id) OVER (PARTITION BY payment_id) THEN 'superseded'
            ELSE 'accepted' END AS status,
       payment_id, rental_id, amount, customer_id, payment_date
FROM typed
