WITH merged AS MATERIALIZED (${merge_rental_feed}),
     accepted AS MATERIALIZED (
         SELECT * EXCLUDE (line_id, status) FROM (${load_payment_upload}) WHERE status = 'accepted'
     ),
     paid AS MATERIALIZED (
         SELECT * FROM payment ANTI JOIN accepted USING (payment_id)
         UNION ALL BY NAME SELECT * FROM accepted
     )
SELECT * FROM (
    WITH rental AS (FROM merged), payment AS (FROM paid)
    SELECT * FROM (${daily_report})
)
