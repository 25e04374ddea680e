-- Each customer id's latest name from the changelog.
WITH l AS (SELECT customer_id, (ARRAY_AGG({'first_name': first_name, 'last_name': last_name, 'record_ts': record_ts}
                                          ORDER BY record_ts DESC, part DESC, record_offset DESC))[1] AS v
           FROM customer_names GROUP BY customer_id)
SELECT customer_id, v.first_name AS first_name, v.last_name AS last_name, v.record_ts AS record_ts FROM l
