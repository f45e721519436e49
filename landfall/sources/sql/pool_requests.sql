-- Each create request once, with the id that it created if it succeeded.
SELECT DISTINCT * EXCLUDE (body),
       if(status < 400 AND json_valid(body), body, 'null') ->> 'instance_pool_id' AS created_id
FROM pool_creations
