-- uses: moves, missing_objects, list_files
WITH missing AS (
    SELECT migration_id, file_path, file_type, greatest(max(size), 0) AS bytes
    FROM missing_objects JOIN moves USING (migration_id)
    JOIN (SELECT *, workspace AS source FROM list_files) USING (source, file_path, file_type)
    GROUP BY ALL
)
SELECT migration_id,
       CAST((sum(cost) OVER (PARTITION BY migration_id ORDER BY file_path, file_type) - cost)
            // (64 * 1024 * 1024) AS BIGINT) AS batch_no,
       file_path, file_type, bytes
FROM (SELECT *, bytes + 1024 * 1024 AS cost FROM missing)
