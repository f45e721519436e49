-- uses: field_level_drift
SELECT resource, field,
       CAST(row_number() OVER (PARTITION BY resource, field
            ORDER BY count(*) DESC, source_value NULLS FIRST, target_value NULLS FIRST) AS INTEGER)
           AS rank,
       source_value, target_value, count(*) AS occurrences,
       count(DISTINCT migration_id) AS migrations
FROM field_level_drift GROUP BY resource, field, source_value, target_value QUALIFY rank <= 5
