-- The verdicts that the job match model scores: the later ones whose two jobs were captured.
-- uses: moves, keyed_records
SELECT review_id, same_job FROM job_reviews JOIN moves USING (migration_id)
JOIN keyed_records AS s ON s.resource = 'jobs' AND s.workspace = source AND s.id = source_job_id
JOIN keyed_records AS t ON t.resource = 'jobs' AND t.workspace = target AND t.id = target_job_id
WHERE reviewed_at >= TIMESTAMPTZ '2025-01-17 00:00:00Z'
