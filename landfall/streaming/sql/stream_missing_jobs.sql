-- uses: validate_jobs
SELECT *, count(*) AS missing_count FROM validate_jobs GROUP BY ALL
