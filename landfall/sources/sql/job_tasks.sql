-- The tasks of the keyed jobs, in list order.
-- uses: keyed_records
SELECT workspace, id AS job_id, place, task ->> 'task_key' AS task_key,
       task ->> '$.notebook_task.notebook_path' AS notebook,
       task ->> 'existing_cluster_id' AS cluster_id, task ->> '$.run_job_task.job_id' AS called_id
FROM (SELECT workspace, id, unnest(tasks) AS task, generate_subscripts(tasks, 1) AS place
      FROM (SELECT *, json_extract(e, '$.settings.tasks[*]') AS tasks
            FROM keyed_records WHERE resource = 'jobs'))
