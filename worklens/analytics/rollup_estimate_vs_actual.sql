SELECT rollup_task_id, rollup_task_name, count(*) AS task_count, count(*) FILTER (has_estimate) AS estimated_task_count,
       coalesce(sum(estimate_hours) FILTER (has_estimate), 0) AS estimate_hours, sum(logged_hours) AS logged_hours,
       sum(estimate_variance_hours) AS estimate_variance_hours,
       sum(logged_hours) FILTER (has_estimate) / sum(estimate_hours) FILTER (has_estimate) AS estimate_ratio
FROM ${task_review} GROUP BY ALL
