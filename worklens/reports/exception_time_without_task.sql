SELECT timelog_id, log_date, date_trunc('quarter', log_date)::DATE AS log_quarter_start,
       year(log_date) || '-Q' || quarter(log_date) AS quarter_label,
       if(log_date >= DATE '2026-10-01', 'Current QTD', 'Prior quarter') AS quarter_bucket,
       user_id, user_name, user_email, logged_by_user_id, logged_by_name, project_id, project_name, category_name,
       client_name, proj_owner, project_status, project_is_archived, minutes, hours, is_billable, billable_status,
       timelog_description, synced_at
FROM ${timelog_detail} WHERE task_id IS NULL AND log_date >= DATE '2026-07-01'
