SELECT client_name, log_month AS month_start, count(*) FILTER (is_out_of_scope) AS out_of_scope_entries,
       coalesce(sum(hours) FILTER (is_out_of_scope), 0) AS out_of_scope_hours,
       coalesce(sum(hours) FILTER (NOT is_out_of_scope), 0) AS in_scope_hours,
       coalesce(sum(hours) FILTER (is_out_of_scope IS NULL), 0) AS unknown_hours,
       coalesce(sum(billable_amount) FILTER (is_out_of_scope), 0) AS out_of_scope_revenue,
       coalesce(sum(hours) FILTER (is_out_of_scope AND is_billable IS NOT TRUE), 0) AS unbilled_out_of_scope_hours
FROM ${timelog_detail} WHERE client_name IS NOT NULL GROUP BY ALL
