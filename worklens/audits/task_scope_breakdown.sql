SELECT CASE WHEN archived_on IS NULL THEN if(in_scope, 'in_scope_active', 'excluded_not_active')
            ELSE if(in_scope, 'in_scope_archived_on_or_after_cutoff', 'excluded_archived_before_cutoff') END AS scope_bucket,
       if(plain_status = '', '(null)', plain_status) AS status,
       CASE WHEN archive_text = '' THEN 'unset' WHEN archived_on IS NULL THEN 'sentinel_or_invalid' ELSE 'real' END
           AS archive_quality,
       count(*) AS record_count, count(DISTINCT project_id) AS project_count
FROM ${live_projects} GROUP BY 1, 2, 3
