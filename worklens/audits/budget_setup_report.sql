WITH p AS (
    SELECT DISTINCT project_id, name AS project_name, client_name, budget_type, archived_at IS NULL AS is_open,
           category_name IS NOT DISTINCT FROM 'Monthly Close' AS in_category,
           coalesce(budget_type = 'FINANCIAL' AND budget_capacity > 0, false) AS has_target
    FROM projects
), found AS (
    SELECT if(has_target, 'with_target', 'without_target') AS finding, * FROM p WHERE is_open AND in_category
    UNION ALL SELECT 'outside_category', * FROM p WHERE is_open AND NOT in_category AND budget_type <> ''
    UNION ALL SELECT 'several_per_client', * FROM p WHERE in_category AND has_target AND client_name <> ''
              QUALIFY count(DISTINCT project_id) OVER (PARTITION BY client_name) > 1
)
SELECT finding, project_id, project_name, client_name, budget_type FROM found
QUALIFY row_number() OVER (PARTITION BY finding, project_id
    ORDER BY project_name DESC NULLS LAST, client_name DESC NULLS LAST, budget_type DESC NULLS LAST) = 1
