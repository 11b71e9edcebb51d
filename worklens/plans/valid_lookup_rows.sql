-- The typed rows of every lookup file that breaks no rule.
SELECT file_name, cells[3] AS activity, cells[1] AS activity_group, try_cast(cells[2] AS BIGINT) AS ag_sort,
       try_cast(cells[4] AS BIGINT) AS activity_sort, cells[5] AS color
FROM ${lookup_file_lines} ANTI JOIN ${reference_file_violations} USING (file_name)
WHERE line > 1
