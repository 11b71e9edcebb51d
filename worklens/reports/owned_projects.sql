-- Each project once, with its owner's name.
SELECT p.*, p.name AS project_name, o.full_name AS proj_owner
FROM (SELECT DISTINCT * FROM projects) p LEFT JOIN people o ON o.user_id = p.owner_id
