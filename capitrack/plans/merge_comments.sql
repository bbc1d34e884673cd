-- Labelled comments; the stored history carries only general comments.
SELECT seq, project_id, CASE WHEN comments IS NULL THEN NULL ELSE 'GENERAL: ' || comments END AS merged_comments
FROM history
