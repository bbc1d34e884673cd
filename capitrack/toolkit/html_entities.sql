-- Curly quotes and dashes as HTML entities.
SELECT project_id, event_id, replace(replace(replace(replace(replace(replace(project_description, '‘', '&lsquo;'), '’', '&rsquo;'), '“', '&ldquo;'), '”', '&rdquo;'), '–', '&ndash;'), '—', '&mdash;') AS description_html FROM project_events
