WITH p AS (
    SELECT *, radians(location_latitude) AS lat, radians(location_longitude) AS lon FROM projects
    WHERE location_latitude BETWEEN -90 AND 90 AND location_longitude BETWEEN -180 AND 180),
pairs AS (
    SELECT a.project_id AS project_a, b.project_id AS project_b, a.board_number AS board_a, b.board_number AS board_b,
           2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km
    FROM p a JOIN p b ON a.project_id < b.project_id AND a.board_number <> b.board_number AND coalesce(a.parent_id <> b.parent_id, true))
SELECT * FROM pairs WHERE distance_km <= 5
