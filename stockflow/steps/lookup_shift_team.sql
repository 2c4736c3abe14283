SELECT p.*, s.shift_id AS known_shift_id, s.team_id, t.team_code, t.team_name
FROM receipt_postings p
LEFT JOIN plant_master s ON s.kind = 'shifts' AND s.shift_id = p.shift_id
LEFT JOIN plant_master t ON t.kind = 'teams' AND t.team_id = s.team_id
