SELECT c.*, s.captured_at, s.category
FROM card_sightings c
JOIN scrolled_screens s USING (session_id, seq)
WHERE status = 'ok'
