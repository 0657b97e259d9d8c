-- Parsed route rate card.
-- Begins with shared/route_steps.sql
SELECT * FROM card
