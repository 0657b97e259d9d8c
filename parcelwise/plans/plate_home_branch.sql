-- Home branch per plate.
-- Begins with shared/route_steps.sql
SELECT * FROM home
