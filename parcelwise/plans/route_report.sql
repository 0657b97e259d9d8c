-- Typed route report with plate marker removed.
-- Begins with shared/route_steps.sql
SELECT * FROM rep
