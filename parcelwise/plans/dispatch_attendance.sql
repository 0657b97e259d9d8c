-- Daily route attendance from dispatch rows.
-- Begins with shared/route_steps.sql
SELECT * FROM att
