-- Routes with their valid rate row.
-- Begins with shared/route_steps.sql
SELECT * FROM matched
