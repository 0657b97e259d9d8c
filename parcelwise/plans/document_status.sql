-- Fleet document status as of 2026-09-30.
-- Begins with shared/fleet_steps.sql
SELECT * FROM ds
