-- Fleet entity compliance verdict.
-- Begins with shared/fleet_steps.sql
SELECT * FROM ec
