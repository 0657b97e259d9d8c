-- Fleet documents keyed to their entity with the mandatory flag overridden.
-- Begins with shared/fleet_steps.sql
SELECT * FROM req
