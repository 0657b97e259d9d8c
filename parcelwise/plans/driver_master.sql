-- Line-haul driver master.
-- Begins with shared/fleet_steps.sql
SELECT * FROM dm
