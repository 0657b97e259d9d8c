-- Truck master.
-- Begins with shared/fleet_steps.sql
SELECT * FROM tm
