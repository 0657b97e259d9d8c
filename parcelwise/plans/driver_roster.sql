-- Carrier driver roster.
-- Begins with shared/route_steps.sql
SELECT * FROM roster
