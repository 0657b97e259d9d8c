-- Enriched marketplace routes.
-- Begins with shared/route_steps.sql
SELECT * FROM enr
