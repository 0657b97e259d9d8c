-- Settled route-days for the legacy settlement database.
-- Begins with shared/route_steps.sql
SELECT CAST(fecha AS TIMESTAMP) AS fecha, legajo_nro, patente, sucursal FROM settle
