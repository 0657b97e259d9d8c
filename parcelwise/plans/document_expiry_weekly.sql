-- Mandatory documents expiring per week over the next 90 days.
-- Begins with shared/fleet_steps.sql
SELECT entidad, CAST(date_trunc('week', fecha_vto) AS DATE) AS semana, count(*) AS documentos, count(DISTINCT clave) AS entidades
FROM req WHERE obligatorio = 'TRUE' AND fecha_vto >= DATE '2026-09-30' AND fecha_vto <= DATE '2026-12-29'
GROUP BY 1, 2
