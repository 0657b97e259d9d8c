-- Enabled trailers and carriers with their keys.
-- Begins with shared/fleet_steps.sql
SELECT u.entidad, u.id_tabla, u.entidad || ' - ' || CAST(u.id_tabla AS VARCHAR) AS clave,
  upper(regexp_replace(CASE WHEN u.entidad = 'Semis' THEN u.patente ELSE u.nombre END, '^\s+|\s+$', '', 'g')) AS etiqueta,
  u.cod_transp, CASE WHEN u.entidad = 'Transportistas' THEN ec.estado END AS estado
FROM fleet_units u LEFT JOIN ec ON u.entidad || ' - ' || CAST(u.id_tabla AS VARCHAR) = ec.clave
WHERE u.entidad IN ('Semis', 'Transportistas') AND u.inhabilitado = false
