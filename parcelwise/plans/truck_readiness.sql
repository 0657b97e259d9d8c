-- Truck readiness.
-- Begins with shared/fleet_steps.sql
,
tr AS (SELECT id_tabla, min(nombre) AS transportista FROM fleet_units WHERE entidad = 'Transportistas' AND inhabilitado = false GROUP BY 1)
SELECT tm.nro_camion, tm.patente,
  CASE WHEN tm.cod_chofer IS NULL THEN 'Sin Chofer Asignado' ELSE ch.estado END AS estado_chofer,
  ca.estado AS estado_camion,
  CASE WHEN tm.nro_semi IS NULL THEN 'Sin Semi' ELSE se.estado END AS estado_semi,
  CASE WHEN (CASE WHEN tm.cod_chofer IS NULL THEN 'Sin Chofer Asignado' ELSE ch.estado END) = 'OK' AND ca.estado = 'OK'
    THEN 'OK' ELSE 'NO OK' END AS listo,
  tr.transportista
FROM tm LEFT JOIN ec ch ON ch.clave = 'Choferes - ' || CAST(tm.cod_chofer AS VARCHAR)
LEFT JOIN ec ca ON ca.clave = tm.clave
LEFT JOIN ec se ON se.clave = 'Semis - ' || CAST(tm.nro_semi AS VARCHAR)
LEFT JOIN tr ON tr.id_tabla = tm.cod_transp
WHERE tm.inhabilitado = false
