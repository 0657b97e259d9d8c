-- Enabled drivers and their trucks.
-- Begins with shared/fleet_steps.sql
,
j AS (
  SELECT dm.cod_chofer, dm.nombre, tm.nro_camion, tm.patente, tm.inhabilitado AS ti,
    sum(CASE WHEN tm.nro_camion IS NOT NULL AND tm.inhabilitado = false THEN 1 ELSE 0 END) OVER (PARTITION BY dm.cod_chofer) AS npref,
    row_number() OVER (PARTITION BY dm.cod_chofer ORDER BY tm.nro_camion ASC NULLS LAST, tm.patente ASC NULLS LAST) AS rn
  FROM dm LEFT JOIN tm ON tm.cod_chofer = dm.cod_chofer WHERE dm.inhabilitado = false
)
SELECT cod_chofer, nombre, COALESCE(CAST(nro_camion AS VARCHAR), 'SIN CAMION ASIGNADO') AS camion, patente
FROM j WHERE (npref > 0 AND nro_camion IS NOT NULL AND ti = false) OR (npref = 0 AND rn = 1)
