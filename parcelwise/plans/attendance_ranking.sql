-- Best attendance score per staff-day across manifests, routes and trips.
-- Begins with shared/route_steps.sql
,
m AS (
  SELECT DISTINCT * FROM trip_headers
  WHERE fecha_caratula >= DATE '2026-09-30' - INTERVAL 60 DAY AND fecha_caratula <= DATE '2026-09-30'
    AND tipo_vehiculo IS NOT NULL
),
st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY legajo_nro ORDER BY CASE WHEN ref_estado = 'AC' THEN 0 ELSE 1 END,
    id_legajo DESC, sucursal ASC NULLS LAST, empresa ASC NULLS LAST, apellido_y_nombre ASC NULLS LAST) AS rn FROM staff_jobs) t
  WHERE rn = 1
),
ma AS (
  SELECT m.legajo_nro, m.fecha_caratula AS fecha, m.prov_codigo AS sucursal, any_value(st.apellido_y_nombre) AS apellido_y_nombre,
    any_value(st.empresa) AS empresa,
    m.legajo_nro || '_' || strftime(m.fecha_caratula, '%Y%m%d') || '_U3_' || m.prov_codigo AS clave,
    CAST(sum(COALESCE(m.entregadas, 0) + COALESCE(m.devueltas, 0)) AS BIGINT) AS piezas,
    CASE WHEN max(m.productividad) > 1 THEN max(m.productividad) / 100 ELSE max(m.productividad) END AS productividad
  FROM m JOIN st ON m.legajo_nro = st.legajo_nro
  WHERE st.empresa IS NULL OR st.empresa NOT IN ('SIN DATO', 'MONOTRIBUTISTA')
  GROUP BY 1, 2, 3
),
u AS (
  SELECT legajo_nro AS persona, fecha, sucursal, 'U3' AS fuente, piezas, productividad FROM ma
  UNION ALL
  SELECT COALESCE(legajo_nro, 'PATENTE: ' || patente), fecha, sucursal, 'CARRITOS', q_shp, delivery_success FROM att
  UNION ALL
  SELECT legajo_nro, fecha_caratula, prov_codigo, 'VIAJES', COALESCE(entregadas, 0) + COALESCE(devueltas, 0),
    CASE WHEN productividad > 1 THEN productividad / 100 ELSE productividad END
  FROM trip_headers WHERE fecha_caratula > DATE '2026-01-01' AND starts_with(legajo_nro, 'P')
),
sc AS (
  SELECT *, CAST(5 + CASE WHEN piezas IS NULL THEN 0 WHEN piezas >= 70 THEN 3 WHEN piezas >= 50 THEN 2 ELSE 1 END
    + CASE WHEN productividad IS NULL THEN 0 WHEN productividad >= 0.95 THEN 5 WHEN productividad >= 0.9 THEN 4
           WHEN productividad >= 0.8 THEN 3 WHEN productividad >= 0.7 THEN 2 ELSE 1 END AS INTEGER) AS puntos
  FROM u
)
SELECT persona, fecha, sucursal, puntos, fuente, piezas, productividad FROM (
  SELECT *, row_number() OVER (PARTITION BY persona, fecha, sucursal ORDER BY puntos DESC, fuente ASC,
    piezas DESC NULLS LAST, productividad DESC NULLS LAST) AS rn FROM sc) t
WHERE rn = 1
