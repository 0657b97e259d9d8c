-- Guaranteed daily pay of P20 drivers.
-- Begins with shared/route_steps.sql
,
obs AS (
  SELECT fecha_caratula AS d, max(tarifa_base) AS tarifa FROM trip_parcels
  WHERE starts_with(legajo_nro, 'P2') AND tarifa_base IS NOT NULL AND fecha_caratula > DATE '2026-07-01'
  GROUP BY 1
),
ch AS (
  SELECT d, tarifa FROM (SELECT d, tarifa, lag(tarifa) OVER (ORDER BY d) AS prev FROM obs) t
  WHERE prev IS NULL OR prev <> tarifa
),
hist AS (
  SELECT d AS desde, COALESCE(CAST(lead(d) OVER (ORDER BY d) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS hasta,
    tarifa, 0.51 * tarifa AS unidad, 64 * (0.51 * tarifa) AS minimo
  FROM ch
),
days AS (
  SELECT 'VIAJES' AS fuente, legajo_nro, fecha_caratula AS fecha, prov_codigo AS sucursal, entregadas
  FROM trip_headers WHERE starts_with(legajo_nro, 'P2') AND fecha_caratula > DATE '2026-07-15'
  UNION ALL
  SELECT 'RUTAS', legajo_nro, fecha, sucursal, envios_entregados FROM enr
  WHERE starts_with(legajo_nro, 'P2') AND fecha > DATE '2026-07-15'
)
SELECT fuente, legajo_nro, fecha, sucursal, entregadas, hist.tarifa,
  hist.minimo + CASE WHEN entregadas > 64 THEN entregadas - 64 WHEN entregadas <= 64 THEN 0 END * hist.unidad AS pago
FROM days LEFT JOIN hist ON days.fecha >= hist.desde AND days.fecha <= hist.hasta
