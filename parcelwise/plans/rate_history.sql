-- Dated history of the guaranteed-pay base rate.
WITH obs AS (
  SELECT fecha_caratula AS d, max(tarifa_base) AS tarifa FROM trip_parcels
  WHERE starts_with(legajo_nro, 'P2') AND tarifa_base IS NOT NULL AND fecha_caratula > DATE '2026-07-01'
  GROUP BY 1
),
ch AS (
  SELECT d, tarifa FROM (SELECT d, tarifa, lag(tarifa) OVER (ORDER BY d) AS prev FROM obs) t
  WHERE prev IS NULL OR prev <> tarifa
)
SELECT d AS desde, COALESCE(CAST(lead(d) OVER (ORDER BY d) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS hasta,
  tarifa, 0.51 * tarifa AS unidad, 64 * (0.51 * tarifa) AS minimo
FROM ch
