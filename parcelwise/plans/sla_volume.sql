-- Daily SLA volume by branch for parcels and postal items.
WITH so AS (
  SELECT gui_numero, peso_final_cubi AS peso FROM (
    SELECT *, row_number() OVER (PARTITION BY gui_numero ORDER BY chk_fecha DESC, peso_final_cubi DESC NULLS LAST) AS rn
    FROM checkpoints WHERE chk_codigo = 'SO') t WHERE rn = 1
),
u AS (
  SELECT 'Paquetería' AS tipo, s.sucursal, s.vl_fecha_ge AS fecha,
    CASE WHEN so.peso IS NULL OR so.peso = 0 THEN 1.0 ELSE so.peso END AS peso
  FROM shipments s LEFT JOIN so USING (gui_numero)
  WHERE s.vl_fecha_ge IS NOT NULL AND s.vl_fecha_ge <> DATE '1900-01-01'
  UNION ALL
  SELECT 'Postal', prov_codigo, fecha_caratula, 1.0 FROM trip_parcels
  WHERE id_producto IS NOT NULL AND id_producto <> 148 AND fecha_caratula >= DATE '2025-12-01'
)
SELECT tipo, sucursal, fecha, count(*) AS envios, sum(peso) AS peso FROM u GROUP BY 1, 2, 3
