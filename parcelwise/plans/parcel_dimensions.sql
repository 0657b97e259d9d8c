-- Latest sorter weight and dimensions per waybill and branch over the last 365 days.
WITH s AS (
  SELECT *, regexp_replace(equipo, '^\s+|\s+$', '', 'g') AS eq FROM checkpoints
  WHERE chk_codigo = 'SO' AND CAST(chk_fecha AS DATE) >= DATE '2025-09-30' AND CAST(chk_fecha AS DATE) <= DATE '2026-09-30'
    AND (id_shipper IS NULL OR id_shipper NOT IN (4202, 4203))
)
SELECT gui_numero, sucursal, id_shipper, chk_fecha AS fecha_proc, eq AS equipo, peso_final_cubi AS peso, aforado,
  alto_cu AS alto, largo_cu AS largo, ancho_cu AS ancho
FROM (SELECT *, row_number() OVER (PARTITION BY gui_numero, sucursal ORDER BY chk_fecha DESC, loaded_at DESC,
  eq ASC NULLS LAST, peso_final_cubi DESC NULLS LAST, id_shipper ASC NULLS LAST) AS rn FROM s) t
WHERE rn = 1
