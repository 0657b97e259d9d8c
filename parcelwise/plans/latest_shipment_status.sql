-- Latest checkpoint of every tracked waybill.
WITH d AS (SELECT DISTINCT * FROM checkpoints),
r AS (
  SELECT *, row_number() OVER (PARTITION BY gui_numero ORDER BY chk_fecha DESC, loaded_at DESC, chk_codigo ASC,
    sucursal ASC NULLS LAST) AS rn, count(*) OVER (PARTITION BY gui_numero) AS eventos FROM d
)
SELECT gui_numero, chk_codigo, chk_fecha, sucursal, eventos FROM r WHERE rn = 1
