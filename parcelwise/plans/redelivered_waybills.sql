-- Waybills seen on more than one manifest.
WITH g AS (
  SELECT gui_numero, count(DISTINCT nro_caratula) AS intentos, min(fecha_caratula) AS primera, max(fecha_caratula) AS ultima
  FROM trip_parcels GROUP BY gui_numero HAVING count(DISTINCT nro_caratula) >= 2
),
l AS (
  SELECT gui_numero, chk_codigo FROM (
    SELECT gui_numero, chk_codigo, row_number() OVER (PARTITION BY gui_numero ORDER BY fecha_caratula DESC,
      nro_caratula DESC, chk_codigo ASC NULLS LAST) AS rn FROM trip_parcels) t WHERE rn = 1
)
SELECT g.gui_numero, g.intentos, g.primera, g.ultima, l.chk_codigo AS ultimo_estado FROM g JOIN l USING (gui_numero)
