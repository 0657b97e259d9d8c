-- Working-day lead times on the data calendar.
WITH sh AS (
  SELECT *, CAST(CASE servicio_urbano WHEN 4 THEN 2 WHEN 5 THEN 3 WHEN 17 THEN 5 END AS INTEGER) AS sla,
    CAST(servicio_urbano AS VARCHAR) || ' - ' || cp AS clave_sla
  FROM shipments
  WHERE vl_fecha_ge >= DATE '2026-09-30' - INTERVAL 100 DAY AND vl_fecha_ge <= DATE '2026-09-30'
    AND (servicio_urbano IN (4, 5, 17) OR shipper IN (4201))
),
ms AS (
  SELECT gui_numero,
    max(CASE WHEN chk_codigo = 'RC' AND d >= DATE '2026-06-22' THEN d END) AS fecha_rc,
    max(CASE WHEN chk_codigo = 'AS' AND d >= DATE '2026-06-22' THEN d END) AS fecha_as,
    max(CASE WHEN chk_codigo = 'DV' AND d >= DATE '2026-06-22' THEN d END) AS fecha_dv,
    min(CASE WHEN chk_codigo IN ('DL', 'EI') THEN d END) AS fecha_entrega
  FROM (SELECT gui_numero, chk_codigo, CAST(chk_fecha AS DATE) AS d FROM checkpoints) c
  WHERE d <= DATE '2026-09-30' AND ((chk_codigo IN ('RC', 'AS', 'DV') AND d >= DATE '2026-06-22')
     OR (chk_codigo IN ('DL', 'EI') AND d >= DATE '2026-04-03'))
  GROUP BY gui_numero
),
j AS (SELECT sh.*, ms.fecha_rc, ms.fecha_as, ms.fecha_dv, ms.fecha_entrega FROM sh LEFT JOIN ms USING (gui_numero)),
cal AS (
  SELECT CAST(g AS DATE) AS fecha FROM (
    SELECT min(vl_fecha_ge) FILTER (WHERE vl_fecha_ge <> DATE '1900-01-01') AS lo,
           max(vl_fecha_ge) FILTER (WHERE vl_fecha_ge <> DATE '1900-01-01') AS hi FROM sh) b,
    generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
),
hol AS (SELECT CAST(unnest(['2025-12-08', '2025-12-25', '2026-01-01', '2026-03-24', '2026-04-03', '2026-05-01',
  '2026-05-25', '2026-07-09', '2026-12-25']) AS DATE) AS fecha),
c2 AS (
  SELECT fecha, isodow(fecha) <= 5 AND fecha NOT IN (SELECT fecha FROM hol) AS habil,
    CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
    ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre',
     'diciembre'][month(fecha)] AS nombre_mes,
    CAST(floor((dayofyear(fecha) - 1 + isodow(make_date(year(fecha), 1, 1)) - 1) / 7) + 1 AS INTEGER) AS semana
  FROM cal
),
h AS (SELECT fecha, sum(CASE WHEN habil THEN 1 ELSE 0 END) OVER (ORDER BY fecha) AS h FROM c2)
SELECT j.gui_numero, j.fecha_pi, j.fecha_as, j.fecha_entrega,
  CAST(CASE WHEN has.h - hpi.h >= 0 THEN has.h - hpi.h END AS INTEGER) AS lead_as,
  CAST(CASE WHEN hdl.h - has.h >= 0 THEN hdl.h - has.h END AS INTEGER) AS last_mile
FROM j LEFT JOIN h hpi ON hpi.fecha = j.fecha_pi LEFT JOIN h has ON has.fecha = j.fecha_as
LEFT JOIN h hdl ON hdl.fecha = j.fecha_entrega
