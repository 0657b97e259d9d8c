-- Milestone dates per waybill.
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
j AS (SELECT sh.*, ms.fecha_rc, ms.fecha_as, ms.fecha_dv, ms.fecha_entrega FROM sh LEFT JOIN ms USING (gui_numero))
SELECT * FROM ms
