-- First-visit and delivery SLA verdicts per shipper and client code.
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
v AS (
  SELECT j.*, date_diff('day', vl_fecha_ge,
      CASE WHEN primer_visita IS NULL OR primer_visita = DATE '1900-01-01' OR chk_primer_visita IN ('NT', 'ST')
           THEN fecha_entrega ELSE primer_visita END) AS dv,
    date_diff('day', vl_fecha_ge, fecha_entrega) AS de
  FROM j
),
w AS (
  SELECT *, CASE WHEN dv >= 0 THEN dv END AS dias_visita, CASE WHEN de < 0 THEN 0 ELSE de END AS dias_entrega FROM v
)
SELECT shipper, cli_codigo, gui_numero, vl_fecha_ge, sla, CAST(dias_visita AS INTEGER) AS dias_visita,
  CAST(dias_entrega AS INTEGER) AS dias_entrega,
  CASE WHEN sla IS NULL THEN 'CP sin SLA' WHEN dias_visita <= sla THEN 'CUMPLE VISITA' ELSE 'NO CUMPLE VISITA' END AS cumple_visita,
  CASE WHEN sla IS NULL THEN 'CP sin SLA' WHEN dias_entrega <= sla THEN 'CUMPLE ENTREGA' ELSE 'NO CUMPLE ENTREGA' END AS cumple_entrega
FROM (SELECT *, row_number() OVER (PARTITION BY shipper, cli_codigo ORDER BY vl_fecha_ge DESC NULLS LAST, gui_numero DESC,
  dias_visita ASC NULLS LAST, dias_entrega ASC NULLS LAST, sla ASC NULLS LAST) AS rn FROM w) t WHERE rn = 1
