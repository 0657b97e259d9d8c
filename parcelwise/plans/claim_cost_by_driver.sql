-- Claim exposure per carrier.
WITH cc AS (
  SELECT CAST(id_del_caso AS VARCHAR) AS id_del_caso, CAST(fecha_del_caso AS DATE) AS fecha_caso, estado,
    CAST(fecha_estado AS DATE) AS fecha_estado,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(valor_de_la_compra, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS valor_compra,
    estacion_de_origen, CAST(id_del_conductor AS VARCHAR) AS id_del_conductor
  FROM claim_updates
),
rk AS (
  SELECT cc.*, CAST(CASE estado WHEN 'Esperando comprobante' THEN 1 WHEN 'Sin comprobante cargado' THEN 1
    WHEN 'Pendiente de revision' THEN 2 WHEN 'Comprobante cargado' THEN 2 WHEN 'Revision en curso' THEN 3
    WHEN 'Con penalidad' THEN 3 WHEN 'Anulado' THEN 4 WHEN 'Enviado a facturacion' THEN 4 END AS INTEGER) AS rango
  FROM cc
),
pc AS (
  SELECT id_del_caso, max(valor_compra) AS valor, max(rango) AS top FROM rk GROUP BY id_del_caso
),
lc AS (
  SELECT id_del_caso, id_del_conductor AS cond FROM (
    SELECT *, row_number() OVER (PARTITION BY id_del_caso ORDER BY fecha_estado DESC, id_del_conductor ASC NULLS LAST) AS rn
    FROM rk) t WHERE rn = 1
)
SELECT cond AS id_del_conductor, count(*) AS casos, count(*) FILTER (WHERE top IS NULL OR top < 4) AS abiertos,
  sum(valor) AS valor_total
FROM pc JOIN lc USING (id_del_caso) GROUP BY cond
