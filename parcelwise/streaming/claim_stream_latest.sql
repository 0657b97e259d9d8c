-- Latest status per claim case over the whole claim feed (batch statement of the stream's result).
WITH c AS (
  SELECT *, CASE estado WHEN 'Esperando comprobante' THEN 1 WHEN 'Sin comprobante cargado' THEN 1
    WHEN 'Pendiente de revision' THEN 2 WHEN 'Comprobante cargado' THEN 2 WHEN 'Revision en curso' THEN 3
    WHEN 'Con penalidad' THEN 3 WHEN 'Anulado' THEN 4 WHEN 'Enviado a facturacion' THEN 4 END AS rango,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(valor_de_la_compra, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS valor
  FROM claim_updates
),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_del_caso ORDER BY fecha_estado DESC,
    COALESCE(rango, 0) DESC, estado ASC NULLS LAST, valor DESC NULLS LAST) AS rn FROM c) t WHERE rn = 1
),
n AS (SELECT id_del_caso, count(DISTINCT (estado, fecha_estado)) AS cambios FROM c GROUP BY id_del_caso)
SELECT p.id_del_caso, p.estado, p.fecha_estado, n.cambios, p.valor FROM p JOIN n USING (id_del_caso)
