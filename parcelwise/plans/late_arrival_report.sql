-- Checkpoints that arrived more than a day late, by arrival day and branch.
WITH c AS (SELECT *, epoch_us(loaded_at) - epoch_us(chk_fecha) AS delay FROM checkpoints)
SELECT CAST(loaded_at AS DATE) AS llegada, sucursal, count(*) AS filas,
  count(*) FILTER (WHERE delay > 86400000000) AS tardias,
  max(delay) FILTER (WHERE delay > 86400000000) / 3600000000.0 AS max_horas
FROM c GROUP BY 1, 2 HAVING count(*) FILTER (WHERE delay > 86400000000) > 0
