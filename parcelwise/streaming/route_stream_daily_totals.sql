-- Daily totals per client site over the whole route feed (batch statement of the stream's result).
WITH r AS (
  SELECT fecha, svc, route_id, max(envios_despachados) AS d, max(envios_entregados) AS e, max(km_recorridos) AS k
  FROM route_runs GROUP BY fecha, svc, route_id
)
SELECT fecha, svc, count(*) AS rutas, CAST(COALESCE(sum(d), 0) AS BIGINT) AS despachados,
  CAST(COALESCE(sum(e), 0) AS BIGINT) AS entregados, sum(k) AS km
FROM r GROUP BY fecha, svc
