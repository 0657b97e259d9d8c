-- Dated rate card groups whose validity intervals overlap (pairs counted by brute force).
WITH card AS (
  SELECT 'rutas' AS card, substr(ta, 1, 3) AS sucursal, COALESCE(distancia, 0) AS zona,
    NULLIF(regexp_extract(ta, '\((.*?)\)', 1), '') AS turno, vigencia AS desde, fin AS hasta FROM route_rates
  UNION ALL
  SELECT 'zonas', prov_codigo, zona_max, NULL, vigencia_desde, vigencia_hasta FROM zone_surcharges
),
n AS (SELECT row_number() OVER () AS id, * FROM card),
g AS (SELECT card, sucursal, zona, turno, count(*) AS filas FROM n GROUP BY ALL),
p AS (
  SELECT a.card, a.sucursal, a.zona, a.turno, count(*) AS pares
  FROM n a JOIN n b ON a.card = b.card AND a.sucursal IS NOT DISTINCT FROM b.sucursal AND a.zona IS NOT DISTINCT FROM b.zona
    AND a.turno IS NOT DISTINCT FROM b.turno AND a.id < b.id
    AND COALESCE(a.hasta, DATE '9999-12-31') >= b.desde AND COALESCE(b.hasta, DATE '9999-12-31') >= a.desde
  GROUP BY ALL
)
SELECT g.card, g.sucursal, g.zona, g.turno, g.filas, p.pares
FROM g JOIN p ON g.card = p.card AND g.sucursal IS NOT DISTINCT FROM p.sucursal AND g.zona IS NOT DISTINCT FROM p.zona
  AND g.turno IS NOT DISTINCT FROM p.turno
