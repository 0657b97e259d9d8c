-- Reporting calendar over the shipments' start dates.
WITH cal AS (
  SELECT CAST(g AS DATE) AS fecha FROM (
    SELECT min(vl_fecha_ge) FILTER (WHERE vl_fecha_ge <> DATE '1900-01-01') AS lo,
           max(vl_fecha_ge) FILTER (WHERE vl_fecha_ge <> DATE '1900-01-01') AS hi FROM shipments) b,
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
)
SELECT fecha, habil, anio, mes, nombre_mes, semana, CAST(anio AS VARCHAR) || ' - ' || CAST(semana AS VARCHAR) AS etiqueta_semana,
  'Tri' || CAST(quarter(fecha) AS VARCHAR) || ' - ' || CAST(anio AS VARCHAR) AS trimestre,
  'Sem ' || CASE WHEN mes <= 6 THEN '1' ELSE '2' END || ' - ' || CAST(anio AS VARCHAR) AS semestre,
  'Bi ' || CAST(CAST(ceil(mes / 2) AS INTEGER) AS VARCHAR) || ' - ' || CAST(anio AS VARCHAR) AS bimestre,
  'Cu ' || CAST(CAST(ceil(mes / 4) AS INTEGER) AS VARCHAR) || ' - ' || CAST(anio AS VARCHAR) AS cuatrimestre
FROM c2
