-- Daily lines per shipper with running total.
WITH d AS (SELECT id_shipper, fecha_caratula, count(*) AS lineas FROM trip_parcels WHERE id_shipper IS NOT NULL GROUP BY 1, 2)
SELECT id_shipper, fecha_caratula, lineas, sum(lineas) OVER (PARTITION BY id_shipper ORDER BY fecha_caratula) AS acumulado FROM d
