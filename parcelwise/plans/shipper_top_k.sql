-- Top ten shippers per month by parcel lines.
WITH c AS (
  SELECT strftime(fecha_caratula, '%Y%m') AS mes, id_shipper, count(*) AS lineas
  FROM trip_parcels WHERE id_shipper IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY mes ORDER BY lineas DESC, id_shipper) AS rango,
    sum(lineas) OVER (PARTITION BY mes) AS total FROM c
)
SELECT mes, CAST(rango AS INTEGER) AS rango, id_shipper, lineas, lineas / total AS share FROM r WHERE rango <= 10
