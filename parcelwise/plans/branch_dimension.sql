-- Branch dimension with parsed coordinates.
SELECT cod_suc AS sucursal, nombre,
  TRY_CAST(CASE WHEN strpos(lat_long, ', ') > 0 THEN substr(lat_long, 1, strpos(lat_long, ', ') - 1) ELSE lat_long END AS DOUBLE) AS latitud,
  TRY_CAST(CASE WHEN strpos(lat_long, ', ') > 0 THEN substr(lat_long, strpos(lat_long, ', ') + 2) END AS DOUBLE) AS longitud,
  region
FROM branches
