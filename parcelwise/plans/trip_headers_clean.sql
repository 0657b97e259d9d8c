-- Cleaned trip headers: excluded carrier dropped, placeholder vehicle renamed, trip id added.
SELECT legajo_nro, prov_codigo, fecha_caratula,
  CASE WHEN tipo_vehiculo = 'NO APLICA' THEN 'CAMIONETA CHICA' ELSE tipo_vehiculo END AS tipo_vehiculo,
  cal_min, entregadas, devueltas, tot_zona, tot_liqui, peaje, tot_pagado, tot_a_pagar, productividad,
  fecha_liquidacion, legajo_nro || prov_codigo || strftime(fecha_caratula, '%Y%m%d') AS trip_id
FROM trip_headers
WHERE legajo_nro IS NULL OR legajo_nro <> 'P10000001'
