-- Trip header zone surcharge against the sum of allocated parcel shares.
WITH hc AS (
  SELECT DISTINCT legajo_nro, prov_codigo, fecha_caratula,
    CASE WHEN tipo_vehiculo = 'NO APLICA' THEN 'CAMIONETA CHICA' ELSE tipo_vehiculo END AS tipo_vehiculo,
    cal_min, entregadas, devueltas, tot_zona, tot_liqui, peaje, tot_pagado, tot_a_pagar, productividad,
    fecha_liquidacion, legajo_nro || prov_codigo || strftime(fecha_caratula, '%Y%m%d') AS trip_id
  FROM trip_headers WHERE legajo_nro IS NULL OR legajo_nro <> 'P10000001'
),
p AS (
  SELECT *, legajo_nro || prov_codigo || strftime(fecha_caratula, '%Y%m%d') AS trip_id
  FROM trip_parcels WHERE legajo_nro IS NULL OR legajo_nro <> 'P10000001'
),
e AS (
  SELECT p.gui_numero, p.legajo_nro, p.prov_codigo, p.fecha_caratula, p.nro_caratula, p.id_producto,
    p.id_shipper, p.farma, p.codigo_postal,
    CASE WHEN p.chk_codigo IN ('DL', 'DV') AND p.prov_codigo = 'FAR' THEN 1 ELSE p.zona END AS zona,
    p.chk_codigo, p.tarifa_base, p.peso_utiliza, p.peso_total, p.costo_paq, p.p_pagado, p.trip_id,
    hc.tipo_vehiculo AS h_tipo_vehiculo, hc.cal_min AS h_cal_min, hc.entregadas AS h_entregadas,
    hc.devueltas AS h_devueltas, hc.tot_zona AS h_tot_zona, hc.tot_liqui AS h_tot_liqui, hc.peaje AS h_peaje,
    hc.tot_pagado AS h_tot_pagado, hc.tot_a_pagar AS h_tot_a_pagar, hc.productividad AS h_productividad,
    COALESCE(hc.entregadas, 0) + COALESCE(hc.devueltas, 0) AS piezas
  FROM p LEFT JOIN hc ON p.trip_id = hc.trip_id
),
z AS (
  SELECT e.*, CASE WHEN EXISTS (
      SELECT 1 FROM zone_surcharges s
      WHERE s.prov_codigo = e.prov_codigo AND s.zona_max = e.zona AND s.tot_zona IS NOT NULL
        AND s.vigencia_desde <= e.fecha_caratula
        AND (s.vigencia_hasta IS NULL OR e.fecha_caratula <= s.vigencia_hasta)) THEN 1 ELSE 0 END AS marca
  FROM e
),
zc AS (
  SELECT z.*, CASE WHEN trip_id IS NULL THEN marca
    ELSE SUM(marca) OVER (PARTITION BY trip_id) END AS marcadas FROM z
)
SELECT trip_id, count(*) AS lineas, count(*) FILTER (WHERE chk_codigo IN ('DL', 'DV')) AS liquidadas,
  sum(marca) AS marcadas, max(h_tot_zona) AS tot_zona,
  COALESCE(sum(CASE WHEN marca = 1 AND chk_codigo IN ('DL', 'DV') THEN h_tot_zona / marcadas ELSE 0 END), 0) AS asignado,
  max(h_tot_zona) - COALESCE(sum(CASE WHEN marca = 1 AND chk_codigo IN ('DL', 'DV') THEN h_tot_zona / marcadas ELSE 0 END), 0) AS diferencia
FROM zc WHERE trip_id IS NOT NULL GROUP BY trip_id
