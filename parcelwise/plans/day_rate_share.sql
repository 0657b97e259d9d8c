-- Day-rate top-up of chassis and large-van trips spread over their pieces.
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
d AS (
  SELECT e.*, CASE
    WHEN (starts_with(h_tipo_vehiculo, 'CHASIS') OR h_tipo_vehiculo = 'CAMIONETA GRANDE')
         AND h_cal_min IS DISTINCT FROM 'NO'
    THEN COALESCE(h_tot_a_pagar, 0) - CASE WHEN starts_with(h_tipo_vehiculo, 'CHASIS')
         THEN COALESCE(h_tot_liqui, 0) + COALESCE(h_peaje, 0) + COALESCE(h_tot_zona, 0)
         ELSE COALESCE(h_tot_pagado, 0) END
    END AS top_up
  FROM e
)
SELECT gui_numero, trip_id, top_up, CASE
  WHEN chk_codigo IS NULL OR chk_codigo NOT IN ('DL', 'DV') THEN 0
  WHEN piezas = 0 THEN NULL
  ELSE top_up / piezas END AS share
FROM d
