-- Monthly statement per carrier from the cost breakdown.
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
),
b AS (
  SELECT gui_numero, trip_id, prov_codigo, fecha_caratula, chk_codigo, piezas,
    CASE WHEN marca = 1 AND chk_codigo IN ('DL', 'DV') THEN h_tot_zona / marcadas ELSE 0 END AS zona_share,
    CASE WHEN chk_codigo IS NULL OR chk_codigo NOT IN ('DL', 'DV') THEN 0 WHEN piezas = 0 THEN NULL
      WHEN (CASE WHEN h_tipo_vehiculo IS NOT NULL AND h_tipo_vehiculo <> 'CAMIONETA GRANDE' AND h_tipo_vehiculo <> 'CHASIS' THEN h_cal_min
                 WHEN h_tipo_vehiculo = 'CAMIONETA GRANDE' AND h_cal_min = 'NO' THEN 'NO' ELSE 'SE' END) IN ('NO', 'SE') THEN 0
      ELSE (COALESCE(h_tot_a_pagar, 0) - COALESCE(h_tot_pagado, 0)) / piezas END AS minimo_share,
    CASE WHEN chk_codigo IS NULL OR chk_codigo NOT IN ('DL', 'DV') THEN 0 WHEN piezas = 0 THEN NULL
      ELSE (CASE WHEN (starts_with(h_tipo_vehiculo, 'CHASIS') OR h_tipo_vehiculo = 'CAMIONETA GRANDE') AND h_cal_min IS DISTINCT FROM 'NO'
            THEN COALESCE(h_tot_a_pagar, 0) - CASE WHEN starts_with(h_tipo_vehiculo, 'CHASIS')
              THEN COALESCE(h_tot_liqui, 0) + COALESCE(h_peaje, 0) + COALESCE(h_tot_zona, 0) ELSE COALESCE(h_tot_pagado, 0) END END) / piezas
      END AS jornada_share,
    CASE WHEN chk_codigo IS NULL OR chk_codigo NOT IN ('DL', 'DV') THEN 0
      WHEN starts_with(h_tipo_vehiculo, 'CHASIS') THEN 0
      WHEN h_cal_min = 'SI' AND h_tipo_vehiculo IS DISTINCT FROM 'CAMIONETA GRANDE' THEN 0
      WHEN h_productividad IS NULL OR piezas = 0 THEN NULL
      ELSE (CASE WHEN (CASE WHEN h_productividad > 1 THEN h_productividad / 100 ELSE h_productividad END)
                   >= (CASE WHEN fecha_caratula >= DATE '2025-11-01' AND upper(prov_codigo) NOT IN ('CDO', 'MZA', 'RSO', 'MDP') THEN 0.90 ELSE 0.95 END)
                 THEN COALESCE(h_tot_a_pagar, 0) * (0.1 / 1.1) / piezas
                 WHEN (CASE WHEN h_productividad > 1 THEN h_productividad / 100 ELSE h_productividad END)
                   < (CASE WHEN fecha_caratula >= DATE '2025-11-01' AND upper(prov_codigo) NOT IN ('CDO', 'MZA', 'RSO', 'MDP') THEN 0.80 ELSE 0.85 END)
                 THEN -COALESCE(h_tot_a_pagar, 0) * (0.1 / 0.9) / piezas
                 ELSE 0 END) * COALESCE(p_pagado, 0) END AS productividad_share,
    CASE WHEN id_shipper = 4101 AND costo_paq > 0 THEN CASE WHEN chk_codigo = 'CA' THEN 0.2 * costo_paq ELSE 0.2 * tarifa_base END
       WHEN id_shipper = 4101 AND costo_paq IS NULL THEN NULL ELSE 0 END AS adic_designado,
  CASE WHEN peso_utiliza >= 35 AND costo_paq > 0 THEN CASE WHEN chk_codigo = 'CA' THEN 0.35 * tarifa_base * 0.3 ELSE 0.35 * tarifa_base END
       WHEN peso_utiliza >= 35 AND costo_paq IS NULL THEN NULL ELSE 0 END AS adic_grande,
  CASE WHEN starts_with(legajo_nro, 'P1') AND costo_paq > 0 THEN 0.1 * costo_paq * COALESCE(p_pagado, 0)
       WHEN starts_with(legajo_nro, 'P1') AND costo_paq IS NULL THEN NULL ELSE 0 END AS adic_agencia,
  CASE WHEN chk_codigo = 'CA' AND costo_paq > 0 THEN CASE WHEN id_producto = 148 THEN 0.3 * tarifa_base * COALESCE(p_pagado, 0)
            ELSE 0.3 * tarifa_base * COALESCE(p_pagado, 0) * 0.8 END
       WHEN chk_codigo = 'CA' AND costo_paq IS NULL THEN NULL ELSE 0 END AS adic_ca,
  CASE WHEN farma = 'SI' AND costo_paq > 0 THEN CASE WHEN chk_codigo = 'CA' THEN 0.25 * tarifa_base * COALESCE(p_pagado, 0) * 0.3
            ELSE 0.25 * tarifa_base * COALESCE(p_pagado, 0) END
       WHEN farma = 'SI' AND costo_paq IS NULL THEN NULL ELSE 0 END AS adic_farma,
    costo_paq * p_pagado AS costo_real,
    CASE WHEN id_producto IS NOT NULL AND id_producto <> 148 THEN 'Postal' WHEN id_shipper = 4101 THEN 'Designado'
      WHEN farma = 'SI' THEN 'Farma' WHEN peso_utiliza >= 35 THEN 'PQ Grande' ELSE 'PQ Chico' END AS tipo_pq,
    CASE WHEN id_producto IS NOT NULL AND id_producto <> 148 THEN 'Postal' WHEN id_shipper = 4101 THEN 'Designado'
      WHEN id_shipper = 4777 THEN 'Marketplace' WHEN id_shipper IN (4102, 4103, 4104) THEN 'CrossBorder'
      WHEN farma = 'SI' THEN 'Salud' WHEN id_shipper IN (4105, 4106, 4107) THEN 'Bigger' ELSE 'Logística' END AS linea,
    legajo_nro
  FROM zc
)
SELECT legajo_nro, strftime(fecha_caratula, '%Y%m') AS mes, count(*) AS lineas,
  count(*) FILTER (WHERE chk_codigo IN ('DL', 'DV')) AS liquidadas,
  sum(zona_share) AS zona, sum(minimo_share) AS minimo, sum(jornada_share) AS jornada,
  sum(productividad_share) AS productividad,
  sum(CASE WHEN adic_designado IS NULL AND adic_grande IS NULL AND adic_agencia IS NULL AND adic_ca IS NULL
             AND adic_farma IS NULL THEN NULL
        ELSE COALESCE(adic_designado, 0) + COALESCE(adic_grande, 0) + COALESCE(adic_agencia, 0)
           + COALESCE(adic_ca, 0) + COALESCE(adic_farma, 0) END) AS adicionales,
  sum(costo_real) AS costo_real
FROM b GROUP BY 1, 2
