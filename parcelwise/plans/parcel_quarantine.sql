-- Parcel line verdicts: clean (null) or the first failed rule.
WITH hk AS (SELECT DISTINCT legajo_nro, prov_codigo, fecha_caratula FROM trip_headers),
p AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.gui_numero, t.legajo_nro, t.prov_codigo, t.fecha_caratula, t.nro_caratula,
    t.id_producto, t.id_shipper, t.farma, t.codigo_postal, t.zona, t.chk_codigo, t.tarifa_base, t.peso_utiliza,
    t.peso_total, t.costo_paq, t.p_pagado, t.fecha_liquidacion) AS rn,
    EXISTS (SELECT 1 FROM hk WHERE hk.legajo_nro = t.legajo_nro AND hk.prov_codigo = t.prov_codigo
            AND hk.fecha_caratula = t.fecha_caratula) AS has_h
  FROM trip_parcels t
)
SELECT gui_numero, nro_caratula, CASE WHEN rn > 1 THEN 'DUPLICADO' WHEN NOT has_h THEN 'SIN CABECERA'
  WHEN chk_codigo IS NULL OR chk_codigo NOT IN ('DL', 'DV', 'CA', 'BA', 'GE', 'PI', 'AS', 'RC') THEN 'ESTADO DESCONOCIDO'
  WHEN tarifa_base IS NULL OR tarifa_base <= 0 THEN 'SIN TARIFA' WHEN peso_utiliza IS NULL OR peso_utiliza < 0 THEN 'SIN PESO'
  END AS motivo
FROM p
