-- Staff present on manifests in the last 60 days.
WITH m AS (
  SELECT DISTINCT * FROM trip_headers
  WHERE fecha_caratula >= DATE '2026-09-30' - INTERVAL 60 DAY AND fecha_caratula <= DATE '2026-09-30'
    AND tipo_vehiculo IS NOT NULL
),
st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY legajo_nro ORDER BY CASE WHEN ref_estado = 'AC' THEN 0 ELSE 1 END,
    id_legajo DESC, sucursal ASC NULLS LAST, empresa ASC NULLS LAST, apellido_y_nombre ASC NULLS LAST) AS rn FROM staff_jobs) t
  WHERE rn = 1
),
ma AS (
  SELECT m.legajo_nro, m.fecha_caratula AS fecha, m.prov_codigo AS sucursal, any_value(st.apellido_y_nombre) AS apellido_y_nombre,
    any_value(st.empresa) AS empresa,
    m.legajo_nro || '_' || strftime(m.fecha_caratula, '%Y%m%d') || '_U3_' || m.prov_codigo AS clave,
    CAST(sum(COALESCE(m.entregadas, 0) + COALESCE(m.devueltas, 0)) AS BIGINT) AS piezas,
    max(CASE WHEN m.productividad > 1 THEN m.productividad / 100 ELSE m.productividad END) AS productividad
  FROM m JOIN st ON m.legajo_nro = st.legajo_nro
  WHERE st.empresa IS NULL OR st.empresa NOT IN ('SIN DATO', 'MONOTRIBUTISTA')
  GROUP BY 1, 2, 3
)
SELECT * FROM ma
