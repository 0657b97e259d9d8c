-- Steps from the raw route, roster and rate tables to settled routes; queries select from them.
WITH s AS (
  SELECT *, NULLIF(regexp_replace(patente, '^\s+|\s+$', '', 'g'), '') AS plate FROM staff_jobs
),
o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY legajo_nro ORDER BY CASE WHEN ref_estado = 'AC' THEN 0 ELSE 1 END,
      plate IS NULL, id_legajo DESC, plate ASC NULLS LAST, sucursal ASC NULLS LAST, tipo_vehiculo ASC NULLS LAST) AS rn
    FROM s) t WHERE rn = 1 AND starts_with(legajo_nro, 'P')
),
g AS (
  SELECT *, count(*) OVER (PARTITION BY plate) AS n,
    sum(CASE WHEN ref_estado = 'AC' THEN 1 ELSE 0 END) OVER (PARTITION BY plate) AS ac FROM o
),
roster AS (
  SELECT legajo_nro, id_legajo, empresa, apellido_y_nombre, ref_estado, sucursal, tipo_vehiculo,
    upper(plate) AS patente, fecha_ingreso
  FROM g WHERE (NOT (n > 1 AND ac > 0) OR ref_estado = 'AC') AND empresa IS DISTINCT FROM 'MOVIL EXPRESS'
),
rp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patente ORDER BY CASE WHEN ref_estado = 'AC' THEN 0 ELSE 1 END,
      legajo_nro ASC NULLS LAST, id_legajo ASC NULLS LAST) AS rn
    FROM roster WHERE patente IS NOT NULL) t WHERE rn = 1
),
site AS (SELECT svc, min(cod_suc) AS sucursal FROM branches WHERE svc IS NOT NULL GROUP BY svc),
d0 AS (SELECT *, regexp_replace(q_shp, '^\s+|\s+$', '', 'g') AS qt FROM route_runs),
d1 AS (
  SELECT route_id, fecha, svc, replace(patente, 'SDD-', '') AS patente, TRY_CAST(qt AS BIGINT) AS q_shp,
    TRY_CAST(NULLIF(replace(regexp_replace(replace(delivery_success, '%', ''), '\s+', '', 'g'), ',', '.'), '') AS DOUBLE) / 100 AS delivery_success,
    TRY_CAST(NULLIF(replace(regexp_replace(replace(pct_visitados, '%', ''), '\s+', '', 'g'), ',', '.'), '') AS DOUBLE) / 100 AS pct_visitados
  FROM d0 WHERE regexp_full_match(qt, '[0-9]+') AND fecha > DATE '2026-01-01' AND TRY_CAST(qt AS BIGINT) >= 1
),
att AS (
  SELECT d1.route_id, d1.fecha, d1.patente, rp.legajo_nro, rp.apellido_y_nombre, site.sucursal, d1.q_shp,
    d1.delivery_success, d1.pct_visitados,
    CAST(d1.q_shp - round_even(d1.pct_visitados * d1.q_shp, 0) AS BIGINT) AS no_visitados,
    COALESCE(rp.legajo_nro, 'SIN LEGAJO') || '_' || strftime(d1.fecha, '%Y%m%d') || '_CARRITOS_' || site.sucursal AS clave
  FROM d1 LEFT JOIN rp ON d1.patente = rp.patente LEFT JOIN site ON d1.svc = site.svc
),
card AS (
  SELECT substr(ta, 1, 3) AS sucursal, NULLIF(regexp_extract(ta, '\((.*?)\)', 1), '') AS turno,
    COALESCE(distancia, 0) AS distancia, vigencia, fin,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(corta, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS corta,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(larga, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS larga,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(moto, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS moto,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(auto, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS auto,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(chasis_8_pos, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS chasis_8_pos,
    TRY_CAST(NULLIF(replace(replace(regexp_replace(replace(chasis_10_pos, '$', ''), '\s+', '', 'g'), '.', ''), ',', '.'), '') AS DOUBLE) AS chasis_10_pos
  FROM route_rates
),
home AS (
  SELECT patente, sucursal, dias FROM (
    SELECT *, row_number() OVER (PARTITION BY patente ORDER BY dias DESC, sucursal ASC NULLS LAST) AS rn
    FROM (SELECT patente, sucursal, count(DISTINCT fecha) AS dias FROM att WHERE patente IS NOT NULL GROUP BY 1, 2) c
  ) t WHERE rn = 1
),
rep AS (
  SELECT route_id, fecha, id_transportista, nombre_transportista, vehiculo, replace(patente, 'SDD-', '') AS patente,
    km_recorridos, ciclo, envios_despachados, envios_entregados, no_visitado, svc, turno_despacho, tipo_ruta
  FROM route_runs
),
dayb AS (SELECT patente, fecha, min(sucursal) AS suc FROM att WHERE patente IS NOT NULL GROUP BY 1, 2),
enr AS (
  SELECT r.route_id, r.fecha, r.patente, COALESCE(dayb.suc, home.sucursal) AS sucursal,
    CAST(CASE WHEN r.km_recorridos IS NULL THEN NULL WHEN r.km_recorridos <= 50 THEN 1 WHEN r.km_recorridos <= 100 THEN 2
      WHEN r.km_recorridos <= 150 THEN 3 WHEN r.km_recorridos <= 200 THEN 4 WHEN r.km_recorridos <= 250 THEN 5 ELSE 6 END AS INTEGER) AS zona,
    substr(COALESCE(r.turno_despacho, 'AM'), 1, 2) AS turno, COALESCE(r.tipo_ruta, 'NORMAL') AS tipo_ruta,
    rp.empresa, rp.legajo_nro, regexp_replace(rp.tipo_vehiculo, '^\s+|\s+$', '', 'g') AS clase,
    r.km_recorridos, r.envios_despachados, r.envios_entregados, r.no_visitado
  FROM rep r
  LEFT JOIN dayb ON r.patente = dayb.patente AND r.fecha = dayb.fecha
  LEFT JOIN home ON r.patente = home.patente
  LEFT JOIN rp ON r.patente = rp.patente
  WHERE r.fecha > DATE '2026-01-01' AND (r.envios_despachados IS NULL OR r.envios_despachados <> 0)
),
er AS (SELECT row_number() OVER () AS rid, * FROM enr),
v AS (
  SELECT er.rid, er.zona, er.turno AS r_turno, c.turno AS c_turno, c.distancia, c.vigencia, c.fin, c.corta, c.larga,
    c.moto, c.auto, c.chasis_8_pos, c.chasis_10_pos
  FROM er JOIN card c ON c.sucursal = er.sucursal AND c.vigencia <= er.fecha AND (c.fin IS NULL OR er.fecha <= c.fin)
  WHERE er.zona IS NOT NULL
),
cap AS (SELECT rid, max(distancia) FILTER (WHERE distancia > 0) AS cap FROM v GROUP BY rid),
cand AS (
  SELECT v.*, CAST(CASE WHEN cap.cap IS NULL THEN v.zona ELSE least(v.zona, cap.cap) END AS INTEGER) AS zona_tarifa
  FROM v JOIN cap USING (rid)
),
pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY CASE WHEN distancia = zona_tarifa THEN 0 ELSE 1 END,
      CASE WHEN c_turno IS NOT NULL THEN 0 ELSE 1 END, vigencia DESC, corta DESC NULLS LAST, larga DESC NULLS LAST,
      moto DESC NULLS LAST, auto DESC NULLS LAST, chasis_8_pos DESC NULLS LAST, chasis_10_pos DESC NULLS LAST,
      fin DESC NULLS FIRST) AS rn
    FROM cand WHERE (distancia = zona_tarifa OR distancia = 0) AND (c_turno IS NULL OR c_turno = r_turno)
  ) t WHERE rn = 1
),
matched AS (
  SELECT er.route_id, er.fecha, er.patente, er.sucursal, er.zona, pick.zona_tarifa, er.turno, er.tipo_ruta, er.empresa,
    er.legajo_nro, er.clase, er.envios_despachados, er.envios_entregados, er.no_visitado, pick.vigencia,
    pick.corta, pick.larga, pick.moto, pick.auto, pick.chasis_8_pos, pick.chasis_10_pos
  FROM er JOIN pick USING (rid)
),
m1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, legajo_nro, envios_entregados ORDER BY vigencia DESC NULLS LAST,
      corta DESC NULLS LAST, larga DESC NULLS LAST, moto DESC NULLS LAST, auto DESC NULLS LAST,
      chasis_8_pos DESC NULLS LAST, chasis_10_pos DESC NULLS LAST, fecha DESC NULLS LAST, patente ASC NULLS LAST,
      sucursal ASC NULLS LAST, clase ASC NULLS LAST, no_visitado ASC NULLS LAST, envios_despachados ASC NULLS LAST,
      tipo_ruta ASC NULLS LAST, empresa ASC NULLS LAST) AS rn
    FROM matched) t WHERE rn = 1
),
m2 AS (
  SELECT *, COALESCE(no_visitado > 10, false) AS bajo_rendimiento,
    CASE WHEN tipo_ruta = 'AMBULANCIA' AND fecha >= DATE '2026-07-01' THEN 'AMBULANCIA'
         WHEN tipo_ruta = 'AMBULANCIA' THEN 'NO' WHEN COALESCE(no_visitado > 10, false) THEN 'NO' ELSE 'SI' END AS paga,
    COALESCE(CASE WHEN clase = 'MOTO' THEN moto WHEN clase = 'AUTO' THEN auto WHEN clase = 'CAMIONETA GRANDE' THEN larga
      WHEN clase IN ('CHASIS 6/8 PALLETS', 'IDEM CHASIS CON PALA') THEN chasis_8_pos
      WHEN clase = 'CHASIS 10/12 PALLETS' THEN chasis_10_pos ELSE corta END, corta) AS tarifa
  FROM m1
),
settle AS (
  SELECT route_id, legajo_nro, envios_entregados, fecha, sucursal, patente, clase, tipo_ruta, no_visitado,
    bajo_rendimiento, paga, tarifa,
    (CASE WHEN paga = 'NO' THEN 0 WHEN paga = 'SI' THEN tarifa
      ELSE tarifa * CASE WHEN no_visitado <= 10 THEN 1.0 WHEN no_visitado <= 20 THEN 0.5 ELSE 0.0 END END)
      * CASE WHEN empresa = 'EMPLEADO' THEN 0.53 ELSE 1 END AS monto,
    CAST(round_even(no_visitado * envios_despachados / 100, 0) AS BIGINT) AS no_visitados
  FROM m2
)
