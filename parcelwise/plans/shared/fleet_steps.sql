-- Steps from the raw fleet tables to the compliance of drivers, trucks and trailers; queries select from them.
WITH al AS (
  SELECT nota, min(cod_suc) AS alias_suc FROM (
    SELECT DISTINCT cod_suc, unnest([lower(cod_suc), 'SUC ' || cod_suc,
      'Base ' || upper(substr(cod_suc, 1, 1)) || lower(substr(cod_suc, 2)), cod_suc || ' ']) AS nota
    FROM branches WHERE cod_suc IS NOT NULL) a GROUP BY nota
),
dm AS (
  SELECT id_tabla AS cod_chofer, 'Choferes - ' || CAST(id_tabla AS VARCHAR) AS clave, nombre, legajo,
    COALESCE(alias_suc, observaciones) AS sucursal, inhabilitado,
    CASE WHEN starts_with(legajo, 'P2') THEN 'P20' ELSE 'P10' END AS tipo, cod_transp
  FROM (SELECT u.*, al.alias_suc, row_number() OVER (PARTITION BY id_tabla ORDER BY inhabilitado ASC NULLS LAST,
      legajo ASC NULLS LAST, nombre ASC NULLS LAST, observaciones ASC NULLS LAST, cod_transp ASC NULLS LAST) AS rn
    FROM fleet_units u LEFT JOIN al ON u.observaciones = al.nota WHERE u.entidad = 'Choferes') t
  WHERE rn = 1
),
tm AS (
  SELECT u.id_tabla AS nro_camion, 'Camiones - ' || CAST(u.id_tabla AS VARCHAR) AS clave, u.patente, u.cod_tipo_vehiculo,
    u.cod_chofer, u.nro_semi, u.cod_transp, u.inhabilitado, dm.nombre AS chofer_nombre,
    dm.inhabilitado AS chofer_inhabilitado, dm.tipo AS chofer_tipo,
    COALESCE(al.alias_suc, u.observaciones, dm.sucursal) AS sucursal
  FROM fleet_units u LEFT JOIN al ON u.observaciones = al.nota LEFT JOIN dm ON u.cod_chofer = dm.cod_chofer
  WHERE u.entidad = 'Camiones'
),
t1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clave ORDER BY nro_camion, cod_tipo_vehiculo ASC NULLS LAST,
    sucursal ASC NULLS LAST) AS rn FROM tm) t WHERE rn = 1
),
req AS (
  SELECT d.entidad || ' - ' || CAST(d.id_tabla AS VARCHAR) AS clave, d.entidad, d.id_tabla, d.descripcion_documentacion,
    d.fecha_vto,
    CASE WHEN d.descripcion_documentacion = 'Ruta' THEN 'FALSE'
         WHEN d.descripcion_documentacion = 'ART/AP' THEN 'TRUE'
         WHEN d.descripcion_documentacion = 'Certificado satelital ' AND t1.sucursal IS NOT NULL AND t1.sucursal NOT IN
           ('CEN', 'NOR', 'SUR', 'OES', 'EST', 'FAR', 'CDO', 'MZA', 'RSO', 'MDP', 'LPT', 'BBL', 'TUQ', 'SLT', 'JJY', 'CTS') THEN 'FALSE'
         WHEN d.descripcion_documentacion = 'Form 005 (DDJJ)' THEN 'TRUE'
         ELSE d.obligatorio END AS obligatorio,
    t1.cod_tipo_vehiculo, t1.sucursal
  FROM fleet_documents d LEFT JOIN t1 ON d.entidad || ' - ' || CAST(d.id_tabla AS VARCHAR) = t1.clave
),
ds AS (
  SELECT clave, descripcion_documentacion, fecha_vto, obligatorio,
    CASE WHEN obligatorio = 'FALSE' THEN 'NO OBLIGATORIO' WHEN fecha_vto IS NULL THEN 'NO CARGADO'
         WHEN fecha_vto < DATE '2026-09-30' THEN 'VENCIDO' WHEN fecha_vto <= DATE '2026-10-10' THEN 'POR_VENCER' ELSE 'OK' END AS estado,
    CASE WHEN obligatorio = 'FALSE' THEN 'OK' WHEN fecha_vto IS NULL THEN 'ALTA'
         WHEN fecha_vto < DATE '2026-09-30' THEN 'ALTA' WHEN fecha_vto <= DATE '2026-10-10' THEN 'MEDIA' ELSE 'OK' END AS criticidad,
    CASE WHEN obligatorio = 'FALSE' THEN 1 WHEN fecha_vto IS NULL THEN 3
         WHEN fecha_vto < DATE '2026-09-30' THEN 3 WHEN fecha_vto <= DATE '2026-10-10' THEN 2 ELSE 1 END AS severidad
  FROM req
),
ec AS (
  SELECT clave, max(severidad) AS severidad, CASE WHEN max(severidad) = 3 THEN 'NO OK' ELSE 'OK' END AS estado
  FROM ds WHERE obligatorio = 'TRUE' GROUP BY clave
)
