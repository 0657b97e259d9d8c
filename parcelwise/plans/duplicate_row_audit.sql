-- Repeated rows and first-column keys in every growing raw table.
SELECT 'trip_headers' AS tabla, (SELECT count(*) FROM trip_headers) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_headers)) AS distintas,
  (SELECT count(*) FROM trip_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_headers)) AS repetidas,
  (SELECT count(DISTINCT legajo_nro) FROM trip_headers) AS claves, (SELECT count(*) FROM trip_headers WHERE legajo_nro IS NULL) AS nulas
UNION ALL
SELECT 'trip_parcels' AS tabla, (SELECT count(*) FROM trip_parcels) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_parcels)) AS distintas,
  (SELECT count(*) FROM trip_parcels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_parcels)) AS repetidas,
  (SELECT count(DISTINCT gui_numero) FROM trip_parcels) AS claves, (SELECT count(*) FROM trip_parcels WHERE gui_numero IS NULL) AS nulas
UNION ALL
SELECT 'route_runs' AS tabla, (SELECT count(*) FROM route_runs) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM route_runs)) AS distintas,
  (SELECT count(*) FROM route_runs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM route_runs)) AS repetidas,
  (SELECT count(DISTINCT route_id) FROM route_runs) AS claves, (SELECT count(*) FROM route_runs WHERE route_id IS NULL) AS nulas
UNION ALL
SELECT 'staff_jobs' AS tabla, (SELECT count(*) FROM staff_jobs) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_jobs)) AS distintas,
  (SELECT count(*) FROM staff_jobs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_jobs)) AS repetidas,
  (SELECT count(DISTINCT id_legajo) FROM staff_jobs) AS claves, (SELECT count(*) FROM staff_jobs WHERE id_legajo IS NULL) AS nulas
UNION ALL
SELECT 'fleet_units' AS tabla, (SELECT count(*) FROM fleet_units) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_units)) AS distintas,
  (SELECT count(*) FROM fleet_units) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_units)) AS repetidas,
  (SELECT count(DISTINCT entidad) FROM fleet_units) AS claves, (SELECT count(*) FROM fleet_units WHERE entidad IS NULL) AS nulas
UNION ALL
SELECT 'fleet_documents' AS tabla, (SELECT count(*) FROM fleet_documents) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_documents)) AS distintas,
  (SELECT count(*) FROM fleet_documents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_documents)) AS repetidas,
  (SELECT count(DISTINCT entidad) FROM fleet_documents) AS claves, (SELECT count(*) FROM fleet_documents WHERE entidad IS NULL) AS nulas
UNION ALL
SELECT 'shipments' AS tabla, (SELECT count(*) FROM shipments) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS distintas,
  (SELECT count(*) FROM shipments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS repetidas,
  (SELECT count(DISTINCT gui_numero) FROM shipments) AS claves, (SELECT count(*) FROM shipments WHERE gui_numero IS NULL) AS nulas
UNION ALL
SELECT 'checkpoints' AS tabla, (SELECT count(*) FROM checkpoints) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM checkpoints)) AS distintas,
  (SELECT count(*) FROM checkpoints) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkpoints)) AS repetidas,
  (SELECT count(DISTINCT gui_numero) FROM checkpoints) AS claves, (SELECT count(*) FROM checkpoints WHERE gui_numero IS NULL) AS nulas
UNION ALL
SELECT 'claim_updates' AS tabla, (SELECT count(*) FROM claim_updates) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_updates)) AS distintas,
  (SELECT count(*) FROM claim_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_updates)) AS repetidas,
  (SELECT count(DISTINCT id_del_caso) FROM claim_updates) AS claves, (SELECT count(*) FROM claim_updates WHERE id_del_caso IS NULL) AS nulas
