-- Truck vehicle types with their truck counts.
SELECT cod_tipo_vehiculo, count(*) AS camiones FROM fleet_units
WHERE entidad = 'Camiones' AND cod_tipo_vehiculo IS NOT NULL GROUP BY 1
