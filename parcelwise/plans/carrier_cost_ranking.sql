-- Five most expensive carriers per branch.
WITH g AS (
  SELECT prov_codigo, legajo_nro, sum(costo_paq * p_pagado) AS costo, count(costo_paq * p_pagado) AS v, count(*) AS lineas
  FROM trip_parcels GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY prov_codigo ORDER BY costo DESC, legajo_nro ASC NULLS LAST) AS rango
      FROM g WHERE v > 0)
SELECT prov_codigo, CAST(rango AS INTEGER) AS rango, legajo_nro, costo, lineas FROM r WHERE rango <= 5
