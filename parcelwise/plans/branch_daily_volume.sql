-- Daily parcel volume per branch.
SELECT prov_codigo, fecha_caratula, count(*) AS lineas, count(*) FILTER (WHERE chk_codigo = 'DL') AS entregadas,
  count(*) FILTER (WHERE chk_codigo = 'DV') AS devueltas, count(DISTINCT gui_numero) AS waybills,
  sum(peso_utiliza) AS peso, sum(costo_paq * p_pagado) AS costo
FROM trip_parcels GROUP BY 1, 2
