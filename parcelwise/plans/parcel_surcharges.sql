-- The five per-parcel surcharges on every raw parcel line.
SELECT gui_numero, nro_caratula,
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
       WHEN farma = 'SI' AND costo_paq IS NULL THEN NULL ELSE 0 END AS adic_farma
FROM trip_parcels
