-- Opt-in postal discount and BA-to-DV recode.
SELECT gui_numero, nro_caratula,
  CASE WHEN chk_codigo IN ('DL', 'DV') AND costo_paq > 0 AND (id_producto IS NULL OR id_producto <> 148)
       THEN -0.2 * tarifa_base ELSE 0 END AS descuento,
  CASE WHEN chk_codigo = 'BA' AND costo_paq > 0 THEN 'DV' ELSE chk_codigo END AS chk_ajustado
FROM trip_parcels
