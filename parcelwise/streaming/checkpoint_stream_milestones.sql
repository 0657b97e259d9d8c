-- Per-waybill milestones over the whole checkpoint feed (batch statement of the stream's result).
WITH d AS (SELECT DISTINCT * FROM checkpoints),
l AS (
  SELECT gui_numero, chk_codigo FROM (
    SELECT gui_numero, chk_codigo, row_number() OVER (PARTITION BY gui_numero ORDER BY chk_fecha DESC, chk_codigo) AS rn
    FROM d) t WHERE rn = 1
)
SELECT d.gui_numero, min(chk_fecha) FILTER (WHERE d.chk_codigo = 'GE') AS primer_ge, max(chk_fecha) AS ultimo,
  any_value(l.chk_codigo) AS ultimo_codigo, min(chk_fecha) FILTER (WHERE d.chk_codigo = 'DL') AS entrega,
  count(*) AS eventos
FROM d JOIN l USING (gui_numero) GROUP BY d.gui_numero
