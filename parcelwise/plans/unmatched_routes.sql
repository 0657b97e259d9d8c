-- Enriched routes without a valid rate row, with the reason.
-- Begins with shared/route_steps.sql
,
has_card AS (SELECT DISTINCT er.rid FROM er JOIN card c ON c.sucursal = er.sucursal AND c.vigencia <= er.fecha AND (c.fin IS NULL OR er.fecha <= c.fin))
SELECT er.route_id, er.fecha, er.patente, er.sucursal, er.zona, er.turno,
  CASE WHEN er.sucursal IS NULL THEN 'SIN SUCURSAL' WHEN er.zona IS NULL THEN 'SIN ZONA'
       WHEN has_card.rid IS NULL THEN 'SIN TARIFA VIGENTE' ELSE 'SIN ZONA O TURNO' END AS motivo
FROM er LEFT JOIN has_card USING (rid)
WHERE er.rid NOT IN (SELECT rid FROM pick)
