"""Carrier cost allocation: one row per parcel line of a carrier's daily manifest.

A manifest (trip) is identified by carrier staff number, branch and day. The
header carries the trip's money (zone surcharge, settled amount, amount due,
productivity); the parcel lines carry rate, weight and status. The jobs here
spread the header amounts over the trip's parcels and add per-parcel
surcharges, giving the cost breakdown the carrier settlement is built on.

Plan shape: headers are deduplicated and joined to parcels once, on the trip
key (a sort-merge or broadcast hash join, picked by size). All shares are
column expressions over that join; the only per-trip aggregate (the count of
surcharged parcels) is a window on the trip key, so the whole breakdown is a
single shuffle on ``trip_id`` after the join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import yyyymm, yyyymmdd
from parcelwise.functions.logic import first_match, in_set, is_, nz, starts
from parcelwise.sources.tables import Lakehouse, read_table


@dataclass(frozen=True)
class CostRules:
    """Parameters of the carrier cost rules (values are the business's defaults)."""

    excluded_carrier: str = "P10000001"
    settled_codes: tuple = ("DL", "DV")
    parcel_product: int = 148
    designated_shipper: int = 4101
    marketplace_shipper: int = 4777
    crossborder_shippers: tuple = (4102, 4103, 4104)
    bulky_shippers: tuple = (4105, 4106, 4107)
    heavy_kg: float = 35.0
    far_branch: str = "FAR"
    new_thresholds_from: str = "2025-11-01"
    old_thresholds: tuple = (0.95, 0.85)
    new_thresholds: tuple = (0.90, 0.80)
    old_threshold_branches: tuple = ("CDO", "MZA", "RSO", "MDP")
    header_columns: tuple = field(default=(
        "tipo_vehiculo", "cal_min", "entregadas", "devueltas", "tot_zona", "tot_liqui",
        "peaje", "tot_pagado", "tot_a_pagar", "productividad",
    ))


RULES = CostRules()


def trip_key(legajo: Column, branch: Column, day: Column) -> Column:
    """Trip id: staff number + branch + yyyyMMdd, null if any part is null."""
    return F.concat(legajo, branch, yyyymmdd(day))


def settled(rules: CostRules = RULES) -> Column:
    return in_set("chk_codigo", rules.settled_codes)


def _not_excluded(rules: CostRules) -> Column:
    return F.col("legajo_nro").isNull() | (F.col("legajo_nro") != rules.excluded_carrier)


def trip_headers_clean(headers: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Drop the excluded carrier, rename the placeholder vehicle type, add ``trip_id``."""
    return (
        headers.filter(_not_excluded(rules))
        .withColumn(
            "tipo_vehiculo",
            F.when(F.col("tipo_vehiculo") == "NO APLICA", F.lit("CAMIONETA CHICA"))
            .otherwise(F.col("tipo_vehiculo")),
        )
        .withColumn("trip_id", trip_key(F.col("legajo_nro"), F.col("prov_codigo"), F.col("fecha_caratula")))
    )


PARCEL_COLUMNS = [
    "gui_numero", "legajo_nro", "prov_codigo", "fecha_caratula", "nro_caratula", "id_producto",
    "id_shipper", "farma", "codigo_postal", "zona", "chk_codigo", "tarifa_base", "peso_utiliza",
    "peso_total", "costo_paq", "p_pagado",
]


def trip_parcels_enriched(parcels: DataFrame, headers_clean: DataFrame,
                          rules: CostRules = RULES) -> DataFrame:
    """Attach each parcel line to its trip header (left join on ``trip_id``).

    Headers are reduced to distinct rows first, so exact header repeats do not
    multiply parcels; distinct headers that share a trip id each give a row.
    """
    h = headers_clean.filter(F.col("trip_id").isNotNull()).distinct().select(
        "trip_id", *[F.col(c).alias(f"h_{c}") for c in rules.header_columns]
    )
    p = parcels.filter(_not_excluded(rules)).select(*PARCEL_COLUMNS).withColumn(
        "trip_id", trip_key(F.col("legajo_nro"), F.col("prov_codigo"), F.col("fecha_caratula"))
    )
    j = p.join(h, "trip_id", "left")
    far_settled = settled(rules) & is_("prov_codigo", rules.far_branch)
    return j.select(
        *[c for c in PARCEL_COLUMNS if c != "zona"],
        F.when(far_settled, F.lit(1).cast("long")).otherwise(F.col("zona")).alias("zona"),
        "trip_id",
        *[f"h_{c}" for c in rules.header_columns],
        (nz("h_entregadas") + nz("h_devueltas")).cast("long").alias("piezas"),
    ).select(*PARCEL_COLUMNS, "trip_id", *[f"h_{c}" for c in rules.header_columns], "piezas")


def zone_flags(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """``marca`` 1 when a surcharge with a value is valid for the parcel's branch, zone and day.

    The card is folded into one row per branch and zone that lists its periods,
    so a parcel is flagged once however many periods hold its day, and parcels
    are read once.
    """
    card = zones.filter(F.col("tot_zona").isNotNull()).groupBy("prov_codigo", F.col("zona_max").alias("zona")).agg(
        F.collect_list(F.struct("vigencia_desde", "vigencia_hasta")).alias("__periods"))
    day = F.col("fecha_caratula")
    valid = F.exists("__periods", lambda p: (p["vigencia_desde"] <= day) & (
        p["vigencia_hasta"].isNull() | (day <= p["vigencia_hasta"])))
    return enriched.join(card, ["prov_codigo", "zona"], "left").withColumn(
        "marca", F.when(valid, 1).otherwise(0)).drop("__periods")


def _zone_share(rules: CostRules) -> Column:
    return F.when((F.col("marca") == 1) & settled(rules), F.col("h_tot_zona") / F.col("marcadas")).otherwise(
        F.lit(0.0)
    )


def _with_zone_counts(flagged: DataFrame) -> DataFrame:
    w = Window.partitionBy("trip_id")
    return flagged.withColumn(
        "marcadas",
        F.when(F.col("trip_id").isNull(), F.col("marca").cast("long")).otherwise(
            F.sum(F.col("marca").cast("long")).over(w)
        ),
    )


def zone_surcharge_share(enriched: DataFrame, zones: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Split each trip's header zone surcharge among its flagged, settled parcels.

    The divisor counts every flagged parcel of the trip, settled or not.
    """
    z = _with_zone_counts(zone_flags(enriched, zones))
    return z.select("gui_numero", "trip_id", "zona", "chk_codigo", "marca", "marcadas",
                    _zone_share(rules).alias("share"))


def minimum_mode(rules: CostRules = RULES) -> Column:
    v, c = F.col("h_tipo_vehiculo"), F.col("h_cal_min")
    return (
        F.when(v.isNotNull() & (v != "CAMIONETA GRANDE") & (v != "CHASIS"), c)
        .when((v == "CAMIONETA GRANDE") & (c == "NO"), F.lit("NO"))
        .otherwise(F.lit("SE"))
    )


def _minimum_share(rules: CostRules) -> Column:
    modo = F.col("modo")
    return (
        F.when(~settled(rules), F.lit(0.0))
        .when(F.col("piezas") == 0, F.lit(None).cast("double"))
        .when(modo.isin("NO", "SE"), F.lit(0.0))
        .otherwise((nz("h_tot_a_pagar") - nz("h_tot_pagado")) / F.col("piezas"))
    )


def minimum_pay_share(enriched: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Spread the minimum-pay top-up (due minus paid) evenly over the trip's pieces."""
    return enriched.withColumn("modo", minimum_mode(rules)).select(
        "gui_numero", "trip_id", "modo", _minimum_share(rules).alias("share")
    )


def _day_rate_top_up() -> Column:
    v = F.col("h_tipo_vehiculo")
    chassis = starts(v, "CHASIS")
    eligible = (chassis | is_(v, "CAMIONETA GRANDE")) & ~is_("h_cal_min", "NO")
    earned = F.when(chassis, nz("h_tot_liqui") + nz("h_peaje") + nz("h_tot_zona")).otherwise(nz("h_tot_pagado"))
    return F.when(eligible, nz("h_tot_a_pagar") - earned)


def _day_rate_share(rules: CostRules) -> Column:
    return (
        F.when(~settled(rules), F.lit(0.0))
        .when(F.col("piezas") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("top_up") / F.col("piezas"))
    )


def day_rate_share(enriched: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Spread the day-rate top-up of chassis and large-van trips over their pieces."""
    return enriched.withColumn("top_up", _day_rate_top_up()).select(
        "gui_numero", "trip_id", "top_up", _day_rate_share(rules).alias("share")
    )


def _productivity_share(rules: CostRules) -> Column:
    v = F.col("h_tipo_vehiculo")
    raw = F.col("h_productividad")
    p = F.when(raw > 1, raw / 100).otherwise(raw)
    zero = ~settled(rules) | starts(v, "CHASIS") | (is_("h_cal_min", "SI") & ~is_(v, "CAMIONETA GRANDE"))
    new_rules = (F.col("fecha_caratula") >= F.lit(rules.new_thresholds_from).cast("date")) & ~in_set(
        F.upper(F.col("prov_codigo")), rules.old_threshold_branches
    )
    high = F.when(new_rules, F.lit(rules.new_thresholds[0])).otherwise(F.lit(rules.old_thresholds[0]))
    low = F.when(new_rules, F.lit(rules.new_thresholds[1])).otherwise(F.lit(rules.old_thresholds[1]))
    t = nz("h_tot_a_pagar")
    pieces = F.col("piezas")
    value = (
        F.when(p >= high, t * F.lit(0.1 / 1.1) / pieces)
        .when(p < low, -t * F.lit(0.1 / 0.9) / pieces)
        .otherwise(F.lit(0.0))
    ) * nz("p_pagado")
    return (
        F.when(zero, F.lit(0.0))
        .when(p.isNull() | (pieces == 0), F.lit(None).cast("double"))
        .otherwise(value)
    )


def productivity_share(enriched: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Reward or penalise each settled parcel by trip productivity against dated thresholds."""
    return enriched.select("gui_numero", "trip_id", _productivity_share(rules).alias("share"))


def _surcharge(cond: Column, formula: Column) -> Column:
    cost = F.col("costo_paq")
    return (
        F.when(cond & (cost > 0), formula)
        .when(cond & cost.isNull(), F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )


def surcharge_columns(rules: CostRules = RULES) -> list[Column]:
    """The five per-parcel surcharges as columns."""
    base, cost = F.col("tarifa_base"), F.col("costo_paq")
    paid = nz("p_pagado")
    ca = F.col("chk_codigo") == "CA"
    return [
        _surcharge(F.col("id_shipper") == rules.designated_shipper,
                   F.when(ca, F.lit(0.2) * cost).otherwise(F.lit(0.2) * base)).alias("adic_designado"),
        _surcharge(F.col("peso_utiliza") >= rules.heavy_kg,
                   F.when(ca, F.lit(0.35) * base * F.lit(0.3)).otherwise(F.lit(0.35) * base)).alias("adic_grande"),
        _surcharge(F.col("legajo_nro").startswith("P1"), F.lit(0.1) * cost * paid).alias("adic_agencia"),
        _surcharge(ca, F.when(is_("id_producto", rules.parcel_product), F.lit(0.3) * base * paid)
                   .otherwise(F.lit(0.3) * base * paid * F.lit(0.8))).alias("adic_ca"),
        _surcharge(F.col("farma") == "SI",
                   F.when(ca, F.lit(0.25) * base * paid * F.lit(0.3))
                   .otherwise(F.lit(0.25) * base * paid)).alias("adic_farma"),
    ]


SURCHARGES = ["adic_designado", "adic_grande", "adic_agencia", "adic_ca", "adic_farma"]


def parcel_surcharges(parcels: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """The five per-parcel surcharges on every raw parcel line."""
    return parcels.select("gui_numero", "nro_caratula", *surcharge_columns(rules))


def parcel_labels(rules: CostRules = RULES) -> tuple[Column, Column]:
    """Parcel type and business line, first matching rule wins."""
    postal = F.col("id_producto").isNotNull() & (F.col("id_producto") != rules.parcel_product)
    designated = is_("id_shipper", rules.designated_shipper)
    pharma = is_("farma", "SI")
    tipo = first_match([
        (postal, "Postal"), (designated, "Designado"), (pharma, "Farma"),
        (is_(F.col("peso_utiliza") >= rules.heavy_kg, True), "PQ Grande"),
    ], "PQ Chico")
    linea = first_match([
        (postal, "Postal"), (designated, "Designado"),
        (is_("id_shipper", rules.marketplace_shipper), "Marketplace"),
        (in_set("id_shipper", rules.crossborder_shippers), "CrossBorder"),
        (pharma, "Salud"),
        (in_set("id_shipper", rules.bulky_shippers), "Bigger"),
    ], "Logística")
    return tipo, linea


BREAKDOWN_COLUMNS = [
    "gui_numero", "trip_id", "prov_codigo", "fecha_caratula", "chk_codigo", "piezas",
    "zona_share", "minimo_share", "jornada_share", "productividad_share", *SURCHARGES,
    "costo_real", "tipo_pq", "linea",
]


def parcel_cost_breakdown(enriched: DataFrame, zones: DataFrame, rules: CostRules = RULES,
                          keep: tuple = ()) -> DataFrame:
    """All shares, surcharges, labels and real cost for every enriched parcel row.

    ``keep`` names extra enriched columns to carry (e.g. ``legajo_nro``).
    """
    z = _with_zone_counts(zone_flags(enriched, zones))
    z = z.withColumn("modo", minimum_mode(rules)).withColumn("top_up", _day_rate_top_up())
    tipo, linea = parcel_labels(rules)
    return z.select(
        "gui_numero", "trip_id", "prov_codigo", "fecha_caratula", "chk_codigo", "piezas",
        _zone_share(rules).alias("zona_share"),
        _minimum_share(rules).alias("minimo_share"),
        _day_rate_share(rules).alias("jornada_share"),
        _productivity_share(rules).alias("productividad_share"),
        *surcharge_columns(rules),
        (F.col("costo_paq") * F.col("p_pagado")).alias("costo_real"),
        tipo.alias("tipo_pq"), linea.alias("linea"),
        *keep,
    )


def postal_adjustments(parcels: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """The two opt-in postal rules: a 20% discount and recoding ``BA`` to ``DV``.

    They are not part of the cost breakdown.
    """
    postal = F.col("id_producto").isNull() | (F.col("id_producto") != rules.parcel_product)
    cond = settled(rules) & is_(F.col("costo_paq") > 0, True) & postal
    return parcels.select(
        "gui_numero", "nro_caratula",
        F.when(cond, F.lit(-0.2) * F.col("tarifa_base")).otherwise(F.lit(0.0)).alias("descuento"),
        F.when((F.col("chk_codigo") == "BA") & (F.col("costo_paq") > 0), F.lit("DV"))
        .otherwise(F.col("chk_codigo")).alias("chk_ajustado"),
    )


def carrier_monthly_statement(breakdown: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Monthly per-carrier totals of the breakdown (``breakdown`` carries ``legajo_nro``)."""
    adic = F.when(F.coalesce(*SURCHARGES).isNotNull(), sum((nz(c) for c in SURCHARGES), F.lit(0.0)))
    return breakdown.groupBy("legajo_nro", yyyymm("fecha_caratula").alias("mes")).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when(settled(rules), 1)).alias("liquidadas"),
        F.sum("zona_share").alias("zona"),
        F.sum("minimo_share").alias("minimo"),
        F.sum("jornada_share").alias("jornada"),
        F.sum("productividad_share").alias("productividad"),
        F.sum(adic).alias("adicionales"),
        F.sum("costo_real").alias("costo_real"),
    )


def settlement_reconciliation(enriched: DataFrame, zones: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Per trip: header zone surcharge against the sum of the allocated parcel shares."""
    z = _with_zone_counts(zone_flags(enriched.filter(F.col("trip_id").isNotNull()), zones))
    z = z.withColumn("share", _zone_share(rules))
    return z.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when(settled(rules), 1)).alias("liquidadas"),
        F.sum("marca").cast("long").alias("marcadas"),
        F.max("h_tot_zona").alias("tot_zona"),
        F.coalesce(F.sum("share"), F.lit(0.0)).alias("asignado"),
    ).withColumn("diferencia", F.col("tot_zona") - F.col("asignado"))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = trip_headers_clean(read_table(spark, data_dir, "trip_headers"))
    return trip_parcels_enriched(read_table(spark, data_dir, "trip_parcels"), headers)


def trip_headers_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_headers_clean(read_table(spark, data_dir, "trip_headers"))


def trip_parcels_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def zone_surcharge_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_surcharge_share(_enriched(spark, data_dir), read_table(spark, data_dir, "zone_surcharges"))


def minimum_pay_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return minimum_pay_share(_enriched(spark, data_dir))


def day_rate_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_rate_share(_enriched(spark, data_dir))


def productivity_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return productivity_share(_enriched(spark, data_dir))


def parcel_surcharges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_surcharges(read_table(spark, data_dir, "trip_parcels"))


def postal_adjustments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return postal_adjustments(read_table(spark, data_dir, "trip_parcels"))


def parcel_cost_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned headers (silver) and the cost breakdown (gold)."""
    lake = Lakehouse.for_session(spark)
    headers = lake.replace(trip_headers_clean(read_table(spark, data_dir, "trip_headers")),
                           "silver", "trip_headers_clean")
    enriched = trip_parcels_enriched(read_table(spark, data_dir, "trip_parcels"), headers)
    breakdown = parcel_cost_breakdown(enriched, read_table(spark, data_dir, "zone_surcharges"))
    return lake.replace(breakdown, "gold", "parcel_cost_breakdown")


def parcel_cost_breakdown_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost breakdown as a lazy DataFrame, without publishing it."""
    return parcel_cost_breakdown(_enriched(spark, data_dir), read_table(spark, data_dir, "zone_surcharges"))


def carrier_monthly_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = parcel_cost_breakdown(_enriched(spark, data_dir), read_table(spark, data_dir, "zone_surcharges"),
                              keep=("legajo_nro",))
    return carrier_monthly_statement(b)


def settlement_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement_reconciliation(_enriched(spark, data_dir), read_table(spark, data_dir, "zone_surcharges"))
