"""Backtest scenarios: inject a known incident into an order table, then
measure whether the detector finds it.

Injections select orders by date and optional region and leave no marker.
Which orders a scenario touches is decided by a seeded hash of the order
id, so a run is reproducible for a fixed seed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.config import DetectorSettings
from revenue_signals.operators import detect as W
from revenue_signals.operators import fx, kpi

DEFAULT_SEED = 20240513
# 2^12 ordered hash buckets: each group's boundary bucket holds ~n / 4096 rows.
_BUCKET_SHIFT = 52


def minor_unit_round(amount: Column, currency: Column) -> Column:
    """Round half to even to the currency's minor unit (0 places for JPY, else 2)."""
    return (F.when(currency.isin(*config.ZERO_DECIMAL_CURRENCIES), F.bround(amount, 0))
            .otherwise(F.bround(amount, 2)))


def pick_smallest(df: DataFrame, groups: list[str], k: DataFrame, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``k`` rows of each group with the smallest seeded hash of ``id_col``.

    ``k`` holds one row per group with a column ``k``. Exact and distributed:
    rows fall into 4096 hash-ordered buckets, bucket counts locate the
    boundary bucket, and only that bucket is ranked, so no task ever holds a
    whole group however large it is. Returns the chosen rows of ``df``.
    """
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = df.withColumns({"_h": h, "_b": F.shiftright(h, _BUCKET_SHIFT)})
    counts = rows.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_upto", F.sum("_n").over(w)).join(k, groups)
    plan = cum.select(
        *groups, "_b",
        F.when(F.col("_upto") <= F.col("k"), F.lit("all"))
        .when(F.col("_upto") - F.col("_n") < F.col("k"), F.lit("part")).alias("_mode"),
        (F.col("k") - (F.col("_upto") - F.col("_n"))).alias("_room"),
    ).filter(F.col("_mode").isNotNull())
    hit = rows.join(plan, [*groups, "_b"])
    whole = hit.filter(F.col("_mode") == "all")
    wb = Window.partitionBy(*groups, "_b").orderBy("_h", id_col)
    part = hit.filter(F.col("_mode") == "part").withColumn("_rk", F.row_number().over(wb)).filter(
        F.col("_rk") <= F.col("_room")).drop("_rk")
    return whole.unionByName(part).drop("_h", "_b", "_mode", "_room")


def _recompute_local(df: DataFrame) -> DataFrame:
    gross = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).try_cast("decimal(18,4)")
    return df.withColumn("gross_amount_local", gross).withColumn(
        "net_amount_local", (F.col("gross_amount_local") - F.col("refund_amount_local")).cast("decimal(18,4)"))


def inject_price_drop(facts: DataFrame, strength: Column, selected: Column) -> DataFrame:
    """Scale price and refund of selected facts by 1 - strength, rounded half
    to even to the currency's minor unit; gross and net are recomputed."""
    factor = (F.lit(Decimal(1)) - strength.cast("decimal(10,6)"))
    cur = F.col("currency")
    out = facts.withColumns({
        "unit_price": F.when(selected, minor_unit_round(F.col("unit_price") * factor, cur))
        .otherwise(F.col("unit_price")).cast("decimal(14,4)"),
        "refund_amount_local": F.when(selected, minor_unit_round(F.col("refund_amount_local") * factor, cur))
        .otherwise(F.col("refund_amount_local")).cast("decimal(18,4)"),
    })
    return _recompute_local(out)


def _share(strength: Column) -> Column:
    """Refunded share of selected orders: min(0.9, 0.05 + 0.85 x strength)."""
    return F.least(F.lit(Decimal("0.9")), F.lit(Decimal("0.05")) + F.lit(Decimal("0.85")) * strength.cast("decimal(10,6)"))


def inject_refund_spike(facts: DataFrame, strength: Column, selected: Column, groups: list[str] | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Fully refund a strength-scaled share of the selected orders.

    Partially refunded orders are topped up to their full gross; of the
    unrefunded ones, max(target - already refunded, 1) (at most all of them)
    are fully refunded, chosen by seeded hash. Gross amounts are unchanged.
    """
    groups = list(groups or [])
    df = facts.withColumn("_sel", selected).withColumn("_strength", strength)
    stats = df.filter("_sel").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("refund_amount_local") > 0).alias("_already"),
        F.count_if(F.col("refund_amount_local") == 0).alias("_cands"),
        F.first("_strength").alias("_s"),
    )
    target = F.bround(F.col("_n") * _share(F.col("_s")), 0)
    k = stats.select(*groups, F.when(F.col("_cands") == 0, F.lit(0)).otherwise(
        F.least(F.col("_cands"), F.greatest(target - F.col("_already"), F.lit(1)))).cast("bigint").alias("k"))
    cands = df.filter(F.col("_sel") & (F.col("refund_amount_local") == 0))
    if not groups:
        cands, k = cands.withColumn("_all", F.lit(1)), k.withColumn("_all", F.lit(1))
        chosen = pick_smallest(cands, ["_all"], k, "order_id", seed).select("order_id")
    else:
        chosen = pick_smallest(cands, groups, k, "order_id", seed).select(*groups, "order_id")
    chosen = chosen.withColumn("_chosen", F.lit(True))
    out = df.join(chosen, [*groups, "order_id"], "left")
    full = minor_unit_round(F.col("gross_amount_local"), F.col("currency")).cast("decimal(18,4)")
    refund = (F.when(F.col("_sel") & (F.col("refund_amount_local") > 0), full)
              .when(F.coalesce("_chosen", F.lit(False)), full)
              .otherwise(F.col("refund_amount_local")))
    out = out.withColumn("refund_amount_local", refund.cast("decimal(18,4)")).withColumn(
        "net_amount_local", (F.col("gross_amount_local") - F.col("refund_amount_local")).cast("decimal(18,4)"))
    return out.drop("_sel", "_strength", "_chosen")


def inject_volume_drop(facts: DataFrame, strength: Column, selected: Column, groups: list[str] | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Remove min(n, max(1, round-half-even(n x strength))) selected orders,
    chosen by seeded hash, as demand that never happened."""
    groups = list(groups or [])
    df = facts.withColumn("_sel", selected).withColumn("_strength", strength)
    stats = df.filter("_sel").groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.first("_strength").alias("_s"))
    k = stats.select(*groups, F.least(F.col("_n"), F.greatest(
        F.bround(F.col("_n") * F.col("_s").cast("decimal(10,6)"), 0), F.lit(1))).cast("bigint").alias("k"))
    sel = df.filter("_sel")
    if not groups:
        sel, k = sel.withColumn("_all", F.lit(1)), k.withColumn("_all", F.lit(1))
        gone = pick_smallest(sel, ["_all"], k, "order_id", seed).select("order_id")
    else:
        gone = pick_smallest(sel, groups, k, "order_id", seed).select(*groups, "order_id")
    return df.join(gone, [*groups, "order_id"], "left_anti").drop("_sel", "_strength")


def injection_impact(before: DataFrame, after: DataFrame, selected: Column) -> DataFrame:
    """What a scenario changed, per currency of the matched facts."""
    matched = before.filter(selected).select(
        "order_id", "currency", F.col("unit_price").alias("_p0"), F.col("refund_amount_local").alias("_r0"),
        F.col("gross_amount_local").alias("_g0"))
    aft = after.select("order_id", F.col("unit_price").alias("_p1"), F.col("refund_amount_local").alias("_r1"),
                       F.col("gross_amount_local").alias("_g1"), F.lit(True).alias("_present"))
    df = matched.join(aft, "order_id", "left")
    present = F.coalesce("_present", F.lit(False))
    return df.groupBy("currency").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(present & ((F.col("_p0") != F.col("_p1")) | (F.col("_r0") != F.col("_r1")))).alias("modified"),
        F.count_if(~present).alias("removed"),
        F.sum("_g0").cast("decimal(18,4)").alias("gross_before"),
        F.sum(F.when(present, F.col("_g1"))).cast("decimal(18,4)").alias("gross_after"),
        F.sum("_r0").cast("decimal(18,4)").alias("refund_before"),
        F.sum(F.when(present, F.col("_r1"))).cast("decimal(18,4)").alias("refund_after"),
    )


BACKTEST_DAYS = ("2026-05-06", "2026-05-13", "2026-05-20", "2026-05-27", "2026-06-03")
BACKTEST_STRENGTHS = (0.2, 0.4, 0.6, 0.8)
BACKTEST_KINDS = ("price_drop", "refund_spike", "volume_drop")


def detector_backtest(rated: DataFrame, kpi_series: DataFrame, days: tuple[str, ...] = BACKTEST_DAYS,
                      strengths: tuple[float, ...] = BACKTEST_STRENGTHS, kinds: tuple[str, ...] = BACKTEST_KINDS,
                      settings: DetectorSettings = DetectorSettings(), seed: int = DEFAULT_SEED) -> DataFrame:
    """Inject every (kind, strength) on each target day alone and score it.

    The detector never looks ahead: a day's baseline comes only from earlier
    days, which an injection on that day leaves untouched. So each scenario
    recomputes only its target day's KPI row from the injected facts and
    scores it against the original series' baseline, instead of rebuilding
    the whole history once per scenario.
    """
    targets = [F.lit(d).cast("date") for d in days]
    scen = F.array(*[F.struct(F.lit(kd).alias("kind"), F.lit(s).alias("strength")) for kd in kinds for s in strengths])
    base = rated.filter(F.col("order_date").isin(*targets)).select(
        "*", F.explode(scen).alias("_sc")).select("*", "_sc.kind", "_sc.strength").drop("_sc")
    groups = ["kind", "strength", "order_date"]
    strength = F.col("strength")
    parts = []
    for kd in kinds:
        sub = base.filter(F.col("kind") == kd)
        if kd == "price_drop":
            sub = inject_price_drop(sub, strength, F.lit(True))
        elif kd == "refund_spike":
            sub = inject_refund_spike(sub, strength, F.lit(True), groups, seed)
        else:
            sub = inject_volume_drop(sub, strength, F.lit(True), groups, seed)
        parts.append(sub.select(*base.columns))
    injected = parts[0]
    for p in parts[1:]:
        injected = injected.unionByName(p)
    injected = fx.with_usd_amounts(injected)
    day_kpi = kpi.kpi_daily(injected, ["kind", "strength"])
    baselines = W.calendar_baseline(kpi_series, settings=settings).select(
        "calendar_date", "baseline_kind", "baseline")
    rows = day_kpi.join(baselines, "calendar_date").withColumn("eligible", W.eligible())
    scored = W.score(rows, ["kind", "strength"], settings=settings)
    found = scored.select("kind", "strength", F.col("calendar_date").alias("target_date"), "anomaly_score", "is_anomaly")
    # A day that a volume drop empties has no KPI row to score, but keeps its line in the report.
    every = rated.sparkSession.range(1).select(F.explode(scen).alias("_sc"), F.lit(0).alias("_x")).select(
        "_sc.kind", "_sc.strength", F.explode(F.array(*targets)).alias("target_date"))
    return every.join(found, ["kind", "strength", "target_date"], "left").withColumn(
        "is_anomaly", F.coalesce("is_anomaly", F.lit(False)))
