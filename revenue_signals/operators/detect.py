"""Weekday-aware robust anomaly detector over the daily KPI series.

For each day the baseline is the latest eligible rows strictly before it:
same ISO weekday first, same day type (weekend or weekday) as a fallback.
Baselines count rows, not calendar days. Each signal is scored by a robust
z (median and MAD with floors), capped and weighted into one score.

The inputs are one row per (series, day), so the windows below run on a
few hundred rows per series; they partition by the series keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.config import SIGNALS, DetectorSettings
from revenue_signals.functions import stats

BASELINE_FIELDS = ["calendar_date", "net_revenue_usd", "average_order_value_usd", "refund_rate", "orders_count"]


def eligible() -> Column:
    """A day can be scored or serve as a baseline when it is complete and its
    revenue, order value and refund rate are present."""
    return (F.coalesce(F.col("is_complete"), F.lit(False))
            & F.col("net_revenue_usd").isNotNull()
            & F.col("average_order_value_usd").isNotNull()
            & F.col("refund_rate").isNotNull())


def calendar_baseline(kpi: DataFrame, keys: list[str] | None = None,
                      settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Adds ``eligible``, ``baseline_kind`` and ``baseline`` (array of KPI
    structs, oldest first; NULL without a baseline) to every KPI row."""
    keys = list(keys or [])
    s = settings
    df = kpi.withColumn("eligible", eligible())
    item = F.struct(*BASELINE_FIELDS)
    df = last_flagged(df, keys, "day_of_week", F.col("eligible"), item, s.same_weekday_window, "_same_weekday", "_n_dow")
    df = last_flagged(df, keys, "is_weekend", F.col("eligible"), item, s.day_type_window, "_same_type", "_n_type")
    return chosen_baseline(df, s)


def chosen_baseline(df: DataFrame, s: DetectorSettings) -> DataFrame:
    """Choose between the latest days of the same weekday and of the same day
    type, by how many eligible ones (``_n_dow``, ``_n_type``) came before."""
    kind = (F.when(F.col("_n_dow") >= s.same_weekday_min, F.lit("same_weekday"))
            .when(F.col("_n_type") >= s.day_type_min, F.lit("same_day_type")))
    baseline = F.when(kind == "same_weekday", F.col("_same_weekday")).when(kind == "same_day_type",
                                                                           F.col("_same_type"))
    return df.withColumn("baseline_kind", kind).withColumn("baseline", baseline).drop(
        "_same_weekday", "_same_type", "_n_dow", "_n_type")


def last_flagged(df: DataFrame, keys: list[str], group: str, flag: Column, item: Column, k: int, name: str,
                 count_name: str) -> DataFrame:
    """Add ``name``: the latest ``k`` flagged rows strictly before each row in
    its (keys, group) partition, oldest first, and ``count_name``: how many
    flagged rows precede it.

    Frames stay bounded: a running count gives each row the position of the
    last flagged row before it, and the flagged rows alone carry a window of
    their own last ``k`` (themselves included); one equi-join on (keys,
    group, position) brings that window to the row.
    """
    order = Window.partitionBy(*keys, group).orderBy("calendar_date")
    counted = df.withColumn(count_name, F.coalesce(
        F.sum(flag.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    flagged = df.filter(flag).select(*keys, group, "calendar_date", item.alias("_item"))
    windows = flagged.select(
        *keys, group,
        F.row_number().over(order).alias(count_name),
        F.collect_list("_item").over(order.rowsBetween(-(k - 1), 0)).alias(name),
    )
    return counted.join(windows, [*keys, group, count_name], "left")


def baseline_lists(baselined: DataFrame) -> DataFrame:
    """The chosen baseline as separate date and metric lists, oldest first."""
    b = F.col("baseline")
    return baselined.select(
        "calendar_date", "baseline_kind",
        b.getField("calendar_date").alias("baseline_dates"),
        b.getField("net_revenue_usd").alias("revenue_values"),
        b.getField("average_order_value_usd").alias("aov_values"),
        b.getField("refund_rate").alias("refund_values"),
        b.getField("orders_count").alias("orders_values"),
    )


def robust_signals(baselined: DataFrame, settings: DetectorSettings = DetectorSettings(),
                   keys: list[str] | None = None) -> DataFrame:
    """Per scoreable day and signal: observed value, median, MAD, mean absolute
    deviation, floored scale, signed (uncapped) z and deviation."""
    keys = list(keys or [])
    s = settings
    scored = baselined.filter(F.col("eligible") & F.col("baseline").isNotNull())
    per_signal = []
    for sig in SIGNALS:
        step = scored.select(*keys, "calendar_date", F.lit(sig.name).alias("signal"),
                             F.col("baseline").getField(sig.column).alias("_values"),
                             F.col(sig.column).alias("_observed"))
        step = stats.with_robust_stats(step, F.col("_values"), F.col("_observed"), "", sig.deviation,
                                       s.mad_scale, s.mean_abs_dev_scale, s.relative_floor)
        per_signal.append(step.select(*keys, "calendar_date", "signal", "observed", "median", "mad", "mean_abs_dev",
                                      "scale", "z", "deviation"))
    out = per_signal[0]
    for other in per_signal[1:]:
        out = out.unionByName(other)
    return out


DETECTION_COLUMNS = [
    "calendar_date", "detector_version", "baseline_status", "baseline_kind", "baseline_size",
    "revenue_baseline_median", "revenue_robust_z", "aov_robust_z", "refund_robust_z", "orders_robust_z",
    "refund_rate_deviation", "aov_deviation_pct", "orders_deviation_pct", "anomaly_score", "is_anomaly",
    "signal_count", "dominant_signal",
]


def score(baselined: DataFrame, keys: list[str] | None = None, version: str = config.DETECTOR_VERSION,
          settings: DetectorSettings = DetectorSettings(), keep: list[str] | None = None) -> DataFrame:
    """Score rows that carry ``eligible`` and ``baseline`` (see ``calendar_baseline``)."""
    keys = list(keys or [])
    s = settings
    status = (F.when(~F.col("eligible"), F.lit("incomplete_kpi"))
              .when(F.col("baseline").isNull(), F.lit("insufficient_history"))
              .otherwise(F.lit("scored")))
    df = baselined.withColumn("baseline_status", status)
    for sig in SIGNALS:
        df = stats.with_robust_stats(df, F.col("baseline").getField(sig.column), F.col(sig.column),
                                     f"_{sig.name}_", sig.deviation, s.mad_scale, s.mean_abs_dev_scale,
                                     s.relative_floor)
    parts = {}
    for sig in SIGNALS:
        z = F.col(f"_{sig.name}_z")
        capped = F.least(F.abs(z), F.lit(s.z_cap))
        parts[f"_{sig.name}_part"] = F.when(z.isNull(), F.lit(0.0)).otherwise(
            F.lit(sig.weight) * F.greatest(capped - s.z_free, F.lit(0.0)))
    df = df.withColumns(parts)
    total = F.col(f"_{SIGNALS[0].name}_part")
    count = F.when(F.abs(F.col(f"_{SIGNALS[0].name}_z")) >= s.significant_z, 1).otherwise(0)
    for sig in SIGNALS[1:]:
        total = total + F.col(f"_{sig.name}_part")
        count = count + F.when(F.abs(F.col(f"_{sig.name}_z")) >= s.significant_z, 1).otherwise(0)
    # Largest part wins; ties go to the alphabetically first name.
    ranked = F.array_sort(F.array(*[F.struct((-F.col(f"_{sig.name}_part")).alias("neg"), F.lit(sig.name).alias("name"))
                                    for sig in SIGNALS]))
    df = df.withColumns({"_score": total, "_count": count, "_ranked": ranked})
    top = F.element_at(F.col("_ranked"), 1)
    scored = F.col("baseline_status") == "scored"
    return df.select(
        *keys,
        "calendar_date",
        F.lit(version).alias("detector_version"),
        "baseline_status",
        F.when(scored, F.col("baseline_kind")).alias("baseline_kind"),
        F.when(scored, F.size("baseline")).alias("baseline_size"),
        F.when(scored, F.col("_revenue_median")).alias("revenue_baseline_median"),
        F.when(scored, F.col("_revenue_z")).alias("revenue_robust_z"),
        F.when(scored, F.col("_aov_z")).alias("aov_robust_z"),
        F.when(scored, F.col("_refund_z")).alias("refund_robust_z"),
        F.when(scored, F.col("_orders_z")).alias("orders_robust_z"),
        F.when(scored, F.col("_refund_deviation")).alias("refund_rate_deviation"),
        F.when(scored, F.col("_aov_deviation")).alias("aov_deviation_pct"),
        F.when(scored, F.col("_orders_deviation")).alias("orders_deviation_pct"),
        F.when(scored, F.col("_score")).alias("anomaly_score"),
        (scored & (F.col("_score") >= s.anomaly_threshold)).alias("is_anomaly"),
        F.when(scored, F.col("_count")).otherwise(0).cast("int").alias("signal_count"),
        F.when(scored & (top.getField("neg") < 0), top.getField("name")).alias("dominant_signal"),
        *(keep or []),
    )


def detect_anomalies(kpi: DataFrame, keys: list[str] | None = None, version: str = config.DETECTOR_VERSION,
                     settings: DetectorSettings = DetectorSettings(), keep: list[str] | None = None) -> DataFrame:
    """Score every KPI day; unscorable days are kept with their status.

    Columns are doubles, unrounded. ``keep`` names KPI columns to carry along.
    """
    return score(calendar_baseline(kpi, keys, settings), keys, version, settings, keep)


def stored_scores(scores: DataFrame) -> DataFrame:
    """Scores as stored: rounded half away from zero to their decimal scales.
    The flag keeps the value computed from the unrounded score."""
    def dec(c: str, places: int, dtype: str) -> Column:
        return F.round(F.col(c), places).cast(dtype)

    return scores.withColumns({
        "revenue_baseline_median": dec("revenue_baseline_median", 4, "decimal(18,4)"),
        "revenue_robust_z": dec("revenue_robust_z", 4, "decimal(14,4)"),
        "aov_robust_z": dec("aov_robust_z", 4, "decimal(14,4)"),
        "refund_robust_z": dec("refund_robust_z", 4, "decimal(14,4)"),
        "orders_robust_z": dec("orders_robust_z", 4, "decimal(14,4)"),
        "refund_rate_deviation": dec("refund_rate_deviation", 6, "decimal(14,6)"),
        "aov_deviation_pct": dec("aov_deviation_pct", 4, "decimal(14,4)"),
        "orders_deviation_pct": dec("orders_deviation_pct", 4, "decimal(14,4)"),
        "anomaly_score": dec("anomaly_score", 4, "decimal(12,4)"),
    })


def detect_incremental(kpi: DataFrame, existing: DataFrame, keys: list[str] | None = None,
                       version: str = config.DETECTOR_VERSION,
                       settings: DetectorSettings = DetectorSettings()) -> DataFrame:
    """Score only days without a result for ``version``; baselines still use
    the whole history, so values equal those of a full run."""
    keys = list(keys or [])
    full = detect_anomalies(kpi, keys, version, settings)
    done = existing.filter(F.col("detector_version") == version).select(*keys, "calendar_date")
    return full.join(done, [*keys, "calendar_date"], "left_anti")
