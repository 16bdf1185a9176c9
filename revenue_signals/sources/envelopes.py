"""Order-feed responses landed as files: check each envelope and explode
good ones into one payload per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revenue_signals.functions import json as J

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def envelope_errors(envelopes: DataFrame) -> DataFrame:
    """Adds ``error`` (first failing check, NULL when good) and ``_orders``.

    Checks, in order: the body is a JSON object ('not_object'); it has no
    repeated top-level key ('duplicate_keys'); ``orders`` is an array
    ('missing_orders'); ``count`` is an integer equal to the array length
    ('count_mismatch'). An empty array is fine; the HTTP status is ignored.
    """
    v = J.parse(F.col("body"))
    df = envelopes.withColumns({
        "_v": v,
        "_keys": F.json_object_keys("body"),
    })
    v = F.col("_v")
    df = df.withColumns({
        "_orders": F.try_variant_get(v, "$.orders", "array<variant>"),
        "_count": F.try_variant_get(v, "$.count", "variant"),
    })
    count_ok = (J.kind(F.col("_count")).isin(*_INTEGER_KINDS)
                & (F.try_variant_get(F.col("_count"), "$", "bigint") == F.size("_orders")))
    error = (F.when(~J.is_object(v), F.lit("not_object"))
             .when(F.size("_keys") != F.size(F.array_distinct("_keys")), F.lit("duplicate_keys"))
             .when(F.col("_orders").isNull(), F.lit("missing_orders"))
             .when(~F.coalesce(count_ok, F.lit(False)), F.lit("count_mismatch")))
    return df.withColumn("error", error).drop("_v", "_keys", "_count")


def parse_feed_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per element of each good envelope (0-based index and compact
    JSON text), plus one row per bad envelope carrying its error."""
    checked = envelope_errors(envelopes)
    # The parsed elements lose key order, repeated keys and number forms, so objects keep the text they came in.
    texts = F.from_json("body", "orders array<string>")["orders"]
    good = checked.filter(F.col("error").isNull()).select(
        "envelope_id", "fetched_at", texts.alias("_texts"), F.posexplode("_orders").alias("element_index", "_e")).select(
        "envelope_id", "fetched_at", F.col("element_index").cast("int").alias("element_index"),
        F.when(F.substring(F.to_json("_e"), 1, 1).isin("{", "["), F.get("_texts", F.col("element_index")))
        .otherwise(F.to_json("_e")).alias("payload"), F.lit(None).cast("string").alias("error"))
    bad = checked.filter(F.col("error").isNotNull()).select(
        "envelope_id", "fetched_at", F.lit(None).cast("int").alias("element_index"),
        F.lit(None).cast("string").alias("payload"), "error")
    return good.unionByName(bad)
