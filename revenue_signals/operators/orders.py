"""Order ingestion: stage, type, validate, load facts, settle staging.

The landed table holds one row per order payload as received, never
deduplicated. Everything here is row-parallel except the order-id
deduplication (one shuffle on order id, with map-side partial aggregation)
and the per-batch and per-customer rollups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revenue_signals import config
from revenue_signals.functions import json as J
from revenue_signals.functions.joins import sort_hash

TYPED_COLUMNS = [
    "ingestion_id", "order_id", "order_date", "region", "product", "channel", "customer_id",
    "quantity", "unit_price", "currency", "refund_amount",
]

FACT_COLUMNS = [
    "order_id", "order_date", "customer_id", "region_id", "product_id", "channel_id", "quantity",
    "unit_price", "currency", "refund_amount_local", "gross_amount_local", "net_amount_local",
    "source_ingestion_id",
]


def stage_raw(landing: DataFrame) -> DataFrame:
    """One pending staging row per arrival with the order id extracted.

    The id is the payload's ``order_id`` (string or number) with surrounding
    white space removed, or NULL when the payload is not a JSON object or the
    value is of another kind. Nothing is rejected or deduplicated.
    """
    v = J.parse(F.col("source_payload"))
    return landing.select(
        "ingestion_id",
        "batch_id",
        F.when(J.is_object(v, F.col("source_payload")), J.strip(J.as_text(J.field(v, "order_id")))).alias("order_id"),
        "source_payload",
        "received_at",
        F.lit("pending").alias("processing_status"),
    )


def typed_orders(landing: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Extract and type the ten order fields of each payload.

    A payload that is not a JSON object gives all fields NULL. Ids are
    stripped ('' when absent); the date must be exactly yyyy-MM-dd; codes are
    kept as given; numbers accept JSON numbers or numeric strings and round
    half away from zero; currency is stripped and upper-cased ('' when absent).
    Carries ``batch_id``, ``received_at`` and the ``carry`` columns along.
    """
    keys = ["order_id", "order_date", "region", "product", "channel", "customer_id", "quantity", "unit_price",
            "currency", "refund_amount"]
    arrival = ["ingestion_id", "batch_id", "received_at", *carry]
    parsed = landing.select(*arrival, J.parse(F.col("source_payload")).alias("_v"))
    read = parsed.select(*arrival, "_v", J.texts(F.col("_v"), keys).alias("_t"))
    # Each value's text, computed once and read by the typing rules.
    given = read.select(*arrival, F.col("_t").isNotNull().alias("_obj"),
                        *[J.scalar(F.col("_v"), k, F.col(f"_t.{k}")).alias(f"_{k}") for k in keys])

    def or_blank(text: Column) -> Column:
        return F.when(F.col("_obj"), F.coalesce(text, F.lit("")))

    currency = J.strip(F.col("_currency"))
    return given.select(
        "ingestion_id",
        or_blank(J.strip(F.col("_order_id"))).alias("order_id"),
        J.iso_date_text(F.col("_order_date")).alias("order_date"),
        F.col("_region").alias("region"),
        F.col("_product").alias("product"),
        F.col("_channel").alias("channel"),
        or_blank(J.strip(F.col("_customer_id"))).alias("customer_id"),
        J.decimal_text(F.col("_quantity"), 38, 0).try_cast("int").alias("quantity"),
        J.decimal_text(F.col("_unit_price"), 14, 4).alias("unit_price"),
        or_blank(F.when(currency.isin(*config.SUPPORTED_CURRENCIES), currency).otherwise(F.upper(currency)))
        .alias("currency"),
        J.decimal_text(F.col("_refund_amount"), 18, 4).alias("refund_amount"),
        "batch_id",
        "received_at",
        *carry,
    )


def _known_codes(codes: DataFrame, kind: str) -> DataFrame:
    return codes.filter(F.col("kind") == kind).select(
        F.col("code").alias(f"_{kind}_code"),
        F.col("code_id").alias(f"{kind}_id"),
        F.col("first_listed_at").alias(f"_{kind}_listed"),
    )


def _shown(c: Column) -> Column:
    return F.coalesce(c, F.lit("<null>"))


def validate_orders(typed: DataFrame, codes: DataFrame,
                    calendar_from: str = config.CALENDAR_FROM, calendar_to: str = config.CALENDAR_TO,
                    currencies: tuple[str, ...] = config.SUPPORTED_CURRENCIES) -> DataFrame:
    """Check every typed arrival against the twelve ingestion rules.

    Adds ``region_id``, ``product_id``, ``channel_id`` (NULL when unknown),
    ``errors`` (all failures, in rule order), ``error_message`` (joined with
    '; ', NULL when valid) and ``is_valid``. A code counts as known when it
    was listed at or before the arrival time; matching is case-sensitive.
    """
    df = typed
    for kind in ("region", "product", "channel"):
        dim = _known_codes(codes, kind)
        df = df.join(dim, (F.col(kind) == F.col(f"_{kind}_code")) & (F.col(f"_{kind}_listed") <= F.col("received_at")),
                     "left")
    q, p, r = F.col("quantity"), F.col("unit_price"), F.col("refund_amount")
    cur = F.col("currency")
    date_text = F.date_format("order_date", "yyyy-MM-dd")
    checks = [
        F.when(F.coalesce(F.col("order_id"), F.lit("")) == "", F.lit("order_id is missing or empty")),
        F.when(F.col("order_date").isNull(), F.lit("order_date is missing or not a valid date")),
        F.when((F.col("order_date") < F.lit(calendar_from).cast("date")) | (F.col("order_date") > F.lit(calendar_to).cast("date")),
               F.concat(F.lit("order_date "), date_text, F.lit(" is outside dim_date"))),
        F.when(F.coalesce(F.col("customer_id"), F.lit("")) == "", F.lit("customer_id is missing or empty")),
        F.when(F.col("_region_code").isNull(), F.concat(F.lit("unknown region: "), _shown(F.col("region")))),
        F.when(F.col("_product_code").isNull(), F.concat(F.lit("unknown product: "), _shown(F.col("product")))),
        F.when(F.col("_channel_code").isNull(), F.concat(F.lit("unknown channel: "), _shown(F.col("channel")))),
        F.when(q.isNull(), F.lit("quantity is missing or not numeric"))
        .when(q <= 0, F.lit("quantity must be greater than zero")),
        F.when(p.isNull(), F.lit("unit_price is missing or not numeric"))
        .when(p < 0, F.lit("unit_price must not be negative")),
        F.when(r.isNull(), F.lit("refund_amount is missing or not numeric"))
        .when(r < 0, F.lit("refund_amount must not be negative")),
        F.when(r > q.cast("decimal(10,0)") * p, F.lit("refund_amount exceeds gross amount")),
        F.when(~F.coalesce(cur, F.lit("")).rlike(r"^[A-Z]{3}\z"),
               F.concat(F.lit("currency is not a 3-letter ISO code: "), _shown(cur)))
        .when(~cur.isin(*currencies), F.concat(F.lit("unsupported currency: "), cur)),
    ]
    # Most arrivals pass every rule; only the others need their failures listed.
    errors = F.when(F.coalesce(*checks).isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(F.array(*checks), lambda e: e.isNotNull()))
    out = df.withColumn("errors", errors)
    return out.select(
        *typed.columns,
        "region_id", "product_id", "channel_id",
        "errors",
        F.when(F.size("errors") > 0, F.array_join("errors", "; ")).alias("error_message"),
        (F.size("errors") == 0).alias("is_valid"),
    )


#: What a fact takes from the arrival it is loaded from.
FACT_FIELDS = ("order_date", "customer_id", "region_id", "product_id", "channel_id", "quantity", "unit_price", "currency",
               "refund_amount")


def local_amounts(quantity: Column, unit_price: Column, refund: Column) -> tuple[Column, Column]:
    """(gross, net) in the order's currency, exact; both NULL where the gross exceeds 18 digits."""
    gross = (quantity.cast("decimal(10,0)") * unit_price).try_cast("decimal(18,4)")
    return gross, (gross - refund).try_cast("decimal(18,4)")


def as_facts(chosen: DataFrame) -> DataFrame:
    """Fact columns of ``order_id`` and ``f``, the FACT_FIELDS of the arrival chosen for the order."""
    gross, net = local_amounts(F.col("f.quantity"), F.col("f.unit_price"), F.col("f.refund_amount"))
    return chosen.select(
        "order_id", *[F.col(f"f.{name}").alias(name) for name in FACT_FIELDS if name != "refund_amount"],
        F.col("f.refund_amount").cast("decimal(18,4)").alias("refund_amount_local"),
        gross.alias("gross_amount_local"), net.alias("net_amount_local"),
        *[c for c in chosen.columns if c not in ("order_id", "f")],
    )


def load_facts(validated: DataFrame, existing: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fact per order id from its earliest valid arrival (first write wins).

    Later arrivals never change a fact, even with other values. Order ids
    already present in ``existing`` are skipped. Local amounts are exact
    decimals: gross = quantity x unit price, net = gross - refund; both are
    NULL where the gross exceeds 18 digits, so such an order is loaded and
    counted but adds no money. ``carry`` names further columns of the arrival
    to keep.
    """
    valid = validated.filter("is_valid")
    payload = F.struct(*FACT_FIELDS, "ingestion_id", *carry)
    first = valid.groupBy(sort_hash("order_id"), "order_id").agg(F.min_by(payload, F.col("ingestion_id")).alias("f"))
    facts = as_facts(first.select("order_id", "f", F.col("f.ingestion_id").alias("source_ingestion_id"),
                                  *[F.col(f"f.{c}").alias(c) for c in carry]))
    if existing is not None:
        facts = facts.join(existing.select("order_id"), "order_id", "left_anti")
    return facts


def settle_staging(validated: DataFrame, facts: DataFrame) -> DataFrame:
    """Final staging status per arrival: failed, processed or skipped.

    'processed' marks the arrival a fact was loaded from; every other valid
    arrival (a re-delivery, or a second copy in the same batch) is 'skipped'.
    """
    sources = facts.select(F.col("source_ingestion_id").alias("ingestion_id"), F.lit(True).alias("_source"))
    return validated.join(sources, "ingestion_id", "left").select(
        "ingestion_id",
        F.when(~F.col("is_valid"), F.lit("failed"))
        .when(F.col("_source"), F.lit("processed"))
        .otherwise(F.lit("skipped")).alias("processing_status"),
        F.when(~F.col("is_valid"), F.col("error_message")).alias("error_message"),
    )


def ingestion_runs(validated: DataFrame, staging_status: DataFrame) -> DataFrame:
    """One run-ledger summary per batch: received = accepted + rejected + duplicate."""
    df = validated.select("ingestion_id", "batch_id", "is_valid", "order_date").join(
        staging_status.select("ingestion_id", "processing_status"), "ingestion_id")
    return (
        df.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("records_received"),
            F.count_if(F.col("processing_status") == "processed").alias("records_accepted"),
            F.count_if(F.col("processing_status") == "failed").alias("records_rejected"),
            F.count_if(F.col("processing_status") == "skipped").alias("records_duplicate"),
            F.min(F.when(F.col("is_valid"), F.col("order_date"))).alias("window_from"),
            F.max(F.when(F.col("is_valid"), F.col("order_date"))).alias("window_to"),
        )
        .select(
            "batch_id", "records_received", "records_accepted", "records_rejected", "records_duplicate",
            F.when(F.col("records_rejected") > 0, F.lit("partial")).otherwise(F.lit("success")).alias("status"),
            "window_from", "window_to",
        )
    )


def resolve_customers(facts: DataFrame, landing: DataFrame) -> DataFrame:
    """The late-arriving customer dimension.

    A customer's region comes from their earliest-dated fact in the first
    batch that loaded any of their facts (batches ordered by their smallest
    arrival id), so later batches never change it. ``first_seen_date`` is the
    minimum order date over all their facts: a late, earlier-dated order moves
    it earlier, never later.
    """
    batch_of = landing.select(F.col("ingestion_id").alias("source_ingestion_id"), "batch_id")
    batch_rank = landing.groupBy("batch_id").agg(F.min("ingestion_id").alias("batch_first_id"))
    df = facts.join(batch_of, "source_ingestion_id").join(batch_rank, "batch_id")
    return df.groupBy("customer_id").agg(
        F.min_by("region_id", F.struct("batch_first_id", "order_date", "source_ingestion_id")).alias("region_id"),
        F.min("order_date").alias("first_seen_date"),
        F.count(F.lit(1)).alias("orders_count"),
    ).select("customer_id", F.col("region_id").cast("int").alias("region_id"), "first_seen_date", "orders_count")


def merged_customers(stored: DataFrame | None, found: DataFrame, facts: DataFrame) -> DataFrame:
    """Newly resolved customers with their stored region, if they have one.
    First-seen date and order count come from all their ``facts``, so merging
    the same orders again changes nothing."""
    totals = facts.join(found.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.min("order_date").alias("first_seen_date"), F.count(F.lit(1)).alias("orders_count"))
    merged = found.select("customer_id", "region_id").join(totals, "customer_id")
    if stored is None:
        return merged
    old = stored.select("customer_id", F.col("region_id").alias("_region"))
    return merged.join(old, "customer_id", "left").select(
        "customer_id", F.coalesce("_region", "region_id").alias("region_id"), "first_seen_date", "orders_count")


def order_lineage(facts: DataFrame, validated: DataFrame, landing: DataFrame) -> DataFrame:
    """Every raw arrival behind each fact, valid or not, flagging the source."""
    arrivals = validated.select("ingestion_id", "order_id", "is_valid").join(
        landing.select("ingestion_id", "batch_id", "received_at"), "ingestion_id")
    # Blank ids belong to no fact and would all meet in one task.
    named = arrivals.filter(F.coalesce("order_id", F.lit("")) != "")
    return named.join(facts.select("order_id", "source_ingestion_id"), "order_id").select(
        "order_id", "ingestion_id", "batch_id", "received_at", "is_valid",
        (F.col("ingestion_id") == F.col("source_ingestion_id")).alias("is_source"),
    )


def dead_letters(validated: DataFrame, landing: DataFrame) -> DataFrame:
    """Rejected arrivals with every reason, ready for quarantine."""
    return validated.filter(~F.col("is_valid")).select("ingestion_id", "batch_id", "received_at", "order_id",
                                                     "errors", "error_message").join(
        landing.select("ingestion_id", "source_payload"), "ingestion_id")


def dead_letter_summary(validated: DataFrame) -> DataFrame:
    """Rejected arrivals per batch and per individual failure message."""
    rejected = validated.filter(~F.col("is_valid")).select(
        "batch_id", "order_id", "received_at", F.explode(F.split("error_message", "; ")).alias("message"))
    return rejected.groupBy("batch_id", "message").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_distinct(F.when(F.col("order_id") != "", F.col("order_id"))).alias("distinct_orders"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def envelope_arrivals(parsed_envelopes: DataFrame, codes: DataFrame) -> DataFrame:
    """The payloads of good envelopes as validated arrivals: the envelope is their ``ingestion_id``, its fetch time
    their ``received_at``, and ``element_index`` their place in it."""
    payloads = parsed_envelopes.filter(F.col("error").isNull()).select(
        F.col("envelope_id").alias("ingestion_id"), F.col("envelope_id").cast("string").alias("batch_id"),
        F.col("fetched_at").alias("received_at"), F.col("payload").alias("source_payload"), "element_index")
    return validate_orders(typed_orders(payloads, carry=("element_index",)), codes)


def feed_envelope_ingest(parsed_envelopes: DataFrame, codes: DataFrame, existing: DataFrame) -> DataFrame:
    """Load orders from landed feed envelopes against facts already present.

    Payloads are taken in (fetched_at, envelope_id, element_index) order,
    each as an arrival received at ``fetched_at``. A valid payload is
    accepted when its order id has no fact yet and no earlier accepted
    payload; other valid payloads are duplicates. One row per envelope with
    received = accepted + rejected + duplicate (all 0 for a bad envelope).
    """
    checked = envelope_arrivals(parsed_envelopes, codes)
    fresh = checked.filter("is_valid").join(existing.select("order_id"), "order_id", "left_anti")
    order = F.struct("received_at", "ingestion_id", "element_index")
    first = fresh.groupBy("order_id").agg(F.min_by(F.struct("ingestion_id", "element_index"), order).alias("w"))
    accepted = first.select(F.col("w.ingestion_id").alias("ingestion_id"),
                            F.col("w.element_index").alias("element_index"), F.lit(True).alias("_accepted"))
    per = checked.join(accepted, ["ingestion_id", "element_index"], "left").groupBy(
        F.col("ingestion_id").alias("envelope_id")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.coalesce("_accepted", F.lit(False))).alias("accepted"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )
    envelopes = parsed_envelopes.select("envelope_id", "error").dropDuplicates(["envelope_id"])
    out = envelopes.join(per, "envelope_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "envelope_id", "error",
        F.coalesce("received", zero).alias("received"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
        (F.coalesce("received", zero) - F.coalesce("accepted", zero) - F.coalesce("rejected", zero))
        .alias("duplicate"),
    )


def replay_dead_letters(landing: DataFrame, staging_status: DataFrame, codes: DataFrame, existing: DataFrame,
                        as_of: Column, attempt_number: int = 1) -> DataFrame:
    """Re-submit failed arrivals unchanged and reload them against the code
    lists known at ``as_of``.

    Outcomes: 'failed_again' (still invalid, with the new message);
    'duplicate' (valid, but its order already has a fact or an earlier
    replayed arrival of it succeeded); 'succeeded' (loads a new fact).
    Originals are left untouched.
    """
    failed = staging_status.filter(F.col("processing_status") == "failed").select("ingestion_id").join(
        landing.select("ingestion_id", "batch_id", "source_payload"), "ingestion_id")
    copies = failed.select("ingestion_id", "batch_id", as_of.alias("received_at"), "source_payload")
    checked = validate_orders(typed_orders(copies), codes)
    fresh = checked.filter("is_valid").join(existing.select("order_id"), "order_id", "left_anti")
    winners = fresh.groupBy("order_id").agg(F.min("ingestion_id").alias("ingestion_id")).select(
        "ingestion_id", F.lit(True).alias("_wins"))
    df = checked.join(winners, "ingestion_id", "left")
    outcome = (F.when(~F.col("is_valid"), F.lit("failed_again"))
               .when(F.coalesce("_wins", F.lit(False)), F.lit("succeeded"))
               .otherwise(F.lit("duplicate")))
    return df.select(
        F.col("ingestion_id").alias("original_ingestion_id"), F.col("batch_id").alias("original_batch_id"),
        F.lit(attempt_number).cast("int").alias("attempt_number"), outcome.alias("outcome"),
        F.when(~F.col("is_valid"), F.col("error_message")).alias("error_message"),
    )


def replay_outcomes(replays: DataFrame) -> DataFrame:
    """Replay attempts per outcome."""
    return replays.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt_number").cast("int").alias("highest_attempt"),
        F.count_distinct("original_batch_id").alias("original_batches"),
    )
