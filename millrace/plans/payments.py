"""Payment layers: raw payment records -> bronze -> silver -> daily merchant gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import (
    band_below,
    date_lit,
    geo_point,
    mean,
    parse_amount,
    plain_number,
    sha256_hex,
    ts_lit,
)
from millrace.operators.incremental import refresh_partitions, touched_values
from millrace.operators.selection import exact_medians
from millrace.session import DEFAULT_AS_OF, to_date, to_utc
from millrace.sources.lake import Lake

PAYMENT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "currency_code",
    "transaction_timestamp",
    "latitude",
    "longitude",
    "landing_file",
)


def record_hash():
    """SHA-256 of transaction, customer, merchant, raw amount and currency joined
    by ``|``; NULL parts are skipped with their separator."""
    return sha256_hex(
        F.concat_ws(
            "|",
            F.col("transaction_id"),
            plain_number(F.col("customer_id")),
            plain_number(F.col("merchant_id")),
            F.col("amount"),
            F.col("currency_code"),
        )
    )


def bronze_transactions(raw: DataFrame, ingestion_time=DEFAULT_AS_OF) -> DataFrame:
    """Raw payment rows unchanged plus ingestion time, source file and record hash.

    ``ingestion_time`` is a time, or a Column such as the batch time of a stream.
    """
    ingest = ingestion_time if isinstance(ingestion_time, F.Column) else ts_lit(ingestion_time)
    return raw.select(
        *PAYMENT_COLUMNS,
        ingest.alias("ingestion_time"),
        F.col("landing_file").alias("source_file"),
        record_hash().alias("record_hash"),
    )


def clean_amount() -> F.Column:
    """The amount that a raw text stands for: 0 if blank, null if it isn't a number that fits."""
    text = F.col("amount")
    blank = text.isNull() | (F.regexp_replace(text, r"^\s+|\s+$", "") == "")
    return F.when(blank, F.lit(0).cast("decimal(10,2)")).otherwise(parse_amount(text))


def clean_currency() -> F.Column:
    return F.coalesce(F.col("currency_code"), F.lit("USD"))


def silver_transactions(bronze: DataFrame, as_of=DEFAULT_AS_OF, lookback_days: int = 1) -> DataFrame:
    """Parse amounts, default the currency, band sizes, build a point and flag
    valid rows, for rows ingested in the last ``lookback_days`` days."""
    since = to_utc(as_of) - dt.timedelta(days=lookback_days)
    parsed = bronze.where(F.col("ingestion_time") >= ts_lit(since)).withColumn("_amount", clean_amount())
    a = F.col("_amount")
    return parsed.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        a.alias("amount"),
        clean_currency().alias("currency_code"),
        F.to_date("transaction_timestamp").alias("transaction_date"),
        "transaction_timestamp",
        F.when(a.isNotNull(), band_below(a, [(10, "Micro"), (100, "Small"), (1000, "Medium")], "Large")).alias(
            "transaction_size"
        ),
        geo_point(F.col("longitude"), F.col("latitude")).alias("geo_point"),
        F.coalesce(
            (a > 0) & F.col("customer_id").isNotNull() & F.col("merchant_id").isNotNull(), F.lit(False)
        ).alias("is_valid_transaction"),
    )


def gold_daily_merchant_summary(silver: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily per-merchant counts, customers, revenue, exact median, spread and
    size mix over valid payments of the last ``days`` days.

    Currencies are added without conversion.  The exact median and the
    distinct customer count are aggregates of their own, joined on the group
    key, so that no task holds all amounts or customers of a merchant's day.
    """
    since = to_date(as_of) - dt.timedelta(days=days)
    size = F.col("transaction_size")
    amount = F.col("amount")
    kept = silver.where(F.col("is_valid_transaction") & (F.col("transaction_date") >= date_lit(since))).withColumn(
        "summary_date", F.col("transaction_date")
    )
    keys = ["merchant_id", "summary_date"]
    main = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(amount).alias("total_revenue"),
        mean(amount).alias("avg_transaction_amount"),
        F.stddev_samp(amount.cast("double")).alias("amount_stddev"),
        F.count_if(size == "Micro").alias("micro_transactions"),
        F.count_if(size == "Small").alias("small_transactions"),
        F.count_if(size == "Medium").alias("medium_transactions"),
        F.count_if(size == "Large").alias("large_transactions"),
    )
    customers = (
        kept.where(F.col("customer_id").isNotNull())
        .select(*keys, "customer_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("unique_customers"))
    )
    medians = exact_medians(kept, keys, "amount", width=1000, name="median_amount")
    return main.join(customers, keys, "left").join(medians, keys, "left").select(
        *keys,
        "total_transactions",
        F.coalesce(F.col("unique_customers"), F.lit(0)).alias("unique_customers"),
        "total_revenue",
        "avg_transaction_amount",
        "median_amount",
        "amount_stddev",
        "micro_transactions",
        "small_transactions",
        "medium_transactions",
        "large_transactions",
        F.col("total_transactions").alias("valid_transactions"),
        F.lit(0).cast("bigint").alias("invalid_transactions"),
    )


def build_payment_layers(
    lake: Lake, raw: DataFrame, as_of=DEFAULT_AS_OF, through: str = "gold"
) -> dict[str, DataFrame]:
    """Store bronze, silver (partitioned by date) and gold (partitioned by date),
    each layer reading the stored table before it, up to layer ``through``.
    Reruns replace the tables."""
    bronze = lake.replace(bronze_transactions(raw, as_of), "bronze_transactions")
    if through == "bronze":
        return {"bronze": bronze}
    silver_df = silver_transactions(bronze, as_of)
    silver = lake.replace(silver_df, "silver_transactions", partition_by=("transaction_date",))
    silver = silver.select(*silver_df.columns)
    if through == "silver":
        return {"bronze": bronze, "silver": silver}
    gold_df = gold_daily_merchant_summary(silver, as_of)
    gold = lake.replace(gold_df, "gold_daily_merchant_summary", partition_by=("summary_date",))
    return {"bronze": bronze, "silver": silver, "gold": gold.select(*gold_df.columns)}


def deduplicate_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction id.  Rows sharing an id are replays of one record,
    so any copy serves; the choice is a partial aggregate, safe for hot ids."""
    return raw.dropDuplicates(["transaction_id"])


BRONZE_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, merchant_id, amount, currency_code, transaction_timestamp,
       latitude, longitude, landing_file,
       TIMESTAMPTZ '2024-11-01 00:00:00+00' AS ingestion_time,
       landing_file AS source_file,
       sha256(concat_ws('|', transaction_id, CAST(customer_id AS VARCHAR), CAST(merchant_id AS VARCHAR),
                        amount, currency_code)) AS record_hash
FROM payment_files
"""

# Text amount parsed as in silver: trimmed, a plain signed decimal, rounded
# half up to cents, NULL when it does not fit DECIMAL(10,2).
_TRIMMED_SQL = "regexp_replace(amount, '^\\s+|\\s+$', '', 'g')"
PARSED_AMOUNT_SQL = f"""
CASE WHEN regexp_matches({_TRIMMED_SQL}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
          AND abs(TRY_CAST({_TRIMMED_SQL} AS DECIMAL(38,10))) < 99999999.995
     THEN CAST(round(TRY_CAST({_TRIMMED_SQL} AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
END"""

SILVER_TRANSACTIONS_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN amount IS NULL OR {_TRIMMED_SQL} = '' THEN CAST(0 AS DECIMAL(10,2))
                 ELSE {PARSED_AMOUNT_SQL} END AS amt
  FROM payment_files
)
SELECT transaction_id, customer_id, merchant_id, amt AS amount,
       coalesce(currency_code, 'USD') AS currency_code,
       CAST(transaction_timestamp AS DATE) AS transaction_date, transaction_timestamp,
       CASE WHEN amt IS NULL THEN NULL WHEN amt < 10 THEN 'Micro' WHEN amt < 100 THEN 'Small'
            WHEN amt < 1000 THEN 'Medium' ELSE 'Large' END AS transaction_size,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
            THEN struct_pack(longitude := longitude, latitude := latitude) END AS geo_point,
       coalesce(amt > 0 AND customer_id IS NOT NULL AND merchant_id IS NOT NULL, false)
         AS is_valid_transaction
FROM p
"""

GOLD_DAILY_MERCHANT_SUMMARY_SQL = f"""
WITH s AS ({SILVER_TRANSACTIONS_SQL})
SELECT merchant_id, transaction_date AS summary_date, count(*) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_amount,
       median(CAST(amount AS DOUBLE)) AS median_amount,
       stddev_samp(CAST(amount AS DOUBLE)) AS amount_stddev,
       count(*) FILTER (WHERE transaction_size = 'Micro') AS micro_transactions,
       count(*) FILTER (WHERE transaction_size = 'Small') AS small_transactions,
       count(*) FILTER (WHERE transaction_size = 'Medium') AS medium_transactions,
       count(*) FILTER (WHERE transaction_size = 'Large') AS large_transactions,
       count(*) AS valid_transactions, CAST(0 AS BIGINT) AS invalid_transactions
FROM s
WHERE is_valid_transaction AND transaction_date >= DATE '2024-10-02'
GROUP BY ALL
"""

DEDUPLICATE_TRANSACTIONS_SQL = """
SELECT DISTINCT ON (transaction_id) * FROM payment_files
"""


# --- incremental merchant summary ----------------------------------------------------------------
def refresh_merchant_summary(lake: Lake, new_raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Land ``new_raw`` payment records through bronze and silver, then rebuild the
    gold dates they touch from all stored silver rows of those dates."""
    bronze = bronze_transactions(new_raw, as_of)
    lake.append(bronze, "bronze_transactions")
    silver_new = silver_transactions(bronze, as_of)
    lake.append(silver_new, "silver_transactions")
    touched = touched_values(silver_new, "transaction_date")
    refresh_partitions(
        lake,
        "gold_daily_merchant_summary",
        "summary_date",
        touched,
        lambda rows: gold_daily_merchant_summary(rows, as_of),
        lake.table("silver_transactions"),
        "transaction_date",
    )
    columns = gold_daily_merchant_summary(lake.table("silver_transactions"), as_of).columns
    return lake.table("gold_daily_merchant_summary").select(*columns)


def merchant_summary_incremental(lake: Lake, raw: DataFrame, cut: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the payment layers from files landed before ``cut`` (binary order of
    ``landing_file``), then refresh them with the files landed since."""
    earlier = F.col("landing_file") < F.lit(cut)
    build_payment_layers(lake, raw.where(earlier), as_of)
    return refresh_merchant_summary(lake, raw.where(~earlier), as_of)

PAYMENT_LAYERS_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS record_count FROM payment_files
UNION ALL SELECT 'silver', count(*) FROM payment_files
UNION ALL SELECT 'gold', count(*) FROM ({GOLD_DAILY_MERCHANT_SUMMARY_SQL})
"""


# Share of a merchant's daily payments above which the day is flagged.
RISK_INVALID_SHARE = 0.2
RISK_REFUND_SHARE = 0.1


def merchant_risk_flags(silver: DataFrame, invalid_share: float = RISK_INVALID_SHARE, refund_share: float = RISK_REFUND_SHARE) -> DataFrame:
    """Per merchant and day over all silver payments (valid or not): payments,
    invalid and refund (negative amount) counts and shares, and a flag when
    either share exceeds its threshold.  Payments without a merchant are
    left out."""
    amount = F.col("amount")
    per_day = (
        silver.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", F.col("transaction_date").alias("summary_date"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(~F.col("is_valid_transaction")).alias("invalid_payments"),
            F.count_if(amount < 0).alias("refunds"),
        )
    )
    inv = F.col("invalid_payments") / F.col("payments")
    ref = F.col("refunds") / F.col("payments")
    return per_day.select(
        "merchant_id",
        "summary_date",
        "payments",
        "invalid_payments",
        "refunds",
        inv.alias("invalid_share"),
        ref.alias("refund_share"),
        ((inv > F.lit(invalid_share)) | (ref > F.lit(refund_share))).alias("flagged"),
    )


MERCHANT_RISK_FLAGS_SQL = f"""
WITH s AS ({SILVER_TRANSACTIONS_SQL})
SELECT merchant_id, transaction_date AS summary_date, count(*) AS payments,
       count(*) FILTER (WHERE NOT is_valid_transaction) AS invalid_payments,
       count(*) FILTER (WHERE amount < 0) AS refunds,
       count(*) FILTER (WHERE NOT is_valid_transaction) / count(*) AS invalid_share,
       count(*) FILTER (WHERE amount < 0) / count(*) AS refund_share,
       count(*) FILTER (WHERE NOT is_valid_transaction) / count(*) > 0.2
         OR count(*) FILTER (WHERE amount < 0) / count(*) > 0.1 AS flagged
FROM s WHERE merchant_id IS NOT NULL
GROUP BY ALL
"""
