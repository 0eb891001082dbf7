"""Customer type-2 history, point-in-time keys, exchange rates and
currency conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import strict_date
from lakeforge.operators.relational import latest_per_key, lookup_join
from lakeforge.operators.scd import daily_as_of, point_in_time_join, scd2_history
from lakeforge.plans.customers import tag_customers
from lakeforge.plans.retail import current_orders, order_revenue
from lakeforge.session import new_work_path, path_exists, read_table

TRACKED = ("email", "phone_number")
ROW_ORDER = ("ingested_at", "source_file")


def clean_customer_rows(feed: DataFrame) -> DataFrame:
    """Repaired customer rows that pass every silver rule."""
    return tag_customers(feed).filter(F.col("_dq_issue").isNull()).drop("_dq_issue")


def customer_scd2(clean: DataFrame) -> DataFrame:
    """Email/phone history: the first row starts at its registration date
    (its ingest date when that does not parse), later changes at the UTC
    date of their landing."""
    first = F.coalesce(strict_date("registration_date"), F.to_date("ingested_at"))
    # repeated rows cannot open a version; dropping them first (a partial
    # aggregate) shrinks what each customer's window has to hold
    rows = clean.select("customer_id", *TRACKED, *ROW_ORDER, "registration_date").distinct()
    return scd2_history(rows, "customer_id", TRACKED, ROW_ORDER, first, F.to_date("ingested_at"))


def scd2_apply(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of clean rows into an existing history, rewriting only
    the customers the batch touches; a replayed batch changes nothing.

    Existing versions re-enter as rows dated at their start, so the same
    history builder decides what the batch changes.
    """
    touched = batch.select("customer_id").distinct()
    untouched = dim.join(touched, "customer_id", "left_anti")
    prior = (dim.join(touched, "customer_id", "left_semi")
             .select("customer_id", *TRACKED,
                     F.col("effective_start_date").cast("timestamp").alias("ingested_at"),
                     F.lit("").alias("source_file"),
                     F.col("effective_start_date").cast("string").alias("registration_date")))
    new_rows = batch.select("customer_id", *TRACKED, "ingested_at", "source_file", "registration_date")
    rows = prior.unionByName(new_rows).dropDuplicates()
    return untouched.unionByName(customer_scd2(rows))


def customer_scd2_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 email and phone history of clean customers, written and read back."""
    out = new_work_path(spark, "customer_dim")
    customer_scd2(clean_customer_rows(read_table(spark, root, "customer_feed"))).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def point_in_time_customer_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the customer surrogate key valid on its order day."""
    orders = current_orders(read_table(spark, root, "order_feed"), "customer_id", "order_date").select(
        "order_id", "customer_id", F.to_date("order_ts").alias("order_day"))
    dim = customer_scd2(clean_customer_rows(read_table(spark, root, "customer_feed")))
    return point_in_time_join(orders, dim, "customer_id", "order_day", ["customer_sk"])


# ------------------------------------------------------------ exchange rates

RATES_SCHEMA = "struct<amount:double, base:string, date:string, rates:map<string,double>>"


def flatten_rates(responses: DataFrame) -> DataFrame:
    """Successful API responses to one row per (rate_date, currency); of
    several fetches of one date the first (fetched_at, fetch_id) counts."""
    ok = responses.filter((F.col("http_status") == 200) & F.col("payload").isNotNull())
    parsed = ok.select("fetch_id", "fetched_at", F.from_json("payload", RATES_SCHEMA).alias("p"))
    parsed = parsed.withColumn("rate_date", F.to_date("p.date"))
    first = latest_per_key(parsed.filter(F.col("rate_date").isNotNull()), "rate_date",
                           [F.col("fetched_at").asc(), F.col("fetch_id").asc()])
    return first.select("rate_date", F.explode("p.rates").alias("target_currency", "exchange_rate"),
                        F.col("p.base").alias("base_currency"), F.col("fetched_at").alias("ingested_at")).select(
        "rate_date", "target_currency", "base_currency", "exchange_rate", "ingested_at")


def append_new_dates(target_path: str, incoming: DataFrame, date_col: str = "rate_date") -> DataFrame:
    """Rows of dates not yet landed in ``target_path`` (a left anti-join on
    its distinct dates); the caller appends them."""
    spark = incoming.sparkSession
    if not path_exists(spark, target_path):
        return incoming
    landed = spark.read.parquet(target_path).select(date_col).distinct()
    return incoming.join(landed, date_col, "left_anti")


def failed_fetches(responses: DataFrame) -> DataFrame:
    return responses.filter((F.col("http_status") != 200) | F.col("payload").isNull()).select(
        "fetch_id", "fetched_at", "request_url", "http_status")


def fx_rates_ingest_job(spark: SparkSession, root: str, runs=(dt.datetime(2024, 10, 1), None)) -> DataFrame:
    """Daily runs over the fetch log: each run sees fetches up to its time,
    records failures, and appends only dates not landed before."""
    responses = read_table(spark, root, "fx_rates")
    out = new_work_path(spark, "fx_rates")
    for run_at in runs:
        seen = responses if run_at is None else responses.filter(F.col("fetched_at") <= F.lit(run_at))
        failed_fetches(seen).write.mode("overwrite").parquet(f"{out}/failed")
        new_rows = append_new_dates(f"{out}/rates", flatten_rates(seen))
        new_rows.write.mode("append").parquet(f"{out}/rates")
    return spark.read.parquet(f"{out}/rates")


DEFAULT_TARGETS = ("USD", "EUR")


def convert_order_currency(order_feed, order_lines, rates: DataFrame, targets=DEFAULT_TARGETS) -> DataFrame:
    """Order totals in other currencies at the latest rate on or before the
    order day.

    Rates become a daily calendar per currency (size: currencies x days),
    so the as-of lookup is an equi-join on (currency, day) instead of a
    range join against every rate.
    """
    orders = current_orders(order_feed, "order_date").select("order_id", F.to_date("order_ts").alias("order_day"))
    totals = order_revenue(order_lines).select("order_id", F.col("revenue").alias("total_inr"))
    per_order = orders.join(totals, "order_id")
    wanted = rates.filter(F.col("target_currency").isin(*targets))
    daily = daily_as_of(wanted, "target_currency", "rate_date", ["exchange_rate"])
    last = daily.select("target_currency", "__last").distinct()
    calendar = daily.select("target_currency", F.col("__day").alias("__key_day"),
                            F.col("__valid_from").alias("rate_date"), "exchange_rate")
    expanded = per_order.select("*", F.explode(F.array(*[F.lit(t) for t in targets])).alias("target_currency"))
    # days after a currency's last rate use that last rate
    keyed = lookup_join(expanded, last, "target_currency", "left").withColumn(
        "__key_day", F.when(F.col("order_day").isNotNull(), F.least(F.col("order_day"), F.col("__last"))))
    joined = lookup_join(keyed, calendar, ["target_currency", "__key_day"], "left")
    return joined.select("order_id", "order_day", "total_inr", "target_currency", "rate_date", "exchange_rate",
                         (F.col("total_inr").cast("double") * F.col("exchange_rate")).alias("amount"))


def convert_order_currency_job(spark: SparkSession, root: str, targets=DEFAULT_TARGETS) -> DataFrame:
    """Order totals in other currencies at the latest rate on or before the order day."""
    rates = flatten_rates(read_table(spark, root, "fx_rates"))
    return convert_order_currency(read_table(spark, root, "order_feed"), read_table(spark, root, "order_lines"),
                                  rates, targets)


# ------------------------------------------------------------ reference SQL (DuckDB)

def revenue_at_latest_rates(order_feed, order_lines, rates: DataFrame, currencies=("INR", "USD", "EUR")) -> DataFrame:
    """Total revenue of all orders, one row per currency at its newest rate.

    INR is the currency of the prices.  A currency without a rate keeps its
    row with nulls."""
    spark = order_feed.sparkSession
    placed = order_feed.select("order_id").distinct()
    per_order = order_revenue(order_lines).select("order_id", F.col("revenue").alias("value"))
    total = per_order.join(placed, "order_id", "left_semi").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("revenue_inr"))
    newest = rates.groupBy(F.col("target_currency").alias("currency")).agg(
        F.max_by(F.struct("rate_date", "exchange_rate"), "rate_date").alias("r"))
    wanted = spark.createDataFrame([(c,) for c in currencies], "currency string")
    own = F.col("currency") == "INR"
    rated = (wanted.join(newest, "currency", "left").crossJoin(F.broadcast(total))
             .withColumn("rate_date", F.when(~own, F.col("r.rate_date")))
             .withColumn("exchange_rate", F.when(own, F.lit(1.0)).otherwise(F.col("r.exchange_rate").cast("double"))))
    return rated.select("currency", "revenue_inr", "rate_date", "exchange_rate",
                        (F.col("revenue_inr").cast("double") * F.col("exchange_rate")).alias("revenue"))


def revenue_in_currency_today_job(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue in INR, USD and EUR at the latest available rate."""
    return revenue_at_latest_rates(read_table(spark, root, "order_feed"), read_table(spark, root, "order_lines"),
                                   flatten_rates(read_table(spark, root, "fx_rates")))


def _reference_sql():
    from lakeforge.plans.customers import SQL_REPAIRED_TAGGED, _sql_date
    from lakeforge.plans.retail import SQL_CURRENT_ORDERS, SQL_SOLD_LINES

    scd2 = f"""
WITH c AS (SELECT * FROM ({SQL_REPAIRED_TAGGED}) WHERE _dq_issue IS NULL),
m AS (SELECT customer_id, email, phone_number, row_number() OVER w AS rn,
        CASE WHEN row_number() OVER w = 1 THEN true
             ELSE NOT (email IS NOT DISTINCT FROM lag(email) OVER w
                       AND phone_number IS NOT DISTINCT FROM lag(phone_number) OVER w) END AS opens,
        CASE WHEN row_number() OVER w = 1
             THEN coalesce({_sql_date('registration_date')}, (ingested_at AT TIME ZONE 'UTC')::DATE)
             ELSE (ingested_at AT TIME ZONE 'UTC')::DATE END AS s
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at, source_file NULLS FIRST, email NULLS FIRST,
                                                    phone_number NULLS FIRST)),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, s ORDER BY rn DESC) dr
                     FROM m WHERE opens) WHERE dr = 1)
SELECT sha256(customer_id || '|' || strftime(s, '%Y-%m-%d')) AS customer_sk, customer_id, email, phone_number,
       s AS effective_start_date, lead(s) OVER (PARTITION BY customer_id ORDER BY s, rn) AS effective_end_date,
       lead(s) OVER (PARTITION BY customer_id ORDER BY s, rn) IS NULL AS is_current
FROM v"""

    pit = f"""
WITH o AS (SELECT order_id, customer_id, (order_ts AT TIME ZONE 'UTC')::DATE AS order_day FROM ({SQL_CURRENT_ORDERS})),
d AS ({scd2})
SELECT o.order_id, o.customer_id, o.order_day, d.customer_sk FROM o LEFT JOIN d
  ON d.customer_id = o.customer_id AND d.effective_start_date <= o.order_day
 AND (d.effective_end_date IS NULL OR o.order_day < d.effective_end_date)"""

    rates = """
WITH ok AS (SELECT fetch_id, fetched_at, payload, TRY_CAST(payload->>'$.date' AS DATE) AS rate_date
            FROM fx_rates WHERE http_status = 200 AND payload IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at, fetch_id) rn
                     FROM ok WHERE rate_date IS NOT NULL) WHERE rn = 1),
k AS (SELECT f.*, unnest(json_keys(payload, '$.rates')) AS cur FROM f)
SELECT rate_date, cur AS target_currency, payload->>'$.base' AS base_currency,
       json_extract(payload, '$.rates.' || cur)::DOUBLE AS exchange_rate, fetched_at AS ingested_at FROM k"""

    convert = f"""
WITH o AS (SELECT order_id, (order_ts AT TIME ZONE 'UTC')::DATE AS order_day FROM ({SQL_CURRENT_ORDERS})),
t AS (SELECT order_id, sum(quantity * unit_price)::DECIMAL(28,2) AS total_inr FROM ({SQL_SOLD_LINES}) GROUP BY 1),
r AS ({rates}),
x AS (SELECT o.order_id, o.order_day, t.total_inr, unnest(['USD', 'EUR']) AS target_currency
      FROM o JOIN t ON t.order_id = o.order_id),
m AS (SELECT x.*, r.rate_date, r.exchange_rate, row_number() OVER (PARTITION BY x.order_id, x.target_currency
             ORDER BY r.rate_date DESC NULLS LAST) rn
      FROM x LEFT JOIN r ON r.target_currency = x.target_currency AND r.rate_date <= x.order_day)
SELECT order_id, order_day, total_inr, target_currency, rate_date, exchange_rate,
       total_inr::DOUBLE * exchange_rate AS amount FROM m WHERE rn = 1"""
    return scd2, pit, rates, convert


(CUSTOMER_SCD2_HISTORY_SQL, POINT_IN_TIME_CUSTOMER_SQL, FX_RATES_INGEST_SQL,
 CONVERT_ORDER_CURRENCY_SQL) = _reference_sql()
