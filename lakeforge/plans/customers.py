"""Customer jobs: quality rules, repairs, silver table, quarantine and the
type-2 history.

The silver job follows the order: repair email and phone, tag each row with
its first failing rule, split off the quarantine, keep the newest clean row
per customer, then cast and derive the silver columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import age_years, strict_date, tenure_days
from lakeforge.functions.text import (format_phone, full_name, is_blank, is_valid_email,
                                      mask_all_but_last, phone_text, repair_email, sha256_hex)
from lakeforge.operators.quality import issue_summary, length_profile, revalidate, split_quarantine, tag_first_failure
from lakeforge.operators.relational import latest_per_key
from lakeforge.plans.retail import CUSTOMER_TIES
from lakeforge.session import new_work_path, read_table

DEFAULT_AS_OF = dt.date(2025, 7, 1)

# Order of the silver customer rules; the first failing one is recorded.
RULE_ORDER = ("NULL_CUSTOMER_ID", "NULL_FIRST_NAME", "NULL_LAST_NAME", "NULL_EMAIL",
              "INVALID_EMAIL_FORMAT", "NULL_DATE_OF_BIRTH", "NULL_REGISTRATION_DATE",
              "REGISTERED_UNDER_18")

MIN_REGISTRATION_AGE = 18


def customer_rules(email: Column | None = None) -> list[tuple[str, Column]]:
    """The silver rules as failing conditions.  ``email`` is the value the
    format rule tests (the stored one before repair, the repaired one after).
    An unparseable birth or registration date makes the age rule pass."""
    email = F.col("email") if email is None else email
    reg_age = age_years(strict_date("date_of_birth"), strict_date("registration_date"))
    failing = [
        F.col("customer_id").isNull(),
        is_blank("first_name"),
        is_blank("last_name"),
        email.isNull(),
        ~is_valid_email(email),
        F.col("date_of_birth").isNull(),
        F.col("registration_date").isNull(),
        reg_age < MIN_REGISTRATION_AGE,
    ]
    return list(zip(RULE_ORDER, failing))


def repair_customers(feed: DataFrame) -> DataFrame:
    """Email repaired and phone formatted as text; other columns unchanged."""
    return feed.withColumns({"email": repair_email("email"), "phone_number": format_phone("phone_number")})


def first_failure_before_repair(feed: DataFrame) -> DataFrame:
    return tag_first_failure(feed, customer_rules())


def tag_customers(feed: DataFrame) -> DataFrame:
    """Repaired rows tagged with their first failing rule."""
    return tag_first_failure(repair_customers(feed), customer_rules())


def silver_from_clean(clean: DataFrame, as_of, at) -> DataFrame:
    """Newest clean row per customer, then the silver projection with the
    initial type-2 columns (current, open-ended, keyed by id and start)."""
    latest = latest_per_key(clean, "customer_id", ["ingested_at", "source_file"])
    as_of_col = F.lit(as_of).cast("date")
    start = strict_date("registration_date")
    sk = F.when(start.isNull(), sha256_hex("customer_id")).otherwise(
        sha256_hex("customer_id", F.lit("|"), start.cast("string")))
    return latest.select(
        sk.alias("customer_sk"),
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "phone_number",
        strict_date("date_of_birth").alias("date_of_birth"),
        age_years(strict_date("date_of_birth"), as_of_col).alias("age"),
        start.alias("registration_date"),
        tenure_days(start, as_of_col).alias("customer_tenure_days"),
        "preferred_payment_method_id",
        F.lit(True).alias("is_current"),
        start.alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.col("source_file").alias("_source_file"),
        F.lit(at).cast("timestamp").alias("_silver_updated_at"),
    )


def silver_customers(feed: DataFrame, as_of=DEFAULT_AS_OF, at=None):
    """(silver, quarantine) DataFrames from raw customer rows."""
    at = at if at is not None else dt.datetime.combine(as_of, dt.time())
    clean, rejected = split_quarantine(tag_customers(feed), at)
    return silver_from_clean(clean, as_of, at), rejected


def run_silver_customers(spark: SparkSession, feed: DataFrame, out: str, as_of=DEFAULT_AS_OF, at=None):
    """Write the issue counts before and after the repair and the tagged rows,
    then silver and quarantine from that copy.

    Every write is an overwrite of its own folder, so a rerun leaves both
    tables unchanged; the tagged copy cuts lineage so the feed is scanned once.
    """
    at = at if at is not None else dt.datetime.combine(as_of, dt.time())
    issues_by_stage(feed).write.mode("overwrite").parquet(f"{out}/issue_counts")
    tag_customers(feed).write.mode("overwrite").parquet(f"{out}/tagged")
    tagged = spark.read.parquet(f"{out}/tagged")
    clean, rejected = split_quarantine(tagged, at)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    silver_from_clean(clean, as_of, at).write.mode("overwrite").parquet(f"{out}/silver")
    return spark.read.parquet(f"{out}/silver"), spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- jobs

def silver_customers_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver customers written next to their quarantine; returns silver."""
    out = new_work_path(spark, "silver_customers")
    silver, _ = run_silver_customers(spark, read_table(spark, root, "customer_feed"), out, as_of)
    return silver


def customer_quarantine_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The quarantine written by the silver job, read back."""
    out = new_work_path(spark, "silver_customers")
    _, quarantine = run_silver_customers(spark, read_table(spark, root, "customer_feed"), out, as_of)
    return quarantine


def dq_first_failure_job(spark: SparkSession, root: str) -> DataFrame:
    """Each raw customer row with the first data-quality rule it fails."""
    feed = read_table(spark, root, "customer_feed")
    return first_failure_before_repair(feed).select("customer_id", "source_file", "ingested_at", "_dq_issue")


def dq_issue_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per first failing rule before and after the repair."""
    return issues_by_stage(read_table(spark, root, "customer_feed"))


def issues_by_stage(feed: DataFrame) -> DataFrame:
    """Rows per first failing rule before and after the repair.

    Both stages are tagged in one projection and counted in one aggregate.
    """
    before = tag_first_failure(feed, customer_rules(), "_before")
    both = tag_first_failure(before, customer_rules(repair_email("email")), "_after")
    stages = F.array(F.struct(F.lit("before_repair").alias("stage"), F.col("_before").alias("_dq_issue")),
                     F.struct(F.lit("after_repair").alias("stage"), F.col("_after").alias("_dq_issue")))
    return (both.select(F.inline(stages)).groupBy("stage", "_dq_issue")
            .agg(F.count(F.lit(1)).alias("rows")))


def repair_emails_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw and repaired emails with their validity before and after the repair;
    the counts of invalid ones are written to the work folder."""
    feed = read_table(spark, root, "customer_feed")
    revalidate(feed, "email", is_valid_email, repair_email).write.parquet(new_work_path(spark, "invalid_emails"))
    repaired = repair_email("email")
    return feed.select("customer_id", "ingested_at", "email", repaired.alias("email_repaired"),
                       is_valid_email("email").alias("valid_before"),
                       is_valid_email(repaired).alias("valid_after"))


def format_phone_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw numeric phones as text and in the +91- display form; the histogram
    of their lengths is written to the work folder."""
    feed = read_table(spark, root, "customer_feed")
    length_profile(feed, phone_text("phone_number"), "phone_length").write.parquet(new_work_path(spark, "phone_lengths"))
    return feed.select("customer_id", "ingested_at", phone_text("phone_number").alias("phone_text"),
                       format_phone("phone_number").alias("phone_formatted"))


def phone_length_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of raw phone-number text lengths."""
    feed = read_table(spark, root, "customer_feed")
    return length_profile(feed, phone_text("phone_number"), "phone_length")


def customer_age_tenure_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full name, age, age at registration and tenure days per raw customer row."""
    feed = read_table(spark, root, "customer_feed")
    d = F.lit(as_of).cast("date")
    dob, reg = strict_date("date_of_birth"), strict_date("registration_date")
    return feed.select("customer_id", "ingested_at", full_name("first_name", "last_name").alias("full_name"),
                       age_years(dob, d).alias("age"), age_years(dob, reg).alias("age_at_registration"),
                       tenure_days(reg, d).alias("tenure_days"))


def cast_silver_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver casts of raw customer text; values that do not fit become null."""
    feed = read_table(spark, root, "customer_feed")
    return feed.select("customer_id", phone_text("phone_number").alias("phone_number"),
                       strict_date("date_of_birth").alias("date_of_birth"),
                       strict_date("registration_date").alias("registration_date"), "ingested_at")


def mask_customer_pii(feed: DataFrame, salt: str) -> DataFrame:
    """Salted email hash, phone with only the last four digits, birth year;
    names dropped."""
    email_norm = F.trim(F.lower("email"))
    return feed.select(
        "customer_id",
        sha256_hex(F.lit(salt), email_norm).alias("email_hash"),
        mask_all_but_last(phone_text("phone_number"), 4).alias("phone_masked"),
        F.year(strict_date("date_of_birth")).alias("birth_year"),
        "registration_date", "ingested_at")


DEFAULT_SALT = "lakeforge-demo-salt"


def mask_pii(df: DataFrame, policy: dict, salt: str) -> DataFrame:
    """Apply a masking policy before landing: each listed column is
    ``hash`` (salted SHA-256 of the trimmed lower-case text), ``last4``
    (all but the last four characters masked), ``year`` (year of a
    yyyy-MM-dd date) or ``drop``."""
    out = df
    for col, rule in policy.items():
        if rule == "drop":
            out = out.drop(col)
        elif rule == "hash":
            out = out.withColumn(col, sha256_hex(F.lit(salt), F.trim(F.lower(F.col(col)))))
        elif rule == "last4":
            out = out.withColumn(col, mask_all_but_last(F.col(col).cast("string"), 4))
        elif rule == "year":
            out = out.withColumn(col, F.year(strict_date(col)))
        else:
            raise ValueError(f"unknown masking rule {rule!r}")
    return out


def mask_customer_pii_job(spark: SparkSession, root: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Customer rows with hashed email, masked phone and birth year only."""
    return mask_customer_pii(read_table(spark, root, "customer_feed"), salt)


def ingest_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and first and last ingest time per landed customer file."""
    feed = read_table(spark, root, "customer_feed")
    return feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                           F.min("ingested_at").alias("first_ingested_at"),
                                           F.max("ingested_at").alias("last_ingested_at"))


def customer_segments(silver: DataFrame, as_of) -> DataFrame:
    """Customers per signup month and tenure segment (New < 90 days,
    Regular 90..365, Loyal > 365)."""
    tenure = tenure_days("registration_date", F.lit(as_of).cast("date"))
    segment = (F.when(tenure < 90, "New").when(tenure <= 365, "Regular").when(tenure > 365, "Loyal"))
    return (silver.groupBy(F.trunc("registration_date", "month").alias("signup_month"), segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers")))


def customer_segments_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver customers per signup month and tenure segment."""
    silver, _ = silver_customers(read_table(spark, root, "customer_feed"), as_of)
    return customer_segments(silver, as_of)


def issue_counts(tagged: DataFrame) -> DataFrame:
    return issue_summary(tagged)


# ------------------------------------------------------------ reference SQL (DuckDB)



def _sql_date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END)")


def _sql_age(born: str, on: str) -> str:
    return f"floor(date_diff('day', {born}, {on}) / 365.25)::INT"


_SQL_EMAIL_OK = r"regexp_matches({e}, '^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{{2,}}$')"
_SQL_REPAIRED = "regexp_replace(replace(trim(lower(email)), ' ', ''), 'd[''’‘]', '', 'g')"
_SQL_PHONE = ("CASE WHEN length(phone_number::VARCHAR) = 12 AND starts_with(phone_number::VARCHAR, '91') "
              "THEN '+91-' || right(phone_number::VARCHAR, 10) ELSE phone_number::VARCHAR END")


def _sql_issue(email: str) -> str:
    ok = _SQL_EMAIL_OK.format(e=email)
    return f"""CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID'
  WHEN first_name IS NULL OR trim(first_name) = '' THEN 'NULL_FIRST_NAME'
  WHEN last_name IS NULL OR trim(last_name) = '' THEN 'NULL_LAST_NAME'
  WHEN {email} IS NULL THEN 'NULL_EMAIL'
  WHEN NOT {ok} THEN 'INVALID_EMAIL_FORMAT'
  WHEN date_of_birth IS NULL THEN 'NULL_DATE_OF_BIRTH'
  WHEN registration_date IS NULL THEN 'NULL_REGISTRATION_DATE'
  WHEN {_sql_age(_sql_date('date_of_birth'), _sql_date('registration_date'))} < 18 THEN 'REGISTERED_UNDER_18'
END"""


SQL_REPAIRED_TAGGED = f"""
SELECT customer_id, first_name, last_name, {_SQL_REPAIRED} AS email, {_SQL_PHONE} AS phone_number,
       date_of_birth, registration_date, preferred_payment_method_id, source_file, ingested_at,
       {_sql_issue(_SQL_REPAIRED)} AS _dq_issue
FROM customer_feed"""

DQ_FIRST_FAILURE_SQL = f"SELECT customer_id, source_file, ingested_at, {_sql_issue('email')} AS _dq_issue FROM customer_feed"

DQ_ISSUE_SUMMARY_SQL = f"""
SELECT 'before_repair' AS stage, {_sql_issue('email')} AS _dq_issue, count(*) AS rows FROM customer_feed GROUP BY 2
UNION ALL
SELECT 'after_repair', {_sql_issue(_SQL_REPAIRED)}, count(*) FROM customer_feed GROUP BY 2"""

CUSTOMER_QUARANTINE_SQL = f"""
SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS _quarantine_ts FROM ({SQL_REPAIRED_TAGGED}) WHERE _dq_issue IS NOT NULL"""

SILVER_CUSTOMERS_SQL = f"""
WITH c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY ingested_at DESC, source_file DESC NULLS LAST{CUSTOMER_TIES}) AS rn
           FROM ({SQL_REPAIRED_TAGGED}) WHERE _dq_issue IS NULL) WHERE rn = 1)
SELECT CASE WHEN {_sql_date('registration_date')} IS NULL THEN sha256(customer_id)
            ELSE sha256(customer_id || '|' || strftime({_sql_date('registration_date')}, '%Y-%m-%d')) END AS customer_sk,
       customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
       concat_ws(' ', trim(first_name), trim(last_name)) AS full_name, email, phone_number,
       {_sql_date('date_of_birth')} AS date_of_birth,
       {_sql_age(_sql_date('date_of_birth'), "DATE '2025-07-01'")} AS age,
       {_sql_date('registration_date')} AS registration_date,
       date_diff('day', {_sql_date('registration_date')}, DATE '2025-07-01')::INT AS customer_tenure_days,
       preferred_payment_method_id, true AS is_current, {_sql_date('registration_date')} AS effective_start_date,
       NULL::DATE AS effective_end_date, source_file AS _source_file,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS _silver_updated_at
FROM c"""

REPAIR_EMAILS_SQL = f"""
SELECT customer_id, ingested_at, email, {_SQL_REPAIRED} AS email_repaired,
       {_SQL_EMAIL_OK.format(e='email')} AS valid_before, {_SQL_EMAIL_OK.format(e=_SQL_REPAIRED)} AS valid_after
FROM customer_feed"""

FORMAT_PHONE_NUMBERS_SQL = f"""
SELECT customer_id, ingested_at, phone_number::VARCHAR AS phone_text, {_SQL_PHONE} AS phone_formatted
FROM customer_feed"""

PHONE_LENGTH_PROFILE_SQL = """
SELECT length(phone_number::VARCHAR)::INT AS phone_length, count(*) AS rows FROM customer_feed GROUP BY 1"""

CUSTOMER_AGE_TENURE_SQL = f"""
SELECT customer_id, ingested_at, concat_ws(' ', trim(first_name), trim(last_name)) AS full_name,
       {_sql_age(_sql_date('date_of_birth'), "DATE '2025-07-01'")} AS age,
       {_sql_age(_sql_date('date_of_birth'), _sql_date('registration_date'))} AS age_at_registration,
       date_diff('day', {_sql_date('registration_date')}, DATE '2025-07-01')::INT AS tenure_days
FROM customer_feed"""

CAST_SILVER_TYPES_SQL = f"""
SELECT customer_id, phone_number::VARCHAR AS phone_number, {_sql_date('date_of_birth')} AS date_of_birth,
       {_sql_date('registration_date')} AS registration_date, ingested_at FROM customer_feed"""

MASK_CUSTOMER_PII_SQL = f"""
SELECT customer_id, sha256('{DEFAULT_SALT}' || trim(lower(email))) AS email_hash,
       CASE WHEN phone_number IS NOT NULL THEN repeat('X', greatest(length(phone_number::VARCHAR) - 4, 0))
            || right(phone_number::VARCHAR, 4) END AS phone_masked,
       year({_sql_date('date_of_birth')})::INT AS birth_year, registration_date, ingested_at
FROM customer_feed"""

INGEST_LINEAGE_SQL = """
SELECT source_file, count(*) AS rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM customer_feed GROUP BY 1"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS ({SILVER_CUSTOMERS_SQL})
SELECT date_trunc('month', registration_date)::DATE AS signup_month,
       CASE WHEN customer_tenure_days < 90 THEN 'New' WHEN customer_tenure_days <= 365 THEN 'Regular'
            WHEN customer_tenure_days > 365 THEN 'Loyal' END AS segment,
       count(*) AS customers FROM s GROUP BY 1, 2"""
