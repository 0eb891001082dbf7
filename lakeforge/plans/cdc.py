"""Change-data jobs: the orders write-ahead log, the customer change feed
and product upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import wal
from lakeforge.functions.dates import parse_timestamp
from lakeforge.operators import changes as ch
from lakeforge.operators.relational import snapshot_diff, spread, value_counts
from lakeforge.plans.retail import ORDER_TIES, SQL_LATEST_PRODUCTS, SQL_ORDER_TS, current_orders, latest_products
from lakeforge.session import new_work_path, read_table, read_text_file, write_text_file

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "shipping_date", "expected_delivery_date",
                 "actual_delivery_date", "shipping_tier_id", "supplier_id", "order_channel")
ORDER_TIME_COLUMNS = ("order_date", "shipping_date", "expected_delivery_date", "actual_delivery_date")
ORDERS_TABLE_PREFIX = "table public.orders: "

CUSTOMER_KEY = "customer_id"
CUSTOMER_VALUES = ("email", "phone_number", "city", "loyalty_tier")


# ------------------------------------------------------------ orders WAL

def parse_wal_events(wal_rows: DataFrame, key: str = "order_id") -> DataFrame:
    """Change rows only, with operation word and the quoted key value."""
    raw = wal.raw_from_arrays(*wal.field_arrays("data"), key)
    key_col = F.when(raw.startswith("'"), wal.unquote(raw))
    return (spread(wal_rows).filter(~wal.is_transaction_marker())
            .select("lsn", "xid", wal.operation().alias("_cdc_op"), key_col.alias(key), "data"))


def decode_wal_rows(wal_rows: DataFrame, keep=()) -> DataFrame:
    """Every order field decoded to its type; absent fields are null.

    Field names and raw values are pulled out once per row (two regex
    passes); each wanted field is then looked up, unquoted and typed in its
    own projection step, so no lookup is repeated inside another
    expression.
    """
    names, values = wal.field_arrays("data")
    head = ["lsn", "xid", "_cdc_op", *keep]
    fields = (spread(wal_rows).filter(~wal.is_transaction_marker())
              .select("lsn", "xid", wal.operation().alias("_cdc_op"), *keep, names.alias("__n"), values.alias("__v")))
    raw = fields.select(*head, *[wal.raw_from_arrays(F.col("__n"), F.col("__v"), c).alias(c) for c in ORDER_COLUMNS])
    text = raw.select(*head, *[wal.unquote(F.col(c)).alias(c) for c in ORDER_COLUMNS])
    return text.select(*head, *[
        wal.to_wal_timestamp(F.col(c)).alias(c) if c in ORDER_TIME_COLUMNS else F.col(c) for c in ORDER_COLUMNS])


def order_changes(wal_rows: DataFrame, keep=()) -> DataFrame:
    """Change rows of the orders table, decoded where they are read, with the
    lsn halves.  Repeated log rows stay repeated."""
    mine = wal_rows.filter(F.col("data").rlike(r"^table public\.orders: (INSERT|UPDATE|DELETE):"))
    hi, lo = wal.lsn_parts("lsn")
    return decode_wal_rows(mine, keep).withColumns({"__hi": hi, "__lo": lo})


def order_events(wal_rows: DataFrame, by_order: bool = False) -> DataFrame:
    """Distinct change rows of the orders table.  Repeats are dropped after
    decoding, on the raw columns, so the decoding never waits behind a
    shuffle.

    With ``by_order`` rows without an order id field are left out, and the
    others are shuffled once, by order id, and sorted in log order, so that
    following an order's events needs no further shuffle or sort.  A digest
    stands for the raw text there."""
    if by_order:
        mine = order_changes(wal_rows.where(F.col("data").contains("order_id[")), keep=("data",))
        keys = ["order_id", "__hi", "__lo", "lsn", "xid", "data"]
        return (mine.withColumn("data", F.unhex(F.sha2("data", 256))).repartition("order_id").groupBy(*keys)
                .agg(*[F.first(c).alias(c) for c in mine.columns if c not in keys]).drop("data"))
    decoded = order_changes(wal_rows.withColumn("__data", F.col("data")), keep=("__data",))
    return decoded.dropDuplicates(["lsn", "xid", "__data"]).drop("__data")


def order_snapshot(order_feed: DataFrame) -> DataFrame:
    """Current order rows with the four date columns parsed to instants."""
    cur = current_orders(order_feed)
    return cur.select(*[parse_timestamp(c).alias(c) if c in ORDER_TIME_COLUMNS else F.col(c) for c in ORDER_COLUMNS])


def orders_change_log(order_feed: DataFrame, wal_rows: DataFrame) -> DataFrame:
    """Snapshot rows (``initial_load``) plus every distinct decoded event
    (``cdc_event``), unresolved."""
    snap = order_snapshot(order_feed).select(
        *ORDER_COLUMNS, F.lit(None).cast("string").alias("_cdc_op"), F.lit(None).cast("string").alias("_lsn"),
        F.lit(None).cast("bigint").alias("_xid"), F.lit("initial_load").alias("_load_type"))
    ev = order_events(wal_rows).select(
        *ORDER_COLUMNS, "_cdc_op", F.col("lsn").alias("_lsn"), F.col("xid").alias("_xid"),
        F.lit("cdc_event").alias("_load_type"))
    return snap.unionByName(ev)


def orders_wal_to_silver(order_feed: DataFrame, wal_rows: DataFrame) -> DataFrame:
    """Snapshot with every change applied in lsn order: last change per key
    wins, deletes remove the key.  Independent of batch boundaries and of
    repeated log rows (events are distinct and totally ordered by lsn)."""
    snap = order_snapshot(order_feed).withColumn("_cdc_op", F.lit(None).cast("string"))
    ev = order_events(wal_rows).filter(F.col("order_id").isNotNull()).drop("lsn", "xid")
    applied = ch.apply_changes(snap, ev, "order_id", ["__hi", "__lo"], "_cdc_op")
    return applied.select(*ORDER_COLUMNS, "_cdc_op")


def apply_changes_soft(order_feed: DataFrame, wal_rows: DataFrame) -> DataFrame:
    """Like :func:`orders_wal_to_silver` but deleted keys stay, flagged,
    with their last non-delete image; ``last_lsn`` is the key's last event.

    One aggregate per key with ``max_by``: partial aggregation keeps one
    row per key and partition before the shuffle.
    """
    values = [c for c in ORDER_COLUMNS if c != "order_id"]
    snap = order_snapshot(order_feed).select(
        "order_id", F.struct(*values).alias("__img"), F.lit(None).cast("string").alias("_cdc_op"),
        F.lit(None).cast("string").alias("lsn"), F.lit(None).cast("struct<hi:bigint,lo:bigint>").alias("__seq"))
    ev = (order_events(wal_rows).filter(F.col("order_id").isNotNull())
          .select("order_id", F.struct(*values).alias("__img"), "_cdc_op", "lsn",
                  F.struct(F.col("__hi").alias("hi"), F.col("__lo").alias("lo")).alias("__seq")))
    both = snap.unionByName(ev)
    is_event = F.col("__seq").isNotNull()
    live = is_event & (F.col("_cdc_op") != "DELETE")
    agg = both.groupBy("order_id").agg(
        F.max_by("_cdc_op", "__seq").alias("__last_op"),
        F.max_by("lsn", "__seq").alias("last_lsn"),
        F.max_by(F.when(live, F.col("__img")), F.when(live, F.col("__seq"))).alias("__ev_img"),
        F.max(F.when(~is_event, F.col("__img"))).alias("__snap_img"))
    img = F.coalesce("__ev_img", "__snap_img")
    return agg.select("order_id", *[img[c].alias(c) for c in values],
                      F.coalesce(F.col("__last_op") == "DELETE", F.lit(False)).alias("is_deleted"), "last_lsn")


def decode_json_changes(messages: DataFrame, message_col: str = "message") -> DataFrame:
    """JSON change messages ``{op, ts_ms, after, key}`` as typed order rows;
    ``op`` codes become words and missing fields are null."""
    after = ", ".join(f"{c} {'timestamp' if c in ORDER_TIME_COLUMNS else 'string'}"
                      for c in ORDER_COLUMNS if c != "order_id")
    schema = f"struct<op:string, ts_ms:bigint, after:struct<{after}>, key:struct<order_id:string>>"
    m = F.from_json(F.col(message_col), schema)
    return messages.select(m.alias("__m")).select(
        ch.normalize_operation("__m.op").alias("_op"), F.col("__m.ts_ms").alias("_ts_ms"),
        F.col("__m.key.order_id").alias("order_id"),
        *[F.col(f"__m.after.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])


def _land_wal(spark, root, out):
    """Land the raw change rows once; every later step reads the landed copy."""
    read_table(spark, root, "order_wal").write.mode("overwrite").parquet(f"{out}/wal_landed")
    return spark.read.parquet(f"{out}/wal_landed")


def parse_wal_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of the log with their operation and order id; transaction markers dropped."""
    return parse_wal_events(read_table(spark, root, "order_wal"))


def decode_wal_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of the log decoded into typed order columns."""
    return decode_wal_rows(read_table(spark, root, "order_wal"))


def orders_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Lands the log, writes the snapshot part, appends the events, writes the
    rows per operation beside them, and returns the bronze change log."""
    out = new_work_path(spark, "orders_cdc")
    landed = _land_wal(spark, root, out)
    log = orders_change_log(read_table(spark, root, "order_feed"), landed)
    log.filter("_load_type = 'initial_load'").write.mode("overwrite").parquet(f"{out}/bronze_log")
    log.filter("_load_type = 'cdc_event'").write.mode("append").parquet(f"{out}/bronze_log")
    written = spark.read.parquet(f"{out}/bronze_log")
    value_counts(written, "_load_type", "_cdc_op").write.mode("overwrite").parquet(f"{out}/operation_counts")
    return written


def orders_wal_to_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Current orders: snapshot landed, log landed, changes applied in log order, silver written."""
    out = new_work_path(spark, "orders_cdc")
    feed = read_table(spark, root, "order_feed")
    order_snapshot(feed).write.mode("overwrite").parquet(f"{out}/snapshot")
    landed = _land_wal(spark, root, out)
    orders_wal_to_silver(feed, landed).write.mode("overwrite").parquet(f"{out}/silver_orders")
    return spark.read.parquet(f"{out}/silver_orders")


def apply_changes_soft_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders with all changes applied but deleted orders kept, flagged, with their last image."""
    return apply_changes_soft(read_table(spark, root, "order_feed"), read_table(spark, root, "order_wal"))


# ------------------------------------------------------------ customer change feed

def _cdf(spark, root):
    return read_table(spark, root, "customer_cdf")


def middle_version(changes: DataFrame) -> int:
    """Default version parameter: midway between the first and last version."""
    row = changes.agg(F.min(ch.VERSION).alias("a"), F.max(ch.VERSION).alias("b")).first()
    return (row["a"] + row["b"]) // 2


def latest_version(changes: DataFrame) -> int:
    return changes.agg(F.max(ch.VERSION)).first()[0]


DEFAULT_AS_OF_TIME = dt.datetime(2024, 7, 1)
DEFAULT_COMMIT_TIME = dt.datetime(2025, 7, 1)
DEFAULT_NOW = dt.datetime(2025, 1, 1)


def as_of_version_job(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Customer table state at a version rebuilt from its change feed."""
    cdf = _cdf(spark, root)
    v = middle_version(cdf) if version is None else version
    return ch.as_of_version(cdf, CUSTOMER_KEY, CUSTOMER_VALUES, v)


def as_of_timestamp_job(spark: SparkSession, root: str, at=DEFAULT_AS_OF_TIME) -> DataFrame:
    """Customer table state at a point in time rebuilt from its change feed."""
    return ch.as_of_timestamp(_cdf(spark, root), CUSTOMER_KEY, CUSTOMER_VALUES, at)


def read_changes_from_job(spark: SparkSession, root: str, start: int | None = None,
                          end: int | None = None) -> DataFrame:
    """Change-feed rows from a starting version, inclusive."""
    cdf = _cdf(spark, root)
    return ch.read_changes(cdf, middle_version(cdf) if start is None else start, end)


def change_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Per version: commit time and inserted, updated and deleted row counts."""
    return ch.change_history(_cdf(spark, root))


def derive_change_feed_job(spark: SparkSession, root: str, v1: int | None = None, v2: int | None = None,
                           version: int | None = None, at=DEFAULT_COMMIT_TIME) -> DataFrame:
    """Change rows (inserts, deletes, update images) between two customer table states."""
    cdf = _cdf(spark, root)
    v1 = middle_version(cdf) if v1 is None else v1
    last = latest_version(cdf)
    v2 = last if v2 is None else v2
    version = last + 1 if version is None else version
    old = ch.as_of_version(cdf, CUSTOMER_KEY, CUSTOMER_VALUES, v1)
    new = ch.as_of_version(cdf, CUSTOMER_KEY, CUSTOMER_VALUES, v2)
    return ch.derive_change_feed(old, new, CUSTOMER_KEY, CUSTOMER_VALUES, version, at)


def restore_version_job(spark: SparkSession, root: str, version: int | None = None,
                        at=DEFAULT_COMMIT_TIME) -> DataFrame:
    """Change rows of a new version that restore an earlier customer table state."""
    cdf = _cdf(spark, root)
    v = middle_version(cdf) if version is None else version
    return ch.restore_version(cdf, CUSTOMER_KEY, CUSTOMER_VALUES, v, at)


def prune_history_job(spark: SparkSession, root: str, now=DEFAULT_NOW, retain_hours: int = 168,
                      dry_run: bool = False) -> DataFrame:
    """Pruned change table; with ``dry_run`` only the rows that would be
    folded away are returned and nothing is written."""
    cdf = _cdf(spark, root)
    horizon = now - dt.timedelta(hours=retain_hours)
    pruned = ch.prune_history(cdf, CUSTOMER_KEY, CUSTOMER_VALUES, horizon)
    if dry_run:
        return cdf.exceptAll(pruned)
    out = new_work_path(spark, "customer_cdf_pruned")
    pruned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def customer_feed_propagation_job(spark: SparkSession, root: str, last_version: int | None = None,
                                  target: str | None = None) -> DataFrame:
    """Propagate the customer change feed to the downstream table ``target``.

    A target with a stored mark goes on behind it, and stays as it is if the
    feed holds nothing newer.  A new one starts from the state at
    ``last_version``.  The new state is written before its mark is stored."""
    cdf = _cdf(spark, root)
    out = target or new_work_path(spark, "customer_downstream")
    stored = read_text_file(spark, f"{out}/_mark")
    if stored is None:
        last = middle_version(cdf) if last_version is None else last_version
        ch.as_of_version(cdf, CUSTOMER_KEY, CUSTOMER_VALUES, last).write.mode("overwrite").parquet(f"{out}/v{last}")
        write_text_file(spark, f"{out}/_mark", str(last))
    else:
        last = int(stored)
    state, mark = ch.propagate_changes(spark.read.parquet(f"{out}/v{last}"), cdf, CUSTOMER_KEY, CUSTOMER_VALUES, last)
    if mark != last:
        state.write.mode("overwrite").parquet(f"{out}/v{mark}")
        write_text_file(spark, f"{out}/_mark", str(mark))
    return spark.read.parquet(f"{out}/v{mark}")


def update_matched_customers_job(spark: SparkSession, root: str, v1: int | None = None,
                                 v2: int | None = None) -> DataFrame:
    """Customer updates applied only to customers already in the table."""
    cdf = _cdf(spark, root)
    v1 = middle_version(cdf) if v1 is None else v1
    v2 = latest_version(cdf) if v2 is None else v2
    target = ch.as_of_version(cdf, CUSTOMER_KEY, CUSTOMER_VALUES, v1)
    window = cdf.filter((F.col(ch.VERSION) > v1) & (F.col(ch.VERSION) <= v2)
                        & F.col(ch.CHANGE_TYPE).isin("insert", "update_postimage"))
    source = ch.latest_per_key(window, CUSTOMER_KEY, [ch.VERSION]).select(CUSTOMER_KEY, *CUSTOMER_VALUES)
    return ch.update_matched(target, source, CUSTOMER_KEY)


# ------------------------------------------------------------ products

PRODUCT_COLUMNS = ("product_id", "product_name", "category", "list_price", "updated_at")
DEFAULT_T1 = dt.datetime(2024, 7, 1)
DEFAULT_T2 = dt.datetime(2025, 1, 1)


def _products_until(feed: DataFrame, lower, upper) -> DataFrame:
    rows = feed.filter(F.col("updated_at") <= F.lit(upper).cast("timestamp"))
    if lower is not None:
        rows = rows.filter(F.col("updated_at") > F.lit(lower).cast("timestamp"))
    return latest_products(rows)


def upsert_products_job(spark: SparkSession, root: str, t1=DEFAULT_T1, t2=DEFAULT_T2) -> DataFrame:
    """Upsert the batch (t1, t2] into the product table as of t1; the result
    is written, and the same batch applied again to the written table must
    change nothing."""
    feed = read_table(spark, root, "product_feed")
    target = _products_until(feed, None, t1).filter(F.col("product_id").isNotNull()).select(*PRODUCT_COLUMNS)
    source = _products_until(feed, t1, t2).filter(F.col("product_id").isNotNull()).select(*PRODUCT_COLUMNS)
    out = new_work_path(spark, "products")
    ch.upsert(target, source, "product_id").write.mode("overwrite").parquet(f"{out}/v1")
    return spark.read.parquet(f"{out}/v1")


def product_snapshot_diff_job(spark: SparkSession, root: str, t1=DEFAULT_T1, t2=DEFAULT_T2) -> DataFrame:
    """Rows added, removed and unchanged between two product snapshots."""
    feed = read_table(spark, root, "product_feed")
    cols = ("product_id", "product_name", "category", "list_price")
    old = _products_until(feed, None, t1).select(*cols)
    new = _products_until(feed, None, t2).select(*cols)
    return snapshot_diff(old, new)


# ------------------------------------------------------------ reference SQL (DuckDB)

_WAL_OP = "nullif(regexp_extract(data, '^table [^.:\\s]+\\.[^:\\s]+: (INSERT|UPDATE|DELETE):', 1), '')"


def _sql_raw(c: str) -> str:
    pat = f"(?:^|\\s){c}\\[[^\\]]*\\]:('(?:[^']|'')*'|[^\\s']+)".replace("'", "''")
    return f"(CASE WHEN regexp_matches(data, '{pat}') THEN regexp_extract(data, '{pat}', 1) END)"


def _sql_text(c: str) -> str:
    r = _sql_raw(c)
    return (f"(CASE WHEN starts_with({r}, '''') THEN replace({r}[2:-2], '''''', '''') "
            f"WHEN {r} = 'null' THEN NULL ELSE {r} END)")


def _sql_ts(c: str) -> str:
    t = _sql_text(c)
    return f"coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S%z'), try_strptime({t}, '%Y-%m-%d %H:%M:%S.%f%z'))"


_SQL_DECODED = ", ".join(_sql_ts(c) + f" AS {c}" if c in ORDER_TIME_COLUMNS else _sql_text(c) + f" AS {c}"
                         for c in ORDER_COLUMNS)

PARSE_WAL_EVENTS_SQL = f"""
SELECT lsn, xid, {_WAL_OP} AS _cdc_op,
       CASE WHEN starts_with({_sql_raw('order_id')}, '''') THEN {_sql_text('order_id')} END AS order_id, data
FROM order_wal WHERE NOT (starts_with(data, 'BEGIN') OR starts_with(data, 'COMMIT'))"""

DECODE_WAL_ROWS_SQL = f"""
SELECT lsn, xid, {_WAL_OP} AS _cdc_op, {_SQL_DECODED}
FROM order_wal WHERE NOT (starts_with(data, 'BEGIN') OR starts_with(data, 'COMMIT'))"""

_SQL_EVENTS = f"""
SELECT lsn, xid, {_WAL_OP} AS _cdc_op, {_SQL_DECODED},
       ('0x' || split_part(lsn, '/', 1))::UBIGINT AS hi, ('0x' || split_part(lsn, '/', 2))::UBIGINT AS lo
FROM (SELECT DISTINCT lsn, xid, data FROM order_wal
      WHERE regexp_matches(data, '^table public\\.orders: (INSERT|UPDATE|DELETE):'))"""

_SQL_SNAPSHOT = "SELECT " + ", ".join(
    SQL_ORDER_TS.format(c=c) + f" AS {c}" if c in ORDER_TIME_COLUMNS else c for c in ORDER_COLUMNS) + f"""
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, source_file DESC NULLS LAST{ORDER_TIES}) rn
      FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1"""

ORDERS_CHANGE_LOG_SQL = f"""
SELECT *, NULL::VARCHAR AS _cdc_op, NULL::VARCHAR AS _lsn, NULL::BIGINT AS _xid, 'initial_load' AS _load_type
FROM ({_SQL_SNAPSHOT})
UNION ALL
SELECT {', '.join(ORDER_COLUMNS)}, _cdc_op, lsn, xid, 'cdc_event' FROM ({_SQL_EVENTS})"""

ORDERS_WAL_TO_SILVER_SQL = f"""
WITH u AS (SELECT *, NULL::VARCHAR AS _cdc_op, 0 AS is_ev, NULL::UBIGINT AS hi, NULL::UBIGINT AS lo FROM ({_SQL_SNAPSHOT})
           UNION ALL SELECT {', '.join(ORDER_COLUMNS)}, _cdc_op, 1, hi, lo FROM ({_SQL_EVENTS}) WHERE order_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY is_ev DESC, hi DESC NULLS LAST, lo DESC NULLS LAST) rn FROM u)
SELECT {', '.join(ORDER_COLUMNS)}, _cdc_op FROM r WHERE rn = 1 AND coalesce(_cdc_op, '') <> 'DELETE'"""

APPLY_CHANGES_SOFT_SQL = f"""
WITH e AS (SELECT * FROM ({_SQL_EVENTS}) WHERE order_id IS NOT NULL),
last_ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY hi DESC, lo DESC) rn FROM e) WHERE rn = 1),
last_live AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY hi DESC, lo DESC) rn
              FROM e WHERE _cdc_op <> 'DELETE') WHERE rn = 1),
s AS ({_SQL_SNAPSHOT}),
k AS (SELECT order_id FROM s UNION SELECT order_id FROM e)
SELECT k.order_id, {', '.join(f'CASE WHEN ll.order_id IS NOT NULL THEN ll.{c} ELSE s.{c} END AS {c}' for c in ORDER_COLUMNS if c != 'order_id')},
       coalesce(le._cdc_op = 'DELETE', false) AS is_deleted, le.lsn AS last_lsn
FROM k LEFT JOIN last_ev le ON le.order_id = k.order_id LEFT JOIN last_live ll ON ll.order_id = k.order_id
LEFT JOIN s ON s.order_id = k.order_id"""

_MID = "(SELECT (min(_commit_version) + max(_commit_version)) // 2 FROM customer_cdf)"
_MAX = "(SELECT max(_commit_version) FROM customer_cdf)"
_VALS = ", ".join(CUSTOMER_VALUES)


def _sql_as_of(version_expr: str) -> str:
    return f"""SELECT customer_id, {_VALS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC) rn FROM customer_cdf
  WHERE _commit_version <= {version_expr} AND _change_type <> 'update_preimage') WHERE rn = 1 AND _change_type <> 'delete'"""


def _sql_diff(old: str, new: str, version_expr: str, at: str) -> str:
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in CUSTOMER_VALUES)
    return f"""WITH o AS ({old}), n AS ({new})
SELECT n.customer_id, {', '.join('n.' + c for c in CUSTOMER_VALUES)}, 'insert' AS _change_type,
       {version_expr}::BIGINT AS _commit_version, TIMESTAMPTZ '{at}' AS _commit_timestamp
FROM n WHERE n.customer_id NOT IN (SELECT customer_id FROM o)
UNION ALL SELECT o.customer_id, {', '.join('o.' + c for c in CUSTOMER_VALUES)}, 'delete', {version_expr}, TIMESTAMPTZ '{at}'
FROM o WHERE o.customer_id NOT IN (SELECT customer_id FROM n)
UNION ALL SELECT o.customer_id, {', '.join('o.' + c for c in CUSTOMER_VALUES)}, 'update_preimage', {version_expr}, TIMESTAMPTZ '{at}'
FROM o JOIN n ON o.customer_id = n.customer_id WHERE NOT ({same})
UNION ALL SELECT n.customer_id, {', '.join('n.' + c for c in CUSTOMER_VALUES)}, 'update_postimage', {version_expr}, TIMESTAMPTZ '{at}'
FROM o JOIN n ON o.customer_id = n.customer_id WHERE NOT ({same})"""


AS_OF_VERSION_SQL = _sql_as_of(_MID)

AS_OF_TIMESTAMP_SQL = _sql_as_of(
    "(SELECT max(_commit_version) FROM customer_cdf WHERE _commit_timestamp <= TIMESTAMPTZ '2024-07-01 00:00:00+00')")

READ_CHANGES_FROM_SQL = f"SELECT * FROM customer_cdf WHERE _commit_version >= {_MID}"

CHANGE_HISTORY_SQL = """
SELECT _commit_version AS version, max(_commit_timestamp) AS commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert') AS num_inserted,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS num_updated,
       count(*) FILTER (WHERE _change_type = 'delete') AS num_deleted
FROM customer_cdf GROUP BY 1"""

DERIVE_CHANGE_FEED_SQL = _sql_diff(_sql_as_of(_MID), _sql_as_of(_MAX), f"({_MAX} + 1)", "2025-07-01 00:00:00+00")

RESTORE_VERSION_SQL = _sql_diff(_sql_as_of(_MAX), _sql_as_of(_MID), f"({_MAX} + 1)", "2025-07-01 00:00:00+00")

_BASE = ("(SELECT max(_commit_version) FROM customer_cdf "
         "WHERE _commit_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 168 HOUR)")

PRUNE_HISTORY_SQL = f"""
SELECT customer_id, {_VALS}, 'insert' AS _change_type, {_BASE}::BIGINT AS _commit_version,
       (SELECT max(_commit_timestamp) FROM customer_cdf WHERE _commit_version = {_BASE}) AS _commit_timestamp
FROM ({_sql_as_of(_BASE)})
UNION ALL SELECT * FROM customer_cdf WHERE _commit_version > {_BASE}"""

CUSTOMER_FEED_PROPAGATION_SQL = _sql_as_of(_MAX)

UPDATE_MATCHED_CUSTOMERS_SQL = f"""
WITH t AS ({_sql_as_of(_MID)}),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC) rn
      FROM customer_cdf WHERE _commit_version > {_MID} AND _commit_version <= {_MAX}
      AND _change_type IN ('insert', 'update_postimage')) WHERE rn = 1)
SELECT t.customer_id, {', '.join(f'CASE WHEN s.customer_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}' for c in CUSTOMER_VALUES)}
FROM t LEFT JOIN s ON s.customer_id = t.customer_id"""

_P_T1 = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
_P_T2 = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def _sql_products_until(cond: str) -> str:
    return SQL_LATEST_PRODUCTS.replace("FROM product_feed", f"FROM product_feed WHERE {cond}")


UPSERT_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, list_price, updated_at
FROM ({_sql_products_until(f'updated_at <= {_P_T2}')}) WHERE product_id IS NOT NULL"""

PRODUCT_SNAPSHOT_DIFF_SQL = f"""
WITH o AS (SELECT product_id, product_name, category, list_price FROM ({_sql_products_until(f'updated_at <= {_P_T1}')})),
n AS (SELECT product_id, product_name, category, list_price FROM ({_sql_products_until(f'updated_at <= {_P_T2}')}))
SELECT *, 'added' AS diff FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)
UNION ALL SELECT *, 'unchanged' FROM (SELECT * FROM n INTERSECT ALL SELECT * FROM o)"""
