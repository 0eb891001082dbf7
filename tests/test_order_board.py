"""The order board is the same in whatever order changes arrive."""

from __future__ import annotations

import random

from lakeforge.plans.cdc import order_snapshot
from lakeforge.session import read_table
from lakeforge.streaming.board import ORDER_BOARD_SQL, run_order_board
from tests.conftest import assert_same_rows, data_root, duck


def change(at: int, operation: str, order: str, channel: str | None, due: str | None = None, actual: str | None = None) -> tuple:
    values = {"order_id": order, "order_channel": channel, "expected_delivery_date": due, "actual_delivery_date": actual}
    fields = " ".join(f"{k}[text]:" + ("null" if v is None else f"'{v}'") for k, v in values.items())
    return f"A/{at:X}", 1, f"table public.orders: {operation}: {fields}"


def test_unordered_repeated_and_late_changes(spark, tmp_path):
    day = "2024-01-0{} 00:00:00+00".format
    orders = [(o, " shop ", None, None) for o in ("o1", "o2", "o3")]
    snapshot = spark.createDataFrame(orders, "order_id string, order_channel string, expected_delivery_date timestamp, actual_delivery_date timestamp")
    log = [change(1, "UPDATE", "o1", "Web", day(2), day(3)), change(2, "DELETE", "o2", None), change(9, "INSERT", "o4", None),
           change(10, "UPDATE", "o1", "web", day(3), day(3)), change(16, "INSERT", "o2", "web"), change(17, "DELETE", "o3", None),
           change(18, "UPDATE", "o1", "web", day(2), day(4)), ("A/20", 1, "COMMIT 1")]
    want = [(None, 1, 1, 0, 0), ("WEB", 2, 1, 1, 1)]
    for seed in range(2):
        base = str(tmp_path / str(seed))
        snapshot.write.parquet(f"{base}/snapshot")
        mixed = random.Random(seed).sample(log * 2, 2 * len(log))
        for k in range(0, len(mixed), 6):
            spark.createDataFrame(mixed[k:k + 6], "lsn string, xid long, data string").write.mode("append").parquet(f"{base}/log")
            board = run_order_board(spark, f"{base}/snapshot", f"{base}/log", f"{base}/out", max_files=2)
        assert sorted(map(tuple, board.collect()), key=str) == sorted(want, key=str)


def test_board_equals_counts_of_current_orders(spark, tmp_path):
    root = data_root("odd")
    order_snapshot(read_table(spark, root, "order_feed")).write.parquet(str(tmp_path / "snapshot"))
    read_table(spark, root, "order_wal").write.parquet(str(tmp_path / "log"))
    board = run_order_board(spark, str(tmp_path / "snapshot"), str(tmp_path / "log"), str(tmp_path / "out"))
    assert_same_rows(board, duck(root), ORDER_BOARD_SQL)
