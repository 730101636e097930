"""Command jobs that write new snapshots: status updates, deletes, account changes,
order intake and the replay of the whole request log.

Every output goes to its own new folder under `out_root`, committed by rename, so
the snapshot being read is never overwritten and a retried job never writes twice.
Results are returned read back from the written files, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators import commands as C
from ordermill.sources import fs
from ordermill.sources.schemas import (
    ROUTE_ORDER_FORM,
    ROUTE_USER_CREATE,
    SCHEMAS,
)


def parsed_log(api: DataFrame, *routes: str) -> DataFrame:
    """The requests of `routes` (all when none given) parsed once and materialised in
    the shared checkpoint folder, so each output of a job reads typed rows instead of
    parsing bodies again; the checkpoint also cuts the lineage back to the raw log.
    (Measured on the full replay: faster than keeping the parsed rows cached, since
    every later plan starts from a plain scan of the checkpoint.)"""
    if routes:
        api = api.where(F.col("route").isin(*routes))
    return C.parse_request_log(api).checkpoint(eager=True)


def _commit(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Commit an output and read it back, with the declared schema of `table` if given."""
    if not fs.write_once(df, path):
        raise FileExistsError(f"{path} already exists; give each run a fresh output folder")
    return df.sparkSession.read.schema(SCHEMAS[table] if table else df.schema).parquet(path)


def _commit_all(*items):
    """Commit (DataFrame, path, table name or None) outputs one after another. They share
    most of their plan, so they run in turn rather than as competing concurrent jobs."""
    return tuple(_commit(*item) for item in items)


# Updates and deletes: the committed outcomes hold all that the new snapshot needs, so
# requests are parsed and matched once.

def run_status_update_batch(api: DataFrame, orders: DataFrame, out_root: str):
    outcomes = _commit(C.status_update_outcomes(api, orders), f"{out_root}/outcomes")
    return outcomes, _commit(C.apply_order_updates(orders, outcomes), f"{out_root}/shop_orders", "shop_orders")


def run_order_delete_batch(api: DataFrame, orders: DataFrame, out_root: str):
    outcomes = _commit(C.order_delete_outcomes(api, orders), f"{out_root}/outcomes")
    return outcomes, _commit(C.without_deleted(orders, outcomes, "order_id"), f"{out_root}/shop_orders", "shop_orders")


def run_order_intake_batch(api: DataFrame, orders: DataFrame, out_root: str):
    # Ids are based on the whole log: other routes name order ids too.
    base = C.order_id_base(api, orders)
    outcomes, snapshot = C.order_intake_batch(parsed_log(api, ROUTE_ORDER_FORM), orders, base)
    return _commit_all((outcomes, f"{out_root}/outcomes", None), (snapshot, f"{out_root}/shop_orders", "shop_orders"))


def run_user_create_batch(api: DataFrame, users: DataFrame, out_root: str):
    # Ids are based on the whole log: other routes name user ids too.
    base = C.user_id_base(api, users)
    outcomes, snapshot = C.user_create_batch(parsed_log(api, ROUTE_USER_CREATE), users, base)
    return _commit_all((outcomes, f"{out_root}/outcomes", None), (snapshot, f"{out_root}/users", "users"))


def run_user_delete_batch(api: DataFrame, users: DataFrame, out_root: str):
    outcomes = _commit(C.user_delete_outcomes(api, users), f"{out_root}/outcomes")
    return outcomes, _commit(C.without_deleted(users, outcomes, "user_id"), f"{out_root}/users", "users")


def run_command_log_replay(api: DataFrame, orders: DataFrame, users: DataFrame, out_root: str):
    outcomes, final_orders, final_users = C.command_log_replay(parsed_log(api), orders, users)
    return _commit_all(
        (outcomes, f"{out_root}/outcomes", None),
        (final_orders, f"{out_root}/shop_orders", "shop_orders"),
        (final_users, f"{out_root}/users", "users"),
    )
