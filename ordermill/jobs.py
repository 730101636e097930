"""Runnable jobs: each takes (spark, root), reads the shop's tables under `root` and
returns the job's result as a DataFrame.

Parameters take the defaults below. Each job first applies the session settings the
jobs rely on (`ordermill.session.JOB_SETTINGS`, all runtime SQL settings). Jobs that
write (snapshots, exports, summaries) write to a fresh folder under the session's
shared checkpoint folder (`spark.checkpoint.dir`) and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import json_fields as J
from ordermill.operators import bundles as B
from ordermill.operators import customers as CU
from ordermill.operators import dashboard as D
from ordermill.operators import history as H
from ordermill.operators import intake as I
from ordermill.operators import lead_times as L
from ordermill.operators import planning as P
from ordermill.operators import precedents as PR
from ordermill.operators import reports as R
from ordermill.operators import scheduling as SC
from ordermill.operators import search as S
from ordermill.operators import shopfloor as SF
from ordermill.plans import commands as PC
from ordermill.plans.archive import run_order_archive
from ordermill.plans import customer_days, message_index
from ordermill.plans.order_store import merge_request_log
from ordermill.plans.report_bundle import report_bundle_export as _bundle
from ordermill.sources import fs
from ordermill.sources.export import orders_json_export as _json_export
from ordermill.session import configure
from ordermill.sources.schemas import ROUTE_USER_CREATE
from ordermill.sources.tables import load_tables, read_table

# Default parameters of the jobs.
AS_OF = "2025-07-01 00:00:00"       # the "now" of lateness reports
SPLIT = "2026-01-01 00:00:00"       # closed orders are archived, and quotes learned, up to then
PLAN_FROM = "2026-07-01 00:00:00"   # from when open steps are scheduled
MERGE_BATCHES = 4                   # parts in which the request log reaches the stored orders
RATE = R.DEFAULT_RATE               # roubles per production hour
STATUS_FILTER = "IN_PROGRESS"       # dashboard status filter
SEARCH_TEXT = "рез_а"               # text search, with a one-character wildcard
MESSAGE_SEARCH = "срочно чертёж вал"  # ranked search in messages and notes
SORT, DIRECTION = "customer_name", "asc"
SEARCH = {"q": "ов", "status": "DONE", "sort": "status", "direction": "DESC"}


def _t(spark: SparkSession, root: str):
    configure(spark)
    return load_tables(spark, root)


# --- production reports ------------------------------------------------------------------

def order_list(spark, root):
    return R.order_list(_t(spark, root))


def order_contents(spark, root):
    return R.order_contents(_t(spark, root))


def production_route(spark, root):
    return R.production_route(_t(spark, root))


def operation_history(spark, root):
    return R.operation_history(_t(spark, root))


def open_steps(spark, root):
    return R.open_steps(_t(spark, root))


def status_history(spark, root):
    return R.status_history(_t(spark, root))


def overdue_orders(spark, root):
    return R.overdue_orders(_t(spark, root), AS_OF)


def overdue_orders_by_priority(spark, root):
    return R.overdue_orders_by_priority(_t(spark, root), AS_OF)


def equipment_load(spark, root):
    return R.equipment_load(_t(spark, root))


def operation_durations(spark, root):
    return R.operation_durations(_t(spark, root))


def workshop_summary(spark, root):
    return R.workshop_summary(_t(spark, root))


def top_products(spark, root):
    return R.top_products(_t(spark, root))


def overdue_steps(spark, root):
    return R.overdue_steps(_t(spark, root), AS_OF)


def wip_cost_by_order(spark, root):
    return R.wip_cost_by_order(_t(spark, root), RATE)


def wip_cost_by_workshop(spark, root):
    return R.wip_cost_by_workshop(_t(spark, root), RATE)


def report_bundle_export(spark, root):
    return _bundle(_t(spark, root), AS_OF, fs.shared_work_dir(spark, "reports"), RATE)


# --- search and dashboard ----------------------------------------------------------------

def filter_orders_by_status(spark, root):
    return S.filter_orders_by_status(_t(spark, root).shop_orders, STATUS_FILTER)


def search_orders_text(spark, root):
    return S.search_orders_text(_t(spark, root).shop_orders, SEARCH_TEXT)


def sort_orders(spark, root):
    return S.sort_orders(_t(spark, root).shop_orders, SORT, DIRECTION)


def order_search(spark, root):
    return S.order_search(_t(spark, root).shop_orders, **SEARCH)


def orders_timeline(spark, root):
    return S.orders_timeline(_t(spark, root).shop_orders, SEARCH["q"], SEARCH["status"])


def order_status_counts(spark, root):
    return D.order_status_counts(_t(spark, root).shop_orders)


def user_count(spark, root):
    return D.user_count(_t(spark, root).users)


def avg_completion_hours(spark, root):
    return D.avg_completion_hours(_t(spark, root).shop_orders)


def status_distribution(spark, root):
    return D.status_distribution(_t(spark, root).shop_orders)


def list_users(spark, root):
    return D.list_users(_t(spark, root).users)


def dashboard_stats(spark, root):
    t = _t(spark, root)
    return D.dashboard_stats(t.shop_orders, t.users)


def requested_usernames(api: DataFrame) -> DataFrame:
    """Usernames named by account requests whose body is an object with a string username."""
    b = J.with_body_fields(api.where(F.col("route") == ROUTE_USER_CREATE), ("username",))
    return b.where(J.is_object()).select(J.field_string_exact("username").alias("username"))


def lookup_users(spark, root):
    t = _t(spark, root)
    return D.lookup_users(t.users, requested_usernames(t.api_requests))


def order_stats_refresh(spark, root):
    """Replace the stored daily summary of the orders under `root`."""
    return spark.read.parquet(D.refresh_order_stats(_t(spark, root).shop_orders, fs.stored_dir(spark, "order-stats", root)))


def order_stats(spark, root):
    """The daily summary as stored by the last refresh; built first if there is none."""
    path = fs.stored_dir(spark, "order-stats", root)
    if not fs.list_dirs(spark, path):
        order_stats_refresh(spark, root)
    return D.order_stats(spark, path)


def typed_table_read(spark, root):
    return read_table(spark, root, "shop_orders")


def orders_json_export(spark, root):
    return _json_export(_t(spark, root).shop_orders, fs.shared_work_dir(spark, "orders-json"))


# --- request log -------------------------------------------------------------------------

def _form(spark, root):
    return I.order_form_requests(_t(spark, root).api_requests)


def parse_order_requests(spark, root):
    return I.parse_order_requests(_form(spark, root))


def validate_order_forms(spark, root):
    return I.validate_order_forms(_form(spark, root))


def validate_order_requests(spark, root):
    return I.validate_order_requests(_form(spark, root))


def normalize_order_requests(spark, root):
    return I.normalize_order_requests(_form(spark, root))


def duplicate_order_requests(spark, root):
    return I.duplicate_order_requests(_form(spark, root))


def request_route_summary(spark, root):
    return I.request_route_summary(_t(spark, root).api_requests)


def status_update_batch(spark, root):
    t = _t(spark, root)
    return PC.run_status_update_batch(t.api_requests, t.shop_orders, fs.shared_work_dir(spark, "status-updates"))[0]


def order_delete_batch(spark, root):
    t = _t(spark, root)
    return PC.run_order_delete_batch(t.api_requests, t.shop_orders, fs.shared_work_dir(spark, "order-deletes"))[0]


def order_intake_batch(spark, root):
    t = _t(spark, root)
    return PC.run_order_intake_batch(t.api_requests, t.shop_orders, fs.shared_work_dir(spark, "order-intake"))[0]


def user_create_batch(spark, root):
    t = _t(spark, root)
    return PC.run_user_create_batch(t.api_requests, t.users, fs.shared_work_dir(spark, "user-creates"))[0]


def user_delete_batch(spark, root):
    t = _t(spark, root)
    return PC.run_user_delete_batch(t.api_requests, t.users, fs.shared_work_dir(spark, "user-deletes"))[0]


def command_log_replay(spark, root):
    t = _t(spark, root)
    out = fs.shared_work_dir(spark, "replay")
    return PC.run_command_log_replay(t.api_requests, t.shop_orders, t.users, out)[0]


def order_snapshot_merge(spark, root):
    """The orders left after the request log, applied in a few batches to a stored table."""
    t = _t(spark, root)
    store = merge_request_log(t.shop_orders, t.api_requests, fs.shared_work_dir(spark, "order-store"), MERGE_BATCHES)
    return store.read().select("id", "customer_name", "customer_phone", "status", "created_at", "updated_at", "last_seq")


# --- history, shop floor and planning ----------------------------------------------------

def status_history_dedup(spark, root):
    return H.status_history_dedup(_t(spark, root).order_status_history)


def status_transition_counts(spark, root):
    return H.status_transition_counts(_t(spark, root).order_status_history)


def status_dwell_hours(spark, root):
    return H.status_dwell_hours(_t(spark, root).order_status_history)


def order_status_as_of(spark, root):
    return H.order_status_as_of(_t(spark, root).order_status_history, AS_OF)


def log_order_status(spark, root):
    return H.log_order_status(_t(spark, root))


def order_lead_times(spark, root):
    t = _t(spark, root)
    return H.order_lead_times(t.shop_orders, t.order_status_history)


def equipment_daily_busy_minutes(spark, root):
    return SF.equipment_daily_busy_minutes(_t(spark, root).operation_logs)


def operator_daily_busy_minutes(spark, root):
    return SF.operator_daily_busy_minutes(_t(spark, root).operation_logs)


def equipment_idle_gaps(spark, root):
    return SF.equipment_idle_gaps(_t(spark, root).operation_logs)


def equipment_peak_concurrency(spark, root):
    return SF.equipment_peak_concurrency(_t(spark, root).operation_logs)


def operator_workload(spark, root):
    t = _t(spark, root)
    return SF.operator_workload(t.operation_logs, t.users)


def step_plan_vs_actual(spark, root):
    t = _t(spark, root)
    return SF.step_plan_vs_actual(t.route_steps, t.operation_logs)


def operation_duration_percentiles(spark, root):
    t = _t(spark, root)
    return SF.operation_duration_percentiles(t.operation_logs, t.route_steps, t.operations)


def rework_rate_by_operation(spark, root):
    t = _t(spark, root)
    return SF.rework_rate_by_operation(t.operation_logs, t.route_steps, t.operations)


def delivery_promise_accuracy(spark, root):
    t = _t(spark, root)
    return H.delivery_promise_accuracy(t.shop_orders, t.customers, t.order_status_history)


def order_current_step(spark, root):
    return P.order_current_step(_t(spark, root))


def production_schedule(spark, root):
    return SC.production_schedule(_t(spark, root), PLAN_FROM)


def order_route_progress(spark, root):
    return P.order_route_progress(_t(spark, root))


def customer_order_summary(spark, root):
    return P.customer_order_summary(_t(spark, root), AS_OF)


def orders_by_service(spark, root):
    return P.orders_by_service(_t(spark, root).shop_orders)


def workshop_daily_planned_minutes(spark, root):
    return P.workshop_daily_planned_minutes(_t(spark, root))


def overdue_steps_by_workshop(spark, root):
    return P.overdue_steps_by_workshop(_t(spark, root), AS_OF)


def referential_integrity_report(spark, root):
    return P.referential_integrity_report(_t(spark, root))


def wip_cost_by_order_learned(spark, root):
    return P.wip_cost_by_order_learned(_t(spark, root), RATE)


def step_duration_estimate(spark, root):
    return P.step_duration_estimate(_t(spark, root))


def order_archive(spark, root):
    return run_order_archive(_t(spark, root), SPLIT, fs.shared_work_dir(spark, "archive"))


def customer_identity_resolution(spark, root):
    return CU.customer_identity_resolution(_t(spark, root).shop_orders)


def product_standard_routes(spark, root):
    return PR.product_standard_routes(_t(spark, root))


def similar_finished_orders(spark, root):
    return PR.similar_finished_orders(_t(spark, root))


def order_time_breakdown(spark, root):
    return L.order_time_breakdown(_t(spark, root))


def machine_slowdowns(spark, root):
    return L.machine_slowdowns(_t(spark, root))


def product_bundles(spark, root):
    return B.product_bundles(_t(spark, root))


def message_search(spark, root):
    """Index all messages and notes, then answer a search from the index."""
    t, folder = _t(spark, root), fs.shared_work_dir(spark, "message-index")
    message_index.store_message_index(t.shop_orders, t.order_items, folder)
    return message_index.search_messages(spark, folder, MESSAGE_SEARCH)


def active_customers_by_period(spark, root):
    """Store a summary per day, then count the last 7, 30 and 365 days from the summaries."""
    t, folder = _t(spark, root), fs.shared_work_dir(spark, "customer-days")
    customer_days.store_customer_days(t.shop_orders, folder)
    return customer_days.active_customers(spark, folder)


def delivery_date_quotes(spark, root):
    return PR.delivery_date_quotes(_t(spark, root), SPLIT)


# --- streams (run over the available rows with an available-now trigger) ----------------

def _stream_dirs(spark, name):
    out = fs.shared_work_dir(spark, name)
    return out, f"{out}/_checkpoint"


def _requests_stream(spark, root):
    from ordermill.sources.tables import table_path
    from ordermill.streaming.common import read_stream

    configure(spark)
    return read_stream(spark, table_path(spark, root, "api_requests"), "api_requests")


def order_intake_stream(spark, root):
    from ordermill.streaming import intake as SI
    from ordermill.streaming.common import run

    t = _t(spark, root)
    out, ckpt = _stream_dirs(spark, "intake-stream")
    run(SI.start_order_intake(_requests_stream(spark, root), t.shop_orders, t.api_requests, out, ckpt))
    return SI.intake_outcomes(spark, out)


def status_update_stream(spark, root):
    from ordermill.streaming import intake as SI

    t = _t(spark, root)
    out, ckpt = _stream_dirs(spark, "status-stream")
    SI.run_all(*SI.start_status_updates(_requests_stream(spark, root), t.shop_orders, out, ckpt))
    return SI.status_outcomes(spark, out)


def stream_dashboard_stats(spark, root):
    from ordermill.streaming import figures as SF2
    from ordermill.streaming.common import run

    t = _t(spark, root)
    out, ckpt = _stream_dirs(spark, "dashboard-stream")
    run(SF2.start_dashboard(_requests_stream(spark, root), out, ckpt))
    return SF2.dashboard_now(spark, t.shop_orders, t.users, out)


def stream_equipment_load(spark, root):
    from ordermill.sources.tables import table_path
    from ordermill.streaming import figures as SF2
    from ordermill.streaming.common import read_stream, run

    t = _t(spark, root)
    out, ckpt = _stream_dirs(spark, "machine-stream")
    logs = read_stream(spark, table_path(spark, root, "operation_logs"), "operation_logs")
    run(SF2.start_equipment_load(logs, out, ckpt))
    return SF2.equipment_load_now(spark, t.equipment, t.workshops, out)


def stream_intake_daily_counts(spark, root):
    from ordermill.streaming import figures as SF2
    from ordermill.streaming.common import run

    out, ckpt = _stream_dirs(spark, "daily-intake-stream")
    run(SF2.start_intake_daily_counts(_requests_stream(spark, root), out, ckpt))
    return SF2.intake_daily_counts_now(spark, out)


def stream_request_bursts(spark, root):
    from ordermill.streaming import bursts
    from ordermill.streaming.common import run

    out, ckpt = _stream_dirs(spark, "burst-stream")
    run(bursts.start_request_bursts(_requests_stream(spark, root), out, ckpt))
    return bursts.request_bursts_now(spark, out)


def stream_status_then_delete(spark, root):
    from ordermill.streaming import deletions
    from ordermill.streaming.common import run

    out, ckpt = _stream_dirs(spark, "deletion-stream")
    run(deletions.start_deletion_watch(_requests_stream(spark, root), out, ckpt))
    return deletions.deletion_alerts(spark, _t(spark, root).shop_orders, out)
