"""Named queries over a folder of stored tables.

Each function takes (spark, root), where ``root`` holds one Parquet dataset
per table (work_orders, equipment, order_batches, model_runs, epoch_history,
rul_scores), and returns a DataFrame. Parameters are the library defaults:
start year 2023, scope end 2024-06-30, two orders per modelled component.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.config import MODEL_FEATURES, BuildParams
from faultline.operators import evaluation as ev
from faultline.operators import feature_stats as fs
from faultline.operators import features as feat
from faultline.operators import hierarchy as hier
from faultline.operators import incremental as inc
from faultline.operators import panel as pnl
from faultline.operators import plant
from faultline.operators import profile as prof
from faultline.operators import scope as sc
from faultline.plans import feature_build as fb
from faultline.plans.jobs import feature_table
from faultline.sources import exports as ex
from faultline.sources import tables

PARAMS = BuildParams()
#: The scope once the incoming batches are in the log.
LATER = BuildParams(end=dt.date(2024, 12, 31))
START_YEAR = PARAMS.start_year
MIN_FAILURES = PARAMS.min_failures


def _wo(spark, root):
    return tables.work_orders(spark, root)


def _eq(spark, root):
    return tables.equipment(spark, root)


def _features(spark, root, params=PARAMS):
    return feature_table(spark, _wo(spark, root), _eq(spark, root), params)


def _scope(spark, root, require_component=False):
    return prof.scope(_wo(spark, root), START_YEAR, require_component)


# ---- log filters -------------------------------------------------------------------------

def with_calendar(spark: SparkSession, root: str) -> DataFrame:
    return sc.with_calendar(_wo(spark, root)).select(
        "wo_id", F.col("year").cast("int"), F.col("month").cast("int"), "repair_days")


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    return sc.filter_period(_wo(spark, root), START_YEAR)


def filter_levels(spark: SparkSession, root: str) -> DataFrame:
    return sc.filter_levels(_wo(spark, root)).select("wo_id", "component", "level")


def dominant_year(spark: SparkSession, root: str) -> DataFrame:
    return sc.dominant_year(_wo(spark, root))


def readiness_check(spark: SparkSession, root: str) -> DataFrame:
    return sc.readiness(_wo(spark, root), START_YEAR, MIN_FAILURES)


# ---- tree, resolution and panel --------------------------------------------------------------

def _resolved(spark, root, params=PARAMS):
    scoped = hier.scope_orders(_wo(spark, root), params.start, params.end)
    return hier.resolve_machine(scoped, hier.dedup_tree(_eq(spark, root)))


def resolve_machine(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(spark, root).select("wo_id", "component", "level", "machine", "machine_description")


def eligible_orders(spark: SparkSession, root: str) -> DataFrame:
    return hier.eligible_orders(_resolved(spark, root), MIN_FAILURES).select("wo_id", "component", "machine")


def component_dim(spark: SparkSession, root: str) -> DataFrame:
    st = fb.stages(_wo(spark, root), _eq(spark, root), PARAMS)
    return st.components.select("component", "machine", "machine_description", "description", "level", "root")


def event_days(spark: SparkSession, root: str) -> DataFrame:
    """Failure and maintenance days of eligible components; end dates after the scope still count."""
    resolved = _resolved(spark, root)
    daily = pnl.daily_facts(pnl.order_events(resolved))
    eligible = pnl.component_facts(daily, MIN_FAILURES).select("component")
    return daily.join(eligible, "component", "left_semi").select(
        "component", "date", "failure", "maintenance", "job_class")


def dense_ids(spark: SparkSession, root: str) -> DataFrame:
    st = fb.stages(_wo(spark, root), _eq(spark, root), PARAMS)
    return st.ids


def _panel(spark, root):
    st = fb.stages(_wo(spark, root), _eq(spark, root), PARAMS)
    return fb.panel_with_dims(st, PARAMS), st


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    panel, _ = _panel(spark, root)
    return panel.select("component", "date", "failure", "maintenance", "job_class")


def event_context(spark: SparkSession, root: str) -> DataFrame:
    panel, _ = _panel(spark, root)
    return feat.with_event_context(panel).select(
        "component", "date", "last_failure", "last_maint", "next_failure", "in_repair")


def rul_labels(spark: SparkSession, root: str) -> DataFrame:
    panel, st = _panel(spark, root)
    return feat.with_rul(feat.with_event_context(panel), st.end).select("component", "date", "rul", "is_censored")


def rejected_orders(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import quarantine_orders
    return quarantine_orders(_wo(spark, root), _eq(spark, root), PARAMS)


def machine_failure_rollup(spark: SparkSession, root: str) -> DataFrame:
    return plant.failure_rollup(_resolved(spark, root))


def machine_availability(spark: SparkSession, root: str) -> DataFrame:
    panel, _ = _panel(spark, root)
    return plant.availability(feat.with_event_context(panel))


def trailing_counts(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select(
        "component", "date", "failures_7d", "failures_30d", "failures_90d", "maint_7d", "maint_30d", "maint_90d")


def days_since(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("component", "date", "days_since_failure", "days_since_maint")


def mtbf_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("component", "date", "mtbf", "has_mtbf")


def days_in_repair(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("component", "date", "days_in_repair")


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("component", "date", "month_sin", "month_cos")


def wear_ratio(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select("component", "date", "wear_ratio")


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.sequences import select_features as sel
    return sel(_features(spark, root), MODEL_FEATURES)


def build_funnel(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.profiling import build_funnel as funnel
    return funnel(_wo(spark, root), _eq(spark, root), PARAMS)


# ---- work-order profile -----------------------------------------------------------------

def log_overview(spark: SparkSession, root: str) -> DataFrame:
    return prof.log_overview(_wo(spark, root), START_YEAR, MIN_FAILURES)


def missingness(spark: SparkSession, root: str) -> DataFrame:
    return prof.missingness(_wo(spark, root))


def level_distribution(spark: SparkSession, root: str) -> DataFrame:
    return prof.level_distribution(_wo(spark, root), START_YEAR)


def monthly_failures(spark: SparkSession, root: str) -> DataFrame:
    return prof.monthly_failures(_scope(spark, root))


def weekday_failures(spark: SparkSession, root: str) -> DataFrame:
    return prof.weekday_failures(_scope(spark, root))


def cumulative_failures(spark: SparkSession, root: str) -> DataFrame:
    return prof.cumulative_failures(_scope(spark, root))


def top_components(spark: SparkSession, root: str) -> DataFrame:
    return prof.top_components(_scope(spark, root), 15)


def failure_frequency(spark: SparkSession, root: str) -> DataFrame:
    return prof.failure_frequency(_scope(spark, root))


def orders_per_component_histogram(spark: SparkSession, root: str) -> DataFrame:
    return prof.orders_per_component_histogram(_scope(spark, root), 20)


def repair_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    return prof.repair_days_histogram(_scope(spark, root), 30)


def job_class_mix(spark: SparkSession, root: str) -> DataFrame:
    return prof.job_class_mix(_scope(spark, root))


def cost_stats(spark: SparkSession, root: str) -> DataFrame:
    return prof.cost_stats(_scope(spark, root))


def monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    return prof.monthly_cost(_scope(spark, root))


def repair_stats(spark: SparkSession, root: str) -> DataFrame:
    return prof.repair_stats(_scope(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return prof.executive_summary(_scope(spark, root))


def approx_repair_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return prof.approx_repair_quantiles(_scope(spark, root))


def approx_distinct_components(spark: SparkSession, root: str) -> DataFrame:
    return prof.approx_distinct_components(_scope(spark, root))


def work_order_profile(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.profiling import work_order_profile as report
    return report(_wo(spark, root), START_YEAR, MIN_FAILURES)


# ---- feature-table profile --------------------------------------------------------------

def feature_overview(spark: SparkSession, root: str) -> DataFrame:
    return fs.feature_overview(_features(spark, root))


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return fs.describe_features(_features(spark, root))


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    return fs.label_audit(_features(spark, root))


def rul_histogram(spark: SparkSession, root: str) -> DataFrame:
    return fs.rul_histogram(_features(spark, root), 50)


def rul_ecdf(spark: SparkSession, root: str) -> DataFrame:
    return fs.rul_ecdf(_features(spark, root), 500)


def rul_bands(spark: SparkSession, root: str) -> DataFrame:
    return fs.rul_bands(_features(spark, root), 10)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return fs.correlation_matrix(_features(spark, root))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return fs.target_correlations(_features(spark, root))


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.profiling import feature_profile as report
    return report(_wo(spark, root), _eq(spark, root), _features(spark, root), PARAMS)


# ---- saved predictions and runs --------------------------------------------------------------

def _scores(spark, root):
    return tables.rul_scores(spark, root)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.regression_metrics(_scores(spark, root))


def alert_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.alert_metrics(_scores(spark, root), (5, 10))


def grade_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ev.grade_predictions(_scores(spark, root))


def error_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ev.error_distribution(_scores(spark, root))


def failure_date_gap(spark: SparkSession, root: str) -> DataFrame:
    return ev.failure_date_gap(_scores(spark, root))


def asymmetric_loss(spark: SparkSession, root: str) -> DataFrame:
    return ev.asymmetric_loss(_scores(spark, root))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ev.leaderboard(tables.model_runs(spark, root))


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    return ev.best_epoch(tables.epoch_history(spark, root), tables.model_runs(spark, root))


# ---- ingestion and incremental loads ---------------------------------------------------------

def _typed_batches(spark, root):
    return ex.ingest_batches(tables.order_batches(spark, root))


def normalize_export(spark: SparkSession, root: str) -> DataFrame:
    return ex.normalize_export(tables.order_batches(spark, root)).drop("received_at")


def derive_equipment(spark: SparkSession, root: str) -> DataFrame:
    return ex.derive_equipment(_typed_batches(spark, root))


def merge_preview(spark: SparkSession, root: str) -> DataFrame:
    return inc.merge_preview(_wo(spark, root), _typed_batches(spark, root))


def merge_and_rebuild(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import merge_and_rebuild as job
    return job(_wo(spark, root), tables.order_batches(spark, root), _eq(spark, root),
               BuildParams(START_YEAR, dt.date(2024, 12, 31), MIN_FAILURES))


def onboard_export(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import onboard_export as job
    return job(tables.order_batches(spark, root), LATER)


def complete_order_log(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import complete_order_log as job
    return job(_wo(spark, root), _typed_batches(spark, root)).select("wo_id", *[c for c, _ in ex.LOG_COLUMNS])


def ingest_work_orders(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import ingest_work_orders as job
    return job(tables.order_batches(spark, root))


def ingest_equipment(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import ingest_equipment as job
    return job(_eq(spark, root))


def read_checked_export(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the raw batch lines through a ';' export file with a byte-order mark."""
    from faultline.plans.loads import export_and_read_back
    return export_and_read_back(tables.order_batches(spark, root))


def _order_log(spark, root):
    """A log of its own on top of the stored work orders, which stay as they are."""
    from faultline.session import new_output_dir
    from faultline.sources.order_log import OrderLog
    return OrderLog(spark, tables.table_path(root, "work_orders"), new_output_dir(spark, "log"))


def append_order_batch(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import append_batches
    return append_batches(_order_log(spark, root), _typed_batches(spark, root))


def rollback_last_batch(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import append_batches, rollback_last_batch as job
    log = _order_log(spark, root)
    append_batches(log, _typed_batches(spark, root))
    return job(log)


def stream_order_batches(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.streams import run_order_stream
    return run_order_stream(spark, tables.table_path(root, "order_batches"), tables.table_path(root, "work_orders"))


def stream_daily_failures(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.streams import run_daily_failures
    return run_daily_failures(spark, tables.table_path(root, "order_batches"))


def stream_component_status(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.streams import run_component_status
    return run_component_status(spark, tables.table_path(root, "order_batches"), _wo(spark, root), LATER.start, LATER.end)


# ---- training-set preparation ----------------------------------------------------------------

def _seq_params():
    from faultline.config import SequenceParams
    return SequenceParams()


def _prepared(spark, root):
    from faultline.plans.training import prepared_for
    return prepared_for(_features(spark, root), _seq_params())


def cap_and_weight(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.sequences import cap_and_weight as op
    return op(_features(spark, root), 30, 4.0).select("component", "date", "rul_capped", "weight")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.sequences import temporal_split as op
    return op(_features(spark, root), 0.15, 0.15).select("component", "date", "split")


def group_split(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.sequences import group_split as op
    return op(_features(spark, root), 0.8, 42)


def downsample_healthy(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.sequences import downsample_healthy as op
    return op(_features(spark, root), 30, 0.3, 42).select("component", "date", "rul")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    p = _prepared(spark, root)
    return p.scaled.select("component", "date", "split", *[f"s_{c}" for c in MODEL_FEATURES], "y")


def make_sequences(spark: SparkSession, root: str) -> DataFrame:
    return _prepared(spark, root).sequences


def prepare_sequences(spark: SparkSession, root: str) -> DataFrame:
    return _prepared(spark, root).sequences


def latest_windows(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.forecasts import store_latest_windows
    from faultline.session import new_output_dir
    p = _prepared(spark, root)
    return store_latest_windows(p.scaled, p.features, p.params.lookback, new_output_dir(spark, "latest"))


def sequence_stats(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.sequences import sequence_stats as op
    return op(_prepared(spark, root).sequences, 4.0)


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.sequences import walk_forward_folds as op
    return op(_prepared(spark, root).sequences.filter(F.col("split") == "train"), 3)


# ---- models, scoring and forecasts -----------------------------------------------------------

def _train(spark, root):
    from faultline.plans.training import inputs_key, train_rul_model as job
    key = inputs_key(_wo(spark, root), _eq(spark, root), PARAMS, _seq_params())
    return job(_features(spark, root), _seq_params(), inputs=key)


def train_rul_model(spark: SparkSession, root: str) -> DataFrame:
    pred, _ = _train(spark, root)
    return pred


def _bundle(spark, root):
    """The folder of the model trained on these tables, in whatever session; trains it if there is none."""
    from faultline.plans.training import inputs_key, stored_bundle
    key = inputs_key(_wo(spark, root), _eq(spark, root), PARAMS, _seq_params())
    return stored_bundle(spark, key) or _train(spark, root)[1]["params"]["bundle"]


def _model(spark, root):
    from faultline.operators.models import load_model
    return load_model(spark, _bundle(spark, root))


def predict_rul(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.models import predict_rul as op
    return op(_model(spark, root), _prepared(spark, root).series).select("component", "date", "split", "y_pred")


def forecast_next_failures(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.forecasts import forecast
    from faultline.session import new_output_dir
    return forecast(_model(spark, root), _features(spark, root), new_output_dir(spark, "forecasts")).drop("known")


def refresh_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts after all incoming batches, from the model trained before them."""
    from faultline.plans.forecasts import refresh_forecasts as job
    made = job(_order_log(spark, root), _typed_batches(spark, root), _eq(spark, root), _bundle(spark, root),
               BuildParams(START_YEAR, dt.date(2024, 12, 31), MIN_FAILURES))
    return made.select("component", "last_date", "known", "n_failures", "predicted_rul", "predicted_next_failure")


def backtest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.forecasts import backtest
    cutoffs = [dt.date(2023, 9, 30), dt.date(2023, 12, 31), dt.date(2024, 3, 31)]
    return backtest(_wo(spark, root), _eq(spark, root), _features(spark, root), cutoffs, PARAMS, _seq_params())


def maintenance_plan(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.forecasts import maintenance_plan as job
    return job(_model(spark, root), _features(spark, root), hier.eligible_orders(_resolved(spark, root), MIN_FAILURES))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Features of the days after the stored work orders end, against those the model was trained on."""
    from faultline.operators.sequences import temporal_split as split
    from faultline.plans.forecasts import updated_features
    from faultline.session import new_output_dir
    old = split(_features(spark, root)).where("split = 'train'")
    new = updated_features(_order_log(spark, root), _typed_batches(spark, root), _eq(spark, root), LATER, new_output_dir(spark, "drift"))
    return fs.feature_drift(old, new.where(F.col("date") > F.lit(PARAMS.end)), MODEL_FEATURES)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.models import feature_importance as op
    return op(_model(spark, root), _prepared(spark, root).series.where("split = 'test'"))


def urgency_bands(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.models import with_urgency
    return with_urgency(forecast_next_failures(spark, root))


def failure_timeline(spark: SparkSession, root: str) -> DataFrame:
    from faultline.operators.models import failure_timeline as op
    return op(forecast_next_failures(spark, root))


def save_model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Train, save the bundle, load it back and score the test windows from the loaded copy."""
    from faultline.operators.models import test_predictions
    return test_predictions(_model(spark, root), _prepared(spark, root).series)


def _registered(spark, root):
    from faultline.plans.training import evaluate_and_record
    return evaluate_and_record(_scores(spark, root), tables.model_runs(spark, root), tables.epoch_history(spark, root))


def evaluate_run(spark: SparkSession, root: str) -> DataFrame:
    scores, _, _ = _registered(spark, root)
    return scores


def run_registry(spark: SparkSession, root: str) -> DataFrame:
    """The stored runs as they now stand in the run table, which also has the runs that jobs trained."""
    from faultline.plans.training import SCORES
    _, rows, _ = _registered(spark, root)
    return rows.select("run_id", "name", "architecture", "mode", "status", "created_at", "last_epoch", "best_epoch",
                       "score_origin", *SCORES)


def export_predictions(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.training import export_predictions as job
    return job(_scores(spark, root))


def reload_feature_table(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.loads import reload_features
    return reload_features(_features(spark, root)).select(
        "date", "component", "rul", "mtbf", "days_since_failure", "month_sin", "month_cos", "wear_ratio")


def fit_recurrent_model(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.training import fit_recurrent_model as job
    pred, _ = job(_features(spark, root), params=_seq_params())
    return pred


def tune_rul_model(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.training import tune_rul_model as job
    trials, _ = job(_features(spark, root), _seq_params())
    return trials


def rank_trials(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.training import search_trials
    return ev.rank_trials(search_trials(_features(spark, root), params=_seq_params()))


def refit_all_splits(spark: SparkSession, root: str) -> DataFrame:
    from faultline.plans.training import refit_all_splits as job
    return job(_features(spark, root), tables.model_runs(spark, root), tables.epoch_history(spark, root),
               _seq_params())
