"""Model lifecycle commands: split, train, check for drift, retrain and promote."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.drift.mean_shift import DEFAULT_RULE, RetrainRule
from plumbline.fields import FEATURES, MAIN_MODEL
from plumbline.jobs import drift_checks, promoting
from plumbline.jobs.model_loop import run_model_loop
from plumbline.jobs.retraining import retrain_where_needed
from plumbline.jobs.splits import read_listings, read_splits, write_splits
from plumbline.jobs.training import Selection, select_model, train_and_register
from plumbline.lifecycle.model_store import ModelStore
from plumbline.lifecycle.promotion import GATES, Gate
from plumbline.lifecycle.registry import CANDIDATE, CHAMPION
from plumbline.lifecycle.reports import DEFAULT_THRESHOLDS, Thresholds, read_reports
from plumbline.listings.splitting import SEED
from plumbline.models.selection import CANDIDATES, FOLDS, Candidate
from plumbline.sources.frames import create_dataframe
from plumbline.sources.tables import read_table

ESTIMATORS = tuple(candidate.estimator for candidate in CANDIDATES)


def _filter_candidates(estimators: Sequence[str]) -> list[Candidate]:
    if unknown := sorted(set(estimators) - set(ESTIMATORS)):
        raise ValueError(f"unknown estimators {unknown}; there are {list(ESTIMATORS)}")
    return [candidate for candidate in CANDIDATES if candidate.estimator in estimators]


def _make_trainer(
    splits: str, store: ModelStore, model: str, estimators
) -> Callable[[], Selection]:
    candidates = _filter_candidates(estimators)
    return lambda: select_model(
        read_splits(store.spark, splits), store, model, candidates
    )


def _build_gates(limits: Sequence[str]) -> list[Gate]:
    overrides = dict(limit.split("=", 1) for limit in limits)
    if unknown := sorted(set(overrides) - {gate.metric for gate in GATES}):
        raise ValueError(f"there is no gate on {unknown}")
    return [
        gate._replace(limit=float(overrides.get(gate.metric, gate.limit)))
        for gate in GATES
    ]


def _load_model_names(
    spark: SparkSession, model: str, model_table: str | None
) -> DataFrame:
    if model_table:
        return read_table(spark, model_table)
    return create_dataframe(spark, [(model,)], "model_name string")


def _report_outcomes(outcomes: DataFrame) -> int:
    outcomes.show(truncate=False)
    return promoting.exit_status(outcomes)


def split(
    spark: SparkSession,
    *,
    listings: str,
    output: str,
    seed: int = SEED,
    assign_ids: bool = False,
) -> None:
    """Split listings into train, validation and test files.

    LISTINGS is Parquet, or CSV with a header. Other commands read the splits from OUTPUT/train,
    OUTPUT/validation and OUTPUT/test, and the drift check datasets from OUTPUT/reference and
    OUTPUT/current. Use --assign-ids for listings without a listing_id column.
    """
    write_splits(read_listings(spark, listings, assign_ids), output, seed)


def train(
    spark: SparkSession,
    *,
    splits: str,
    store: str,
    model: str = MAIN_MODEL,
    alias: str = CANDIDATE,
    estimators: Sequence[str] = ESTIMATORS,
    folds: int = FOLDS,
) -> None:
    """Tune the regressors and register the best as the model's next version.

    SPLITS is the output of split. STORE holds the registry, the tracking records and a directory
    per run with the saved model, its ranking, previews and summary.
    """
    datasets = read_splits(spark, splits)
    options = {
        "candidates": _filter_candidates(estimators),
        "folds": folds,
    }
    selection = train_and_register(
        datasets, ModelStore(spark, store), model, alias, **options
    )
    selection.report(spark).show(truncate=False)


def check_drift(
    spark: SparkSession,
    *,
    reference: str,
    current: str,
    reports: str,
    model: str = MAIN_MODEL,
    features: Sequence[str] = FEATURES,
    prediction_column: str | None = None,
    max_drift_ratio: float = DEFAULT_RULE.max_drift_ratio,
    max_z_shift: float = DEFAULT_RULE.max_z_shift,
) -> None:
    """Compare current data with the reference and write a drift report to REPORTS/MODEL."""
    tables = read_table(spark, reference), read_table(spark, current)
    rule = RetrainRule(max_drift_ratio, max_z_shift)
    result = drift_checks.run_drift_check(
        *tables, f"{reports}/{model}", features, rule, prediction_column
    )
    result.show(truncate=False, vertical=True)


def publish_status(
    spark: SparkSession,
    *,
    reports: str,
    store: str,
    output: str,
    model: str = MAIN_MODEL,
    model_table: str | None = None,
) -> None:
    """Publish the latest drift gauges and champion for MODEL, or for all models in MODEL_TABLE."""
    models = _load_model_names(spark, model, model_table)
    registry = ModelStore(spark, store).registry.read()
    drift_checks.publish_status(
        models, read_reports(spark, reports), registry, output
    ).show()


def retrain(
    spark: SparkSession,
    *,
    reports: str,
    splits: str,
    store: str,
    history: str,
    model: str = MAIN_MODEL,
    model_table: str | None = None,
    estimators: Sequence[str] = ESTIMATORS,
    data_drift_threshold: float = DEFAULT_THRESHOLDS.data_drift_threshold,
    prediction_drift_threshold: float = DEFAULT_THRESHOLDS.prediction_drift_threshold,
) -> int:
    """Train a new candidate if the latest drift report indicates that retraining is needed.

    Runs for MODEL, or all models in MODEL_TABLE, and appends each decision to HISTORY as a JSON
    line. Exits with 1 if a report is unreadable or training fails.
    """
    model_store = ModelStore(spark, store)
    decisions = retrain_where_needed(
        _load_model_names(spark, model, model_table),
        read_reports(spark, reports),
        model_store.registry,
        history,
        _make_trainer(splits, model_store, model, estimators),
        Thresholds(data_drift_threshold, prediction_drift_threshold),
    )
    return _report_outcomes(
        decisions.select(
            "model_name", "status", "reasons", "candidate_version", "error"
        )
    )


def promote(
    spark: SparkSession,
    *,
    store: str,
    output: str,
    model: str = MAIN_MODEL,
    model_table: str | None = None,
    candidate_alias: str = CANDIDATE,
    champion_alias: str = CHAMPION,
    limits: Sequence[str] = (),
) -> int:
    """Promote the candidate to champion if it passes all quality gates.

    LIMITS overrides gate thresholds, e.g. test_r2=0.97. Exits with 0 if promoted, 2 if blocked and
    1 on error. With MODEL_TABLE, the exit status reflects the worst outcome across all models.
    """
    model_store = ModelStore(spark, store)
    models = _load_model_names(spark, model, model_table)
    decisions = promoting.promote(
        models,
        model_store.registry,
        model_store.runs(),
        output,
        _build_gates(limits),
        candidate_alias,
        champion_alias,
    )
    return _report_outcomes(decisions.drop("checks"))


def lifecycle(
    spark: SparkSession,
    *,
    reference: str,
    current: str,
    splits: str,
    store: str,
    output: str,
    model: str = MAIN_MODEL,
    estimators: Sequence[str] = ESTIMATORS,
    limits: Sequence[str] = (),
) -> int:
    """Run check-drift, retrain and promote in sequence, with the same exit codes as promote."""
    model_store = ModelStore(spark, store)
    tables = read_table(spark, reference), read_table(spark, current)
    trainer = _make_trainer(splits, model_store, model, estimators)
    return _report_outcomes(
        run_model_loop(
            model, *tables, model_store, output, trainer, _build_gates(limits)
        )
    )


COMMANDS = (split, train, check_drift, publish_status, retrain, promote, lifecycle)
