"""Scheduled ETL pipeline: landing to staging, staging to marts, marts to the report.

Datasets run concurrently, and a failure in one does not stop the others. Layers exchange data only
through published tables and every load is idempotent, so layers can run together or individually,
and an interrupted run can safely be restarted.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.parallel import run_concurrently
from cistern.plans import etl_steps
from cistern.plans.etl_steps import Counts, SourceConfig
from cistern.sources.tables import create_metadata_df
from cistern.sources.warehouse import NotPublishedError, Warehouse

STAGING = "staging"
MART = "mart"
REPORTING = "bireporting"
LAYERS = (STAGING, MART, REPORTING)
STAGES = {STAGING: (STAGING,), MART: (MART,), REPORTING: (REPORTING,), "full": LAYERS}
OK = "ok"
FAILED = "failed"
BLOCKED = "blocked"
NOT_SELECTED = "not_selected"

_JOBS = {
    "wells": {STAGING: etl_steps.stage_wells, MART: etl_steps.load_wells},
    "vehicles": {STAGING: etl_steps.stage_vehicles, MART: etl_steps.load_vehicles},
    "indicators": {
        STAGING: etl_steps.stage_indicators,
        MART: etl_steps.load_indicators,
    },
}
DATASETS = tuple(_JOBS)

_STEP_LOG_SCHEMA = """
    run_started_at timestamp, dataset string, layer string, status string, seconds double,
    error string, input_rows bigint, staged_rows bigint, valid_rows bigint, inserted bigint,
    updated bigint, mart_rows bigint"""

_logger = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class StepResult:
    """The result of running one layer for one dataset."""

    dataset: str
    layer: str
    status: str
    seconds: float = 0.0
    error: str | None = None
    counts: Counts = field(default_factory=dict)


@dataclass(frozen=True)
class RunResult:
    """The step results of a run and the rows it appended to the ``etl_steps`` log."""

    steps: Sequence[StepResult]
    log: DataFrame

    @property
    def status(self) -> str:
        """``ok`` if every step succeeded, otherwise ``failed``."""
        return _overall_status(self.steps)

    def raise_if_failed(self) -> None:
        """Raise a ``RuntimeError`` listing the errors of all failed steps, if there are any."""
        if self.status != OK:
            failed_steps = (step for step in self.steps if step.status == FAILED)
            raise RuntimeError(
                "; ".join(f"{s.layer} of {s.dataset}: {s.error}" for s in failed_steps)
            )


def run_etl(
    sources: SourceConfig | str, warehouse: Warehouse, stage: str = "full"
) -> RunResult:
    """Run ``staging``, ``mart``, ``bireporting`` or, by default, all three."""
    if stage not in STAGES:
        raise ValueError(f"Unknown stage '{stage}'; choose one of {', '.join(STAGES)}")
    return run_layers(sources, warehouse, STAGES[stage])


def run_layers(
    sources: SourceConfig | str,
    warehouse: Warehouse,
    layers: Sequence[str] = LAYERS,
    datasets: Sequence[str] = DATASETS,
) -> RunResult:
    """Run the selected layers and datasets, logging each step and a summary with layer ``run``.

    A plain path is treated as the default :class:`SourceConfig` for that folder. Unselected
    datasets are neither read nor written, except that the report reads all three marts.
    """
    if unknown := set(layers).difference(LAYERS) | set(datasets).difference(DATASETS):
        raise ValueError(f"Unknown layers or data sets: {', '.join(sorted(unknown))}")
    sources = sources if isinstance(sources, SourceConfig) else SourceConfig(sources)
    started_at = datetime.now(UTC)
    start = time.monotonic()

    def run_dataset(dataset: str) -> list[StepResult]:
        jobs, steps = _JOBS[dataset], []
        if dataset == "vehicles" and sources.incremental_vehicles:
            jobs = {MART: etl_steps.load_vehicle_deliveries}
        for layer, job in jobs.items():
            if layer in layers:
                steps.append(
                    _run_step(dataset, layer, partial(job, sources, warehouse), steps)
                )
        return steps

    tasks = (partial(run_dataset, name) for name in DATASETS if name in datasets)
    steps = [
        step
        for dataset_steps in run_concurrently(warehouse.spark, *tasks)
        for step in dataset_steps
    ]
    if REPORTING in layers:
        steps.append(
            _run_step("all", REPORTING, partial(etl_steps.report, warehouse), steps)
        )

    run_summary = StepResult(
        "all", "run", _overall_status(steps), time.monotonic() - start
    )
    rows = [
        {"run_started_at": started_at, **asdict(s), **s.counts}
        for s in (*steps, run_summary)
    ]
    log = warehouse.log("etl_steps")
    version = log.append(
        create_metadata_df(warehouse.spark, rows, _STEP_LOG_SCHEMA).coalesce(1)
    )
    return RunResult(
        steps,
        log.read_versions([version]).filter(F.col("run_started_at") == started_at),
    )


def summarize_run(run: RunResult, warehouse: Warehouse) -> DataFrame:
    """List every pipeline step with its ``status`` in this run and its current ``output_rows``.

    The count covers the published output, whichever run wrote it, and is null if there is none.
    """
    output_readers = {
        ("all", REPORTING): partial(warehouse.report("bi").read, "headline_figures")
    }
    for dataset in DATASETS:
        output_readers[dataset, STAGING] = warehouse.staging(dataset).read
        output_readers[dataset, MART] = partial(etl_steps.read_mart, warehouse, dataset)
    status_by_step = {
        (step.dataset, step.layer): step.status for step in run.log.collect()
    }

    def summarize_step(dataset: str, layer: str) -> dict:
        try:
            output_rows = output_readers[dataset, layer]().count()
        except NotPublishedError:
            output_rows = None
        status = status_by_step.get((dataset, layer), NOT_SELECTED)
        return {
            "dataset": dataset,
            "layer": layer,
            "status": status,
            "output_rows": output_rows,
        }

    rows = run_concurrently(
        warehouse.spark, *(partial(summarize_step, *step) for step in output_readers)
    )
    schema = "dataset string, layer string, status string, output_rows bigint"
    return create_metadata_df(warehouse.spark, rows, schema)


def _overall_status(steps: Sequence[StepResult]) -> str:
    return OK if all(step.status == OK for step in steps) else FAILED


def _run_step(
    dataset: str,
    layer: str,
    job: Callable[[], Counts],
    upstream_steps: Sequence[StepResult],
) -> StepResult:
    if _overall_status(upstream_steps) != OK:
        return StepResult(dataset, layer, BLOCKED, error="An earlier step failed")
    start = time.monotonic()
    try:
        counts = job()
    except Exception as error:
        _logger.exception("%s of %s failed", layer, dataset)
        error_message = f"{type(error).__name__}: {error}"
        return StepResult(
            dataset, layer, FAILED, time.monotonic() - start, error_message
        )
    return StepResult(dataset, layer, OK, time.monotonic() - start, counts=counts)
