"""Staged pipeline execution with per-stage logging and checkpoints, so runs can be inspected and resumed."""

import json
import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, datetime
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from adgauge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from adgauge.jobs.store import RecommendationStore
from adgauge.keys import SKU_DAY_KEY, SKU_KEY, existing_columns
from adgauge.plans import extracts, forecasting, history, mart, scenarios
from adgauge.plans.recommend import select_best_pressure
from adgauge.session import run_concurrently, setting, create_local_df
from adgauge.sources import files
from adgauge.sources.csv_files import read_csv, write_csv
from adgauge.sources.snapshots import sanitize_run_id, to_partition_value
from adgauge.sources.tables import Sources

logger = logging.getLogger(__name__)

EXTRACT_STAGES = tuple(f"extract_{name}" for name in mart.Extracts._fields)
STAGES = (
    *EXTRACT_STAGES,
    "feature_mart",
    "daily_metrics",
    "history_features",
    "predict_metrics",
    "scenario_profits",
    "optimal_pressure",
)
# Save only the scenario columns needed downstream. The previous stage stores the features once per SKU.
SCENARIO_COLUMNS = [
    *SKU_DAY_KEY,
    "offer_id",
    "advertising_pressure_today",
    *scenarios.ECONOMIC_INPUTS,
    scenarios.PRESSURE,
    *scenarios.FORECASTS,
]
# These stages are bucketed by SKU to avoid a full shuffle in the next stage.
BUCKETED_STAGES = (*EXTRACT_STAGES, "feature_mart", "daily_metrics")
LEAST_LOADS_PER_BUCKET = 10_000
MOST_LOADS_PER_BUCKET = 250_000
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.page.row.count.limit": "200000",
}


class StageReport(NamedTuple):
    """Row count and duration of a stage. ``seconds`` is ``None`` if it ran as part of a later stage."""

    stage: str
    row_count: int
    seconds: float | None


class RunFolder:
    """Checkpoint directory for a run, with one table per stage under ``<root>/<run id>/``.

    The run ID defaults to the current timestamp. Tables are Parquet unless ``csv`` is set (slower but more portable).

    Raises:
        ValueError: The directory belongs to another run whose ID sanitizes to the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None = None,
        csv: bool = False,
    ) -> None:
        if run_id is None:
            run_id = datetime.now(UTC).isoformat()
        self.spark = spark
        self.csv = csv
        self.path = f"{root}/{to_partition_value(sanitize_run_id(run_id))}"
        self.reports: dict[str, StageReport] = {}
        self.claim({"run_id": run_id}, "_run")

    def claim(
        self, settings: Mapping[str, object], filename: str = "_settings"
    ) -> None:
        """Record the run's settings, raising ``ValueError`` if they differ from a previous attempt's."""
        settings_json = json.dumps(settings, default=str)
        saved_settings = json.loads(
            files.write_if_absent(self.spark, f"{self.path}/{filename}", settings_json)
        )
        if changed := [
            name
            for name, value in json.loads(settings_json).items()
            if saved_settings.get(name) != value
        ]:
            raise ValueError(
                f"{self.path} was started with other settings for {changed}; use a new run id"
            )

    def bucket_count(self, sales_funnel: DataFrame) -> int:
        """Return the number of SKU buckets, sized from the funnel row count on the first attempt and then reused."""
        metadata_path = f"{self.path}/_bucket_count"
        if saved_count := files.read_text(self.spark, metadata_path):
            return int(saved_count)
        row_count = sales_funnel.count()
        parallelism = min(
            row_count // LEAST_LOADS_PER_BUCKET,
            self.spark.sparkContext.defaultParallelism,
        )
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(1, parallelism, ceil(row_count / MOST_LOADS_PER_BUCKET)), max_buckets
        )
        files.write_text(self.spark, metadata_path, str(num_buckets))
        return num_buckets

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        reuse: bool = True,
        buckets: int | None = None,
    ) -> DataFrame:
        """Build, save and return stage ``name``, or read its completed checkpoint if ``reuse`` is set.

        Output partitioned by SKU into ``buckets`` partitions keeps that partitioning when read back from Parquet.
        """
        path = f"{self.path}/{name}.csv" if self.csv else f"{self.path}/{name}"
        if reuse and files.is_complete(self.spark, path):
            logger.info("stage %s: finished by an earlier attempt", name)
            if self.csv:
                return read_csv(self.spark, path, build().schema)
            return files.read_bucketed(self.spark, path, SKU_KEY)
        observation = Observation()
        with _track_stages(name) as elapsed:
            saved_df = self._write(
                build().observe(observation, count("*").alias("rows")), path, buckets
            )
        files.mark_complete(self.spark, path)
        self.reports[name] = _report_stage(name, observation.get["rows"], elapsed())
        return saved_df

    def _write(self, rows: DataFrame, path: str, buckets: int | None) -> DataFrame:
        if self.csv:
            return write_csv(rows, path)
        if buckets:
            return files.write_bucketed(
                rows,
                path,
                buckets,
                SKU_KEY,
                existing_columns(rows, SKU_DAY_KEY),
                **PARQUET_OPTIONS,
            )
        return files.write_parquet(rows, path, **PARQUET_OPTIONS)


def run_stages(
    run: RunFolder,
    sources: Sources,
    seller: str | None = None,
    pressures: Iterable[int] = scenarios.ALL_PRESSURES,
    models: Mapping[str, forecasting.Model] | None = None,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    until: str = STAGES[-1],
) -> DataFrame:
    """Run the ``recommend`` pipeline stage by stage through ``until`` and return that stage's output.

    Calling it again for the same run resumes after the last completed stage. Source rows are
    shuffled once by SKU, and that partitioning is preserved through ``history_features``.
    """
    selected_stages = STAGES[: STAGES.index(until) + 1]
    pressures, models = list(pressures), forecasting.validate_models(models)
    run.reports.clear()
    run.claim(
        {
            "seller": seller,
            "pressures": pressures,
            "models": sorted(models),
            **asdict(assumptions),
        }
    )

    seller_sources = sources.for_seller(seller)
    num_buckets = run.bucket_count(seller_sources.sales_funnel)
    funnel_df = extracts.partition_sales_by_sku(
        seller_sources.sales_funnel, num_buckets
    )
    ads_df = extracts.partition_ads_by_sku(seller_sources.ad_stats, num_buckets)
    inputs = mart.Extracts.of(
        seller_sources._replace(sales_funnel=funnel_df, ad_stats=ads_df), assumptions
    )

    def repartition_by_sku(rows: DataFrame) -> DataFrame:
        # Spark skips this shuffle if the input already has the same partitioning.
        return rows.repartition(num_buckets, *SKU_KEY)

    def build_daily_metrics() -> DataFrame:
        daily_df = mart.roll_up(mart.normalize(outputs[-1]))
        return daily_df if run.csv else repartition_by_sku(daily_df)

    extract_dfs = dict(
        zip(EXTRACT_STAGES, map(repartition_by_sku, inputs), strict=True)
    )
    extract_stages = selected_stages[: len(EXTRACT_STAGES)]
    outputs = run_concurrently(
        run.spark,
        lambda name: run.stage(name, lambda: extract_dfs[name], buckets=num_buckets),
        extract_stages,
    )

    builders = {
        "feature_mart": lambda: mart.feature_mart(
            mart.Extracts(*map(repartition_by_sku, outputs)), assumptions
        ),
        "daily_metrics": build_daily_metrics,
        "history_features": lambda: history.history_features(
            repartition_by_sku(outputs[-1])
        ),
        "predict_metrics": lambda: forecasting.predict_metrics(
            outputs[-1], pressures, models
        )[SCENARIO_COLUMNS],
        "scenario_profits": lambda: scenarios.scenario_profits(outputs[-1]),
        "optimal_pressure": lambda: select_best_pressure(outputs[-1]),
    }
    # By default, Spark would reshuffle data partitioned by SKU for a join on SKU and day.
    with setting(run.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        for name in selected_stages[len(EXTRACT_STAGES) :]:
            buckets = num_buckets if name in BUCKETED_STAGES else None
            # Rebuilding a stage invalidates all downstream checkpoints.
            outputs.append(
                run.stage(name, builders[name], reuse=not run.reports, buckets=buckets)
            )
    return outputs[-1]


def save_run(
    run: RunFolder, result_df: DataFrame, store: RecommendationStore
) -> DataFrame:
    """Save the result to ``store`` and checkpoint a copy of the stored rows as the run's final stage."""
    return run.stage("saved_results", lambda: store.save(result_df), reuse=False)


def count_stages(sources: Sources) -> DataFrame:
    """Run the pipeline for all sellers without saving, and report each stage's row count and duration.

    Stages after the mart are counted via observations on a single query, whose duration is reported for the last stage.
    """
    inputs = mart.Extracts.of(sources)
    transforms = {
        "daily_metrics": mart.daily_metrics,
        "history_features": history.history_features,
        "predict_metrics": forecasting.predict_metrics,
        "scenario_profits": scenarios.scenario_profits,
    }
    observations = {name: Observation() for name in transforms}
    stage_output = inputs
    for name, transform in transforms.items():
        stage_output = transform(stage_output).observe(
            observations[name], count("*").alias("rows")
        )
    stage_dfs = dict(zip(EXTRACT_STAGES, inputs, strict=True))
    stage_dfs |= {
        "feature_mart": mart.feature_mart(inputs),
        "optimal_pressure": select_best_pressure(stage_output),
    }

    def count_rows(name: str) -> StageReport:
        with _track_stages(
            *(transforms if name == STAGES[-1] else ()), name
        ) as elapsed:
            return _report_stage(name, stage_dfs[name].count(), elapsed())

    reports = {
        report.stage: report
        for report in run_concurrently(sources.spark, count_rows, stage_dfs)
    }
    for name in transforms:
        # When Spark optimizes away an empty plan, it also drops the plan's observations.
        reports[name] = _report_stage(
            name,
            observations[name].get["rows"] if reports[STAGES[-1]].row_count else 0,
            None,
        )
    report_rows = [
        (stage_no, *reports[name]) for stage_no, name in enumerate(STAGES, 1)
    ]
    return create_local_df(
        sources.spark,
        report_rows,
        "stage_no int, stage string, row_count bigint, seconds double",
    )


@contextmanager
def _track_stages(*names: str) -> Iterator[Callable[[], float]]:
    """Log the start and any failure of stages that run together. Yield a callable returning elapsed seconds."""
    start = time.monotonic()
    for name in names:
        logger.info("stage %s: starting", name)
    try:
        yield lambda: time.monotonic() - start
    except Exception:
        logger.exception(
            "stage %s: failed after %.1f s",
            " or ".join(names),
            time.monotonic() - start,
        )
        raise


def _report_stage(name: str, row_count: int, seconds: float | None) -> StageReport:
    logger.info(
        "stage %s: %d rows%s",
        name,
        row_count,
        "" if seconds is None else f" in {seconds:.1f} s",
    )
    return StageReport(name, row_count, seconds)
