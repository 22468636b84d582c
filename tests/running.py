"""Helpers to run each job end to end once per test session, with limited concurrency."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise.config import RunConfig
from tillwise.sources import files

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# A Spark local property, so it propagates to any threads the job starts.
TRACKED_JOB_PROPERTY = "tests.watchedJob"
captured_plans: dict[str, list[str]] = defaultdict(list)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _steps(plan) -> Iterator:
    """Yield every node of an executed plan, including those inside AQE query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _steps(plan.plan())
    for index in range(plan.children().size()):
        yield from _steps(plan.children().apply(index))


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Run the query and return the row count of each shuffle whose schema contains `column`."""
    df.collect()
    shuffles = (
        node
        for node in _steps(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if column in list(node.schema().fieldNames())
    )
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    ]


def get_shuffle_partition_counts(df: DataFrame, *columns: str) -> set[int]:
    """Run the query and return the partition counts of shuffles whose schema contains all `columns`."""
    df.collect()
    shuffles = (
        node
        for node in _steps(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    )
    return {
        node.numPartitions()
        for node in shuffles
        if set(columns) <= set(node.schema().fieldNames())
    }


@contextmanager
def stopping_at(folder: str) -> Iterator[None]:
    """Fail the first rename into `folder` and assert that the error is raised. Background jobs are unaffected."""
    original_rename, failed_targets = files.rename, []

    def rename_or_fail(spark: SparkSession, source: str, target: str) -> None:
        if target.startswith(folder) and not failed_targets:
            failed_targets.append(target)
            raise OSError("made to stop")
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made to stop"
    ):
        patch.setattr(files, "rename", rename_or_fail)
        yield


def watched_writer(df: DataFrame) -> DataFrameWriter:
    """Replacement for `DataFrame.write` that captures the physical plan of each write by a tracked job."""
    if job := df.sparkSession.sparkContext.getLocalProperty(TRACKED_JOB_PROPERTY):
        captured_plans[job].append(get_physical_plan(df))
    return DataFrameWriter(df)


@dataclass(frozen=True)
class JobResult:
    table: pa.Table
    plans: list[str]
    output_dir: str | None = None

    def unscalable_steps(self) -> list[str]:
        return [
            operator
            for operator in UNSCALABLE_OPERATORS
            if any(operator in plan for plan in self.plans)
        ]


class JobResults(ThreadPoolExecutor):
    """Run the jobs that a fixture's tests request via a `job` parameter or marker, and expose results by job name.

    By default, jobs use their default settings and their plans are captured. With `config`, each job gets its own output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        jobs: Mapping[str, Callable[..., DataFrame]],
        request: pytest.FixtureRequest,
        config: RunConfig | None = None,
    ):
        super().__init__(max_workers=3)
        self.spark = spark
        self.data_dir = data_dir
        self.jobs = jobs
        self.config = config
        self.started: dict[str, Future] = {}
        for test in (
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ):
            job_names = [mark.args[0] for mark in test.iter_markers("job")]
            if hasattr(test, "callspec") and "job" in test.callspec.params:
                job_names.append(test.callspec.params["job"])
            for name in jobs.keys() & job_names:
                self._start(name)

    def _start(self, name: str) -> Future:
        if name not in self.started:
            self.started[name] = self.submit(self._run, name)
        return self.started[name]

    def _run(self, name: str) -> JobResult:
        if self.config:
            config = replace(self.config, output_dir=f"{self.config.output_dir}/{name}")
            return JobResult(
                self.jobs[name](self.spark, self.data_dir, config).toArrow(),
                [],
                config.output_dir,
            )
        self.spark.sparkContext.setLocalProperty(TRACKED_JOB_PROPERTY, name)
        df = self.jobs[name](self.spark, self.data_dir)
        return JobResult(df.toArrow(), [*captured_plans[name], get_physical_plan(df)])

    def __exit__(self, *_: object) -> None:
        self.shutdown(cancel_futures=True)

    def __getitem__(self, name: str) -> JobResult:
        return self._start(name).result()
