"""Launch load jobs by name and retry them on technical failures."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial
from time import perf_counter, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cuadre.jobs.loads import LOAD_JOBS, TransactionsJob
from cuadre.operators.keyed import union_by_name
from cuadre.operators.quality import OVER_SKIP_LIMIT, LoadCounts
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.session import run_concurrently
from cuadre.sinks.tables import BatchLog
from cuadre.sources.legacy_files import read_lines
from cuadre.sources.tables import conform, create_single_row_df
from cuadre.storage import Folder, work_area

log = logging.getLogger(__name__)

RETRY_DELAYS = (5, 10, 20)
QUALITY_REJECTION = "CALIDAD"
TECHNICAL_FAULT = "TECNICA"

_REPORT_COLUMNS = """
    trabajo string, tolerancia decimal(3,2), estado string, codigo_salida int, lanzamientos int, leidas bigint,
    descartadas bigint, escritas bigint, duracion_ms bigint, filas_por_segundo double"""
_DETAIL_COLUMNS = "causa string, detalle string, terminado_en timestamp"


@dataclass(frozen=True)
class LaunchResult:
    """Result of one job attempt. ``cause`` is ``QUALITY_REJECTION``, ``TECHNICAL_FAULT``, or None on success."""

    job: str
    policy: Policy
    number: int
    seconds: float
    counts: LoadCounts | None
    summary_rows: int
    cause: str | None
    detail: str | None

    @property
    def exit_code(self) -> int:
        return 1 if self.cause else 0

    def as_record(self) -> dict:
        counts = self.counts
        rows_written = self.summary_rows + (
            counts.escritas if counts and counts.veredicto != OVER_SKIP_LIMIT else 0
        )
        return {
            "trabajo": self.job,
            "tolerancia": self.policy.discard_tolerance,
            "estado": "FAILED" if self.cause else "COMPLETED",
            "codigo_salida": self.exit_code,
            "lanzamientos": self.number,
            "leidas": counts.leidas if counts else 0,
            "descartadas": counts.descartadas if counts else 0,
            "escritas": rows_written,
            "duracion_ms": round(self.seconds * 1000),
            "filas_por_segundo": rows_written / self.seconds,
            "causa": self.cause,
            "detalle": self.detail,
        }


def launch_history(area: Folder, job_name: str) -> BatchLog:
    """Return a job's history table in a work area, with one row per attempt."""
    return BatchLog(
        area / "lanzamientos" / job_name, f"{_REPORT_COLUMNS}, {_DETAIL_COLUMNS}"
    )


def launch(
    job_name: str,
    area: Folder,
    data_dir: str | None = None,
    csv_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    waits: Sequence[float] = RETRY_DELAYS,
    before_gate: Callable[[int], None] | None = None,
) -> LaunchResult:
    """Run a job on its line table in ``data_dir`` or the files in ``csv_dir``, and return the last attempt's result.

    Technical failures are retried after each delay in ``waits`` (seconds), skipping the load if it already completed.
    Data quality failures are never retried because the same file would fail the same way. ``before_gate`` is called
    with the attempt number between the load and the quality gate.
    """
    job = LOAD_JOBS[job_name](area, policy)
    counts, elapsed_seconds = None, 0.0
    for attempt, delay in enumerate([*waits, None], 1):
        start_time = perf_counter()
        summary_rows = 0
        cause = None
        detail = None
        try:
            counts = counts or job.load(
                read_lines(area.spark, data_dir, job.layout, csv_dir)
            )
            if before_gate:
                before_gate(attempt)
            if counts.passed:
                summary_rows = job.summarise()
            else:
                cause, detail = QUALITY_REJECTION, counts.veredicto
        except Exception as exc:
            log.warning(
                "launch %d of %s met a technical fault: %s", attempt, job_name, exc
            )
            cause, detail = TECHNICAL_FAULT, str(exc)
        elapsed_seconds += perf_counter() - start_time

        result = LaunchResult(
            job_name,
            policy,
            attempt,
            elapsed_seconds,
            counts,
            summary_rows,
            cause,
            detail,
        )
        _record_launch(area, result)
        if cause != TECHNICAL_FAULT or delay is None:
            break
        sleep(delay)
    return result


def _record_launch(area: Folder, result: LaunchResult) -> None:
    try:
        record_df = create_single_row_df(
            area.spark, {**result.as_record(), "terminado_en": current_timestamp()}
        )
        launch_history(area, result.job).append_next(record_df)
    except Exception:
        # The failure being recorded may itself be a storage outage, which must not block the retry.
        if result.cause != TECHNICAL_FAULT:
            raise
        log.exception("could not record launch %d of %s", result.number, result.job)


def job_launch_and_relaunch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill against empty target tables and return one row per run.

    Each job gets one injected failure before its quality gate and must produce the same result as an uninterrupted
    run. The transaction job also runs with a 10 percent tolerance to show that quality rejections are not retried.
    """
    area = work_area(spark, work_dir, "recovery-drill")

    def fail_first_attempt(attempt: int) -> None:
        if attempt == 1:
            raise ConnectionError("storage outage staged by the recovery drill")

    def run(
        job_name: str, policy: Policy, inject_fault: Callable[[int], None] | None
    ) -> DataFrame:
        run_area = area / f"{job_name}-{policy.discard_tolerance}"
        launch(
            job_name,
            run_area,
            data_dir,
            policy=policy,
            waits=[0] * len(RETRY_DELAYS),
            before_gate=inject_fault,
        )
        history = launch_history(run_area, job_name)
        return conform(history.scan(history.batches()[-1:]), _REPORT_COLUMNS)

    runs = [
        partial(run, job_name, DEFAULT_POLICY, fail_first_attempt)
        for job_name in LOAD_JOBS
    ]
    runs.append(
        partial(
            run,
            TransactionsJob.name,
            replace(DEFAULT_POLICY, discard_tolerance=Decimal("0.10")),
            None,
        )
    )
    return union_by_name(run_concurrently(spark, *runs))
