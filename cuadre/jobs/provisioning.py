"""Populate the account service's tables from legacy files or by copying the batch tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from cuadre.functions.money import total
from cuadre.jobs.loads import AnnualJob, InterestJob, unless_rejected
from cuadre.operators import enrichment
from cuadre.operators.keyed import union_by_name
from cuadre.operators.routing import DISCARDED, IGNORED, kept, route_lenient
from cuadre.operators.summaries import build_account_profiles
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.session import run_concurrently
from cuadre.sinks.tables import Table
from cuadre.sources.layouts import (
    ACCOUNTS,
    MOVEMENTS,
    TRANSACTIONS,
    UNKNOWN_TYPE,
    Layout,
)
from cuadre.sources.legacy_files import read_lines
from cuadre.sources.tables import (
    SCHEMAS,
    conform,
    create_empty_df,
    create_single_row_df,
    read_table,
)
from cuadre.storage import Folder, materialize, work_area

# Tables required by the service: name -> (primary key, column summed for the control total).
REQUIRED_TABLES = {
    "cuenta": ("cuenta_id", "saldo_final"),
    "transaccion": ("id", "monto"),
    "movimiento_anual": ("id", "monto"),
    "evento_procesado": ("evento_id", None),
}

# Initial load: table name -> (source export layout, transform from retained lines to table rows).
_LENIENT_LOADS: dict[str, tuple[Layout, Callable[[DataFrame], DataFrame]]] = {
    "cuenta": (ACCOUNTS, enrichment.lenient_account_rows),
    "transaccion": (TRANSACTIONS, enrichment.lenient_transaction_rows),
    "movimiento_anual": (MOVEMENTS, enrichment.lenient_movement_rows),
}

_AUDIT_SCHEMA = "tabla string, estado string, filas bigint, total_control decimal(38,2)"
_PROFILE_SCHEMA = """
    cuenta_id bigint, nombre string, tipo string, saldo_final decimal(19,2), cantidad_movimientos bigint,
    total_depositos decimal(38,2), total_retiros decimal(38,2), monto_promedio decimal(19,2)"""


class PrimaryKeyError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


class ServiceTables:
    """Tables owned by the account service, stored in one work area."""

    def __init__(self, area: Folder) -> None:
        self.area = area

    def __getitem__(self, name: str) -> Table:
        return Table(self.area / name, SCHEMAS[name])

    def receive(self, sources: Mapping[str, DataFrame]) -> None:
        """Copy the source tables in full, validate their keys, and create the processed-event table if missing."""
        if not self["evento_procesado"].exists():
            sources = {
                **sources,
                "evento_procesado": create_empty_df(
                    self.area.spark, SCHEMAS["evento_procesado"]
                ),
            }
        run_concurrently(
            self.area.spark,
            *(partial(self._copy, name, df) for name, df in sources.items()),
        )

    def audit(self) -> DataFrame:
        """Return each required table's current status (missing, empty or populated), row count and control total."""
        return union_by_name(
            conform(self._audit(name).withColumn("tabla", lit(name)), _AUDIT_SCHEMA)
            for name in REQUIRED_TABLES
        )

    def _copy(self, name: str, df: DataFrame) -> None:
        key_col, _ = REQUIRED_TABLES[name]
        self[name].replace(df)
        violation = (
            self[name]
            .read()
            .groupBy(key_col)
            .count()
            .filter(isnull(key_col) | (col("count") > 1))
            .first()
        )
        if violation:
            raise PrimaryKeyError(
                f"{name} has {violation['count']} rows with {key_col} {violation[key_col]}"
            )

    def _audit(self, name: str) -> DataFrame:
        if not self[name].exists():
            return create_single_row_df(self.area.spark, {"estado": "NO_EXISTE"})
        _, control_col = REQUIRED_TABLES[name]
        return (
            self[name]
            .read()
            .agg(
                when(F.count("*") == 0, "VACIA").otherwise("OK").alias("estado"),
                F.count("*").alias("filas"),
                total(control_col or lit(0)).alias("total_control"),
            )
        )


def job_copy_service_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the stored tables to the account service and return the audits from before and after the copy."""
    tables = ServiceTables(work_area(spark, work_dir, "service-tables"))
    audit_before = tables.audit()
    tables.receive(
        {
            name: read_table(spark, data_dir, name)
            for name in ("cuenta", "transaccion", "movimiento_anual")
        }
    )
    audits = {"ANTES": audit_before, "DESPUES": tables.audit()}
    return union_by_name(
        audit.select(lit(phase).alias("momento"), "*")
        for phase, audit in audits.items()
    )


def job_initial_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    csv_dirs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the service tables with lenient validation unless accounts already exist, and return a per-table report.

    ``csv_dirs`` maps a target table to a directory of CSV files to read instead of the raw line table.
    """
    tables = ServiceTables(work_area(spark, work_dir, "initial-load"))
    skipped_counts = {
        name: {"ignoradas": 0, "descartadas": 0} for name in _LENIENT_LOADS
    }

    def parse_export(name: str) -> DataFrame:
        layout, transform = _LENIENT_LOADS[name]
        lines = route_lenient(
            read_lines(spark, data_dir, layout, (csv_dirs or {}).get(name)), layout
        )
        outcome = col("desenlace")
        routed = materialize(
            lines.select("secuencia", outcome, *layout.fields),
            ignoradas=count_if(outcome == IGNORED),
            descartadas=count_if(outcome == DISCARDED),
        )
        skipped_counts[name] = routed.metrics
        return transform(kept(routed.rows))

    def build_report(name: str) -> DataFrame:
        df = tables[name].read()
        is_unknown_type = (
            col("tipo") == UNKNOWN_TYPE if "tipo" in df.columns else lit(False)
        )
        return df.agg(
            lit(name).alias("tabla"),
            *(
                lit(count).cast("bigint").alias(metric)
                for metric, count in skipped_counts[name].items()
            ),
            F.count("*").alias("filas"),
            count_if(is_unknown_type).alias("desconocidas"),
            total(REQUIRED_TABLES[name][1]).alias("total"),
        )

    if tables["cuenta"].read().isEmpty():
        accounts, _, _ = run_concurrently(
            spark,
            lambda: parse_export("cuenta"),
            lambda: tables["transaccion"].replace(parse_export("transaccion")),
            lambda: tables["movimiento_anual"].replace(
                parse_export("movimiento_anual")
            ),
        )
        # Write accounts last: a non-empty account table marks the whole load as complete.
        tables["cuenta"].replace(accounts)
    return union_by_name(build_report(name) for name in _LENIENT_LOADS)


def job_legacy_migration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load legacy accounts and movements; if both quality gates pass, copy them to the service and build profiles."""
    area = work_area(spark, work_dir, "migration")
    interest_job = InterestJob(area / "lote", policy)
    annual_job = AnnualJob(area / "lote", policy)
    tables = ServiceTables(area / "servicio")
    profiles = Table(area / "servicio" / "ficha_cuenta", _PROFILE_SCHEMA)

    load_counts = run_concurrently(
        spark,
        *(
            partial(job.load, read_lines(spark, data_dir, job.layout))
            for job in (interest_job, annual_job)
        ),
    )
    if all(counts.passed for counts in load_counts):
        tables.receive(
            {
                "cuenta": interest_job.accounts.read(),
                "movimiento_anual": annual_job.movements.read(),
            }
        )
        profiles.replace(
            build_account_profiles(
                tables["cuenta"].read(), tables["movimiento_anual"].read()
            )
        )
    return unless_rejected(profiles, *load_counts)
