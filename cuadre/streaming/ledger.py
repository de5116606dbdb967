"""Incremental ledger updates from a stream of legacy transaction files."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from cuadre.functions.money import total
from cuadre.jobs.loads import LEDGER_SCHEMA, TransactionsJob
from cuadre.operators.enrichment import flag_anomalies
from cuadre.operators.keyed import (
    top_n_per_key,
    join_lookup,
    filter_by_keys,
    union_by_name,
)
from cuadre.operators.ordered import add_running_totals
from cuadre.operators.quality import CONTINUE, load_counters
from cuadre.operators.routing import filter_discarded, route_strict, filter_written
from cuadre.policy import DEFAULT_POLICY, Policy
from cuadre.session import run_concurrently
from cuadre.sinks.error_files import DISCARDED_LINE_SCHEMA
from cuadre.sinks.tables import BatchLog
from cuadre.sources.layouts import TRANSACTIONS
from cuadre.sources.tables import conform, read_table, spread_for_parsing
from cuadre.storage import (
    Folder,
    Materialized,
    materialize,
    materialize_table,
    work_area,
)
from cuadre.streaming.runner import (
    DEFAULT_INSTALMENTS,
    TableReplay,
    consumer,
    empty_if_zero_count,
)

log = logging.getLogger(__name__)

DELIVERY_POLICY = replace(DEFAULT_POLICY, skip_limit=900)

_CONTROL_TOTALS = ("filas", "total", "anomalias")
_CHANGE_SCHEMA = f"{LEDGER_SCHEMA}, archivo string, orden bigint"
_JOURNAL_SCHEMA = """
    archivo string, veredicto string, insertadas bigint, reemplazadas bigint, filas bigint, total decimal(38,2),
    anomalias bigint, orden bigint"""


class IncrementalLedger:
    """Loads each file once and validates it independently, with the same result as loading the files sequentially.

    All files in a micro-batch are processed in parallel. Their effects are written to the journal first, then applied
    in idempotent steps that can be retried after an interruption.
    """

    def __init__(
        self, area: Folder, initial: DataFrame, policy: Policy = DELIVERY_POLICY
    ) -> None:
        self.area = area
        self.job = TransactionsJob(area, policy, initial)
        self.errors = BatchLog(area / "descartes", DISCARDED_LINE_SCHEMA)
        self.journal = BatchLog(area / "diario", _JOURNAL_SCHEMA)

    def consumer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of lines. A file must not be split across micro-batches."""
        return consumer(lines, self.area, self.handle)

    def handle(self, batch_id: int, lines: DataFrame) -> None:
        lines = self._of_new_files(batch_id, lines)
        routed = self._up_to_skip_limit(
            materialize(route_strict(lines, TRANSACTIONS)).rows
        )
        quality_results = (
            union_by_name([lines.select("archivo", "secuencia"), routed])
            .groupBy("archivo")
            .agg(
                F.min("secuencia").alias("orden"),
                load_counters(self.job.policy)["veredicto"].alias("veredicto"),
            )
        )
        files = materialize(
            quality_results,
            last_passed=F.max(when(col("veredicto") == CONTINUE, col("orden"))),
        )
        flagged = flag_anomalies(
            filter_written(routed), self.job.policy, within=["archivo"]
        )
        latest_lines = top_n_per_key(flagged, ["archivo", "id"], [desc("secuencia")])
        ledger_rows = conform(
            join_lookup(latest_lines, files.rows, ["archivo"]), _CHANGE_SCHEMA
        )
        changes = materialize(ledger_rows, low=F.min("id"), high=F.max("id"))
        run_concurrently(
            self.area.spark,
            lambda: self.errors.append(batch_id, filter_discarded(routed)),
            lambda: self.journal.append(
                batch_id, lambda: self._entries(batch_id, files, changes)
            ),
        )

        include_in_summary = coalesce(
            col("orden") <= lit(files.metrics["last_passed"]), lit(False)
        )
        summary_marker = self.area / "resumidos" / str(batch_id)
        if files.metrics["last_passed"] is not None and not summary_marker.exists():
            self._upsert(changes.rows.filter(include_in_summary))
            self.job.summarise()
            summary_marker.create()
        self._upsert(changes.rows.filter(~include_in_summary))

    def _of_new_files(self, batch_id: int, lines: DataFrame) -> DataFrame:
        already_loaded = materialize_table(
            filter_by_keys(self.journal.read(before=batch_id), lines.select("archivo"))
        )
        if not already_loaded.size:
            return lines
        log.warning(
            "skipping %d files that were loaded before, such as %s",
            already_loaded.size,
            already_loaded.rows.first().archivo,
        )
        return lines.join(already_loaded.rows, "archivo", "anti")

    def _up_to_skip_limit(self, routed: DataFrame) -> DataFrame:
        """Keep each file's lines up to and including the discarded line that exceeds the skip limit.

        The cutoffs are materialized as a table, so they are computed once and Spark knows their size when planning the join.
        """
        if (limit := self.job.policy.skip_limit) is None:
            return routed
        discarded = filter_discarded(routed).select("archivo", "secuencia")
        first_discarded = top_n_per_key(
            discarded, ["archivo"], ["secuencia"], limit + 1
        )
        cutoffs = first_discarded.groupBy("archivo").agg(
            when(count("*") > limit, F.max("secuencia")).alias("parada")
        )
        cutoff_table = materialize_table(cutoffs.dropna())
        with_cutoff = join_lookup(
            routed,
            empty_if_zero_count(cutoff_table.rows, cutoff_table.size),
            ["archivo"],
        )
        return with_cutoff.filter("parada IS NULL OR secuencia <= parada")

    def _entries(
        self, batch_id: int, files: Materialized, changes: Materialized
    ) -> DataFrame:
        """Build journal entries by diffing each change against its id's previous version and accumulating deltas by file."""
        ledger = (
            self.job.ledger.read() if self.job.ledger.exists() else self.job.initial
        )
        values = struct(
            zeroifnull("monto").alias("monto"),
            col("anomalia").cast("int").alias("anomalia"),
        )
        ledger_in_range = ledger.filter(
            col("id").between(changes.metrics["low"], changes.metrics["high"])
        )
        previous_values = coalesce(
            lag(values).over(Window.partitionBy("id").orderBy("orden")), "guardada"
        )
        deltas = (
            changes.rows.join(
                ledger_in_range.select("id", values.alias("guardada")), "id", "left"
            )
            .withColumn("antes", previous_values)
            .groupBy("archivo")
            .agg(
                count_if(isnull("antes")).alias("filas"),
                count("antes").alias("reemplazadas"),
                (total("monto") - total("antes.monto")).alias("total"),
                (count_if("anomalia") - zeroifnull(F.sum("antes.anomalia"))).alias(
                    "anomalias"
                ),
            )
        )
        previous_totals = self.journal.latest(
            max_by(struct(*_CONTROL_TOTALS), "orden"), before=batch_id
        )
        opening_totals = (
            previous_totals
            or ledger.agg(count("*"), total("monto"), count_if("anomalia")).first()
        )
        files_with_deltas = materialize(
            files.rows.join(deltas, "archivo", "left").fillna(0)
        ).rows
        delta_columns = {f"{name}_ganadas": col(name) for name in _CONTROL_TOTALS}
        return (
            add_running_totals(
                files_with_deltas, [], ["orden"], delta_columns, files.size
            )
            .withColumn("insertadas", col("filas"))
            .withColumns(
                {
                    name: col(f"{name}_ganadas") + start
                    for name, start in zip(_CONTROL_TOTALS, opening_totals)
                }
            )
        )

    def _upsert(self, changes: DataFrame) -> None:
        if not (self.job.ledger.exists() and changes.isEmpty()):
            self.job.ledger.upsert(changes, self.job.initial, latest_by=["orden"])


def stream_ledger_deliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    instalments: int = DEFAULT_INSTALMENTS,
    policy: Policy = DELIVERY_POLICY,
) -> DataFrame:
    """Incrementally load transaction files into the ledger, and return each file's quality result and control totals."""
    area = work_area(spark, work_dir, "ledger-deliveries")

    def add_file_start_sequence(lines: DataFrame) -> DataFrame:
        start_sequences = lines.groupBy("archivo").agg(
            F.min("secuencia").alias("inicio")
        )
        return spread_for_parsing(
            join_lookup(lines, start_sequences, ["archivo"]),
            data_dir,
            TRANSACTIONS.source,
        )

    replay = TableReplay(
        area,
        data_dir,
        TRANSACTIONS.source,
        "inicio",
        instalments,
        add_file_start_sequence,
    )
    ledger = IncrementalLedger(area, read_table(spark, data_dir, "transaccion"), policy)
    replay.feed(ledger.consumer(replay.stream.drop("inicio")))
    return ledger.journal.read().drop("orden")
