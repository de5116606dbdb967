"""DuckDB reference queries that produce the expected test results for the ``exchange`` jobs."""

from cuadre.jobs.loads_sql import MERGED_LEDGER

LEDGER_AFTER_MERGE = (
    f"WITH {MERGED_LEDGER} SELECT id, fecha, monto, tipo, anomalia FROM merged"
)
