"""DuckDB reference queries that produce the expected test results for the ``loads`` jobs."""

from cuadre.operators.routing_sql import STRICT_MOVEMENTS
from cuadre.plans.accounts_sql import INTEREST_RATE, TYPE_TOTALS
from cuadre.plans.ingest_sql import MATCHED_TRANSACTIONS, NOTED_ACCOUNTS
from cuadre.plans.ledger_sql import daily_summary_sql


def quality_gate_sql(lines_table: str) -> str:
    return f"""(
        SELECT count(*) = 0 OR (count(etapa) * 4 <= count(*) * 3 AND count(*) FILTER (desenlace = 'ESCRITA') > 0)
        FROM {lines_table})"""


MERGED_LEDGER = f"""{MATCHED_TRANSACTIONS},
    incoming AS (
        SELECT id, fecha, monto, tipo, high OR duplicado_de IS NOT NULL AS anomalia,
            count(*) OVER (PARTITION BY id) AS lineas
        FROM matched QUALIFY secuencia = max(secuencia) OVER (PARTITION BY id)),
    merged AS (SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM transaccion ANTI JOIN incoming USING (id))"""

SUMMARY_AFTER_LOAD = f"""
WITH {MERGED_LEDGER} SELECT * FROM ({daily_summary_sql("merged")}) WHERE {quality_gate_sql("transaction_lines")}"""

ACCOUNTS_WITH_INTEREST = f"""{NOTED_ACCOUNTS},
    credited AS (
        SELECT cuenta_id, nombre, saldo AS saldo_inicial, edad, tipo, ({INTEREST_RATE})::DECIMAL(9,6) AS tasa_aplicada,
            round(saldo * tasa_aplicada, 2)::DECIMAL(19,2) AS interes_calculado,
            (saldo + interes_calculado)::DECIMAL(19,2) AS saldo_final, observacion
        FROM noted QUALIFY secuencia = max(secuencia) OVER (PARTITION BY cuenta_id))"""

ACCOUNTS_AFTER_LOAD = f"""
WITH {ACCOUNTS_WITH_INTEREST}
SELECT * FROM (SELECT * FROM credited UNION ALL BY NAME SELECT * FROM cuenta ANTI JOIN credited USING (cuenta_id))
WHERE {quality_gate_sql("account_lines")}"""

STATEMENTS = f"""{STRICT_MOVEMENTS},
    statements AS (
        SELECT cuenta_id, year(fecha)::INT AS anio, {TYPE_TOTALS}, sum(monto) AS saldo_neto,
            count(*) AS cantidad_movimientos, count(*) FILTER (exact = 0) AS movimientos_en_cero
        FROM (SELECT *, tipo AS tipo_transaccion FROM written_movements) GROUP BY ALL)"""

STATEMENTS_AFTER_LOAD = f"""WITH {STATEMENTS} SELECT * FROM statements WHERE {quality_gate_sql("movement_lines")}"""
