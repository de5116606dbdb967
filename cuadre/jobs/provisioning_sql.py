"""DuckDB reference queries that the tests use to verify the jobs in ``provisioning``."""

from cuadre.jobs.loads_sql import ACCOUNTS_WITH_INTEREST, quality_gate_sql
from cuadre.operators.routing_sql import LENIENT_ALL, STRICT_MOVEMENTS
from cuadre.plans.channels_sql import mean_amount

TABLE_AUDITS = """
WITH copies AS (
    SELECT 'cuenta' AS tabla, count(*) AS filas, coalesce(sum(saldo_final), 0) AS total_control FROM cuenta
    UNION ALL SELECT 'transaccion', count(*), coalesce(sum(monto), 0) FROM transaccion
    UNION ALL SELECT 'movimiento_anual', count(*), coalesce(sum(monto), 0) FROM movimiento_anual
    UNION ALL SELECT 'evento_procesado', 0, 0)
SELECT 'DESPUES' AS momento, tabla, if(filas = 0, 'VACIA', 'OK') AS estado, filas, total_control FROM copies
UNION ALL SELECT 'ANTES', tabla, 'NO_EXISTE', NULL, NULL FROM copies"""

INITIAL_LOAD_REPORT = f"""
WITH {LENIENT_ALL},
targets AS (
    SELECT 'cuenta' AS tabla, 'archivo_cuentas' AS source, count(*) AS filas,
        count(*) FILTER (tipo = 'desconocido') AS desconocidas, sum(saldo_final) AS total FROM kept_accounts
    UNION ALL SELECT 'transaccion', 'archivo_transacciones', count(*), count(*) FILTER (tipo = 'desconocido'),
        sum(monto) FROM kept_transactions
    UNION ALL SELECT 'movimiento_anual', 'archivo_movimientos', count(*), 0, sum(monto) FROM kept_movements)
SELECT tabla, (SELECT count(*) FROM lenient_lines WHERE fuente = source AND tolerante = 'IGNORADA') AS ignoradas,
    (SELECT count(*) FROM lenient_lines WHERE fuente = source AND tolerante = 'DESCARTADA') AS descartadas,
    filas, desconocidas, coalesce(total, 0) AS total
FROM targets"""

MIGRATED_PROFILES = f"""
WITH {ACCOUNTS_WITH_INTEREST}, {STRICT_MOVEMENTS}
SELECT cuenta_id, nombre, c.tipo, saldo_final, count(monto) AS cantidad_movimientos,
    coalesce(sum(monto) FILTER (m.tipo = 'deposito'), 0) AS total_depositos,
    coalesce(sum(monto) FILTER (m.tipo = 'retiro'), 0) AS total_retiros, {mean_amount("count(monto)")} AS monto_promedio
FROM credited c LEFT JOIN written_movements m USING (cuenta_id)
WHERE {quality_gate_sql("account_lines")} AND {quality_gate_sql("movement_lines")} GROUP BY ALL"""
