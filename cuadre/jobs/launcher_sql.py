"""DuckDB reference query that produces the expected test result for the recovery drill."""

from cuadre.operators.routing_sql import STRICT_ALL

DRILL_OUTCOMES_WITHOUT_TIMINGS = f"""
WITH {STRICT_ALL},
ledger AS (SELECT * FROM written_transactions QUALIFY secuencia = max(secuencia) OVER (PARTITION BY id)),
runs AS (
    SELECT 'transacciones' AS trabajo, 'archivo_transacciones' AS fuente, unnest([0.75, 0.10]) AS tolerancia,
        unnest([2, 1]) AS lanzamientos, (SELECT count(DISTINCT fecha) FROM ledger) AS summaries
    UNION ALL SELECT 'intereses', 'archivo_cuentas', 0.75, 2, 0
    UNION ALL SELECT 'anuales', 'archivo_movimientos', 0.75, 2,
        (SELECT count(DISTINCT (cuenta_id, year(fecha))) FROM written_movements)),
counted AS (
    SELECT runs.*, count(desenlace) AS total, count(*) FILTER (etapa = 'LECTURA') AS unread, count(etapa) AS bad,
        count(*) FILTER (desenlace = 'ESCRITA') AS good
    FROM runs LEFT JOIN all_lines USING (fuente) GROUP BY ALL),
gated AS (SELECT *, total > 0 AND (good = 0 OR bad > total * tolerancia) AS failed FROM counted)
SELECT trabajo, tolerancia, if(failed, 'FAILED', 'COMPLETED') AS estado, failed::INT AS codigo_salida, lanzamientos,
    total - unread AS leidas, bad AS descartadas, good + if(failed, 0, summaries) AS escritas
FROM gated"""
