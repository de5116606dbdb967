"""DuckDB reference queries that produce the expected test results for the ``maintenance`` jobs."""

from cuadre.jobs.loads_sql import MERGED_LEDGER, STATEMENTS
from cuadre.operators.routing_sql import STRICT_ALL, STRICT_MOVEMENTS
from cuadre.plans.ledger_sql import daily_summary_sql

ERROR_RECORDS_WITHOUT_REASON = rf"""
WITH {STRICT_ALL}
SELECT fuente, secuencia, regexp_replace(archivo, '[\r\n]', ' ', 'g') AS archivo, linea, etapa, campo,
    regexp_replace(contenido, '[\r\n]', ' ', 'g') AS contenido
FROM all_lines WHERE desenlace = 'DESCARTADA'"""

LEDGER_CHANGES = f"""
WITH {MERGED_LEDGER}
SELECT n.id,
    CASE WHEN o.id IS NULL THEN 'INSERTADA' WHEN o.fecha = n.fecha AND o.monto = n.monto AND o.tipo = n.tipo
        THEN 'SIN_CAMBIO' ELSE 'ACTUALIZADA' END AS accion,
    lineas, n.fecha, n.monto, n.tipo, o.fecha AS fecha_anterior, o.monto AS monto_anterior, o.tipo AS tipo_anterior
FROM incoming n LEFT JOIN transaccion o ON o.id = n.id"""

SUMMARY_CHANGES = f"""
WITH {MERGED_LEDGER}
SELECT fecha,
    CASE WHEN o.fecha IS NULL THEN 'NUEVO' WHEN n.fecha IS NULL THEN 'HUERFANO'
        WHEN o.total_debitos = n.total_debitos AND o.total_creditos = n.total_creditos
            AND o.cantidad_transacciones = n.cantidad_transacciones THEN 'IGUAL' ELSE 'CAMBIADO' END AS accion,
    coalesce(n.total_debitos, o.total_debitos) AS total_debitos,
    coalesce(n.total_creditos, o.total_creditos) AS total_creditos,
    coalesce(n.cantidad_transacciones, o.cantidad_transacciones) AS cantidad_transacciones,
    o.cantidad_transacciones AS cantidad_anterior
FROM ({daily_summary_sql("transaccion")}) o FULL JOIN ({daily_summary_sql("merged")}) n USING (fecha)"""

APPENDED_MOVEMENTS_WITHOUT_ID = f"""
WITH {STRICT_MOVEMENTS}
SELECT secuencia, cuenta_id, fecha, tipo AS tipo_transaccion, monto, exact = 0 AS monto_cero,
    CASE WHEN exact = 0 THEN 'movimiento de monto cero, sin efecto en el saldo'
        WHEN exact < 0 AND tipo = 'deposito'
        THEN 'deposito con monto negativo, signo inesperado (se conserva el original)'
        WHEN exact > 0 AND tipo <> 'deposito'
        THEN tipo || ' con monto positivo, signo inesperado (se conserva el original)' END AS observacion
FROM written_movements"""

_REPORT_ROW_FORMAT = "'%-10s %-6s %14s %14s %14s %14s %8s %10s'"

REPORT_LINES = f"""
WITH {STATEMENTS},
report AS (
    SELECT ['INFORME DE ESTADOS DE CUENTA ANUALES', repeat('=', 110),
            printf({_REPORT_ROW_FORMAT}, 'CUENTA', 'ANIO', 'DEPOSITOS', 'RETIROS', 'COMPRAS', 'SALDO NETO', 'MOVS', 'EN CERO'),
            repeat('-', 110)]
        || coalesce(list(
            printf({_REPORT_ROW_FORMAT}, cuenta_id::TEXT, anio::TEXT, total_depositos::TEXT, total_retiros::TEXT,
                total_compras::TEXT, saldo_neto::TEXT, cantidad_movimientos::TEXT, movimientos_en_cero::TEXT)
            ORDER BY cuenta_id || '|' || anio), [])
        || [repeat('-', 110), 'TOTAL GENERAL -> saldo neto ' || coalesce(sum(saldo_neto), 0) || ' sobre '
            || coalesce(sum(cantidad_movimientos), 0) || ' movimientos'] AS lines
    FROM statements)
SELECT generate_subscripts(lines, 1) AS numero, unnest(lines) AS texto FROM report"""
