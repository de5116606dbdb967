"""DuckDB reference queries that the tests use to verify the ``quality`` reports."""

from cuadre.operators.routing_sql import LENIENT_ALL, STRICT_ALL

ERROR_REASONS = f"""
WITH {STRICT_ALL}, sized AS (SELECT *, count(*) OVER (PARTITION BY fuente) AS total FROM all_lines)
SELECT fuente, etapa, campo, count(*) AS lineas, count(DISTINCT archivo) AS archivos,
    min(secuencia) AS primera_secuencia, count(*) / max(total) AS proporcion
FROM sized WHERE desenlace = 'DESCARTADA' GROUP BY ALL"""

_COUNTERS = """
    count(desenlace) AS total,
    count(*) FILTER (etapa = 'LECTURA') AS descartes_lectura, count(*) FILTER (etapa = 'PROCESO') AS descartes_proceso,
    count(*) FILTER (desenlace = 'FILTRADA') AS filtradas, count(*) FILTER (desenlace = 'ESCRITA') AS escritas"""

_VERDICT = """
    CASE WHEN total > 0 AND escritas = 0 THEN 'SIN_FILAS' WHEN count(etapa) * 4 > total * 3 THEN 'SOBRE_TOLERANCIA'
    ELSE 'CONTINUAR' END"""

SOURCE_VERDICTS = f"""
WITH {STRICT_ALL} SELECT fuente, {_COUNTERS}, {_VERDICT} AS veredicto FROM all_lines GROUP BY fuente"""

FILE_VERDICTS = f"""
WITH {STRICT_ALL},
files AS (
    SELECT 'archivo_transacciones' AS fuente, archivo FROM archivo_transacciones
    UNION SELECT 'archivo_cuentas', archivo FROM archivo_cuentas
    UNION SELECT 'archivo_movimientos', archivo FROM archivo_movimientos)
SELECT fuente, archivo, {_COUNTERS}, if(count(etapa) > 900, 'LIMITE', {_VERDICT}) AS veredicto,
    (list(secuencia ORDER BY secuencia) FILTER (etapa IS NOT NULL))[901] AS aborta_en
FROM files LEFT JOIN all_lines USING (fuente, archivo) GROUP BY fuente, archivo"""

DATE_FORMATS = f"""
WITH {STRICT_ALL},
dates AS (
    SELECT 'archivo_transacciones' AS fuente, f[2] AS field, ymd, fecha FROM transaction_lines WHERE len(f) = 4
    UNION ALL SELECT 'archivo_movimientos', f[2], ymd, fecha FROM movement_lines WHERE len(f) = 5),
shaped AS (
    SELECT *, CASE regexp_replace(coalesce(field, ''), '[0-9]', '9', 'g') WHEN '' THEN 'vacia'
        WHEN '9999-99-99' THEN 'yyyy-MM-dd' WHEN '9999/99/99' THEN 'yyyy/MM/dd'
        WHEN '99-99-9999' THEN 'dd-MM-yyyy' WHEN '99/99/9999' THEN 'dd/MM/yyyy' ELSE 'otro' END AS formato
    FROM dates)
SELECT fuente, formato, count(*) AS lineas, count(fecha) AS validas, count(*) FILTER (day(fecha) < ymd[3]) AS ajustadas,
    count(fecha) FILTER (formato LIKE 'dd%' AND ymd[3] <= 12) AS ambiguas, min(fecha) AS primera, max(fecha) AS ultima
FROM shaped GROUP BY ALL"""

PARSE_MODE_DIFFERENCES = f"""
WITH {STRICT_ALL}, {LENIENT_ALL}
SELECT fuente, desenlace AS estricto, coalesce(campo, 'ninguno') AS campo, tolerante, count(*) AS lineas,
    coalesce(sum(monto) FILTER (tolerante = 'CONSERVADA'), 0) AS monto_conservado
FROM all_lines JOIN lenient_lines USING (fuente, secuencia) GROUP BY ALL"""
