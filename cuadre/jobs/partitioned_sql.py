"""DuckDB reference query that the tests use to verify the job in ``partitioned``."""

from cuadre.operators.routing_sql import STRICT_ALL

RANGE_COUNTS = f"""
WITH {STRICT_ALL},
sources AS (SELECT unnest(['archivo_transacciones', 'archivo_cuentas', 'archivo_movimientos']) AS fuente),
ranged AS (
    SELECT *, ntile(3) OVER input - 1 AS part, row_number() OVER input - 1 AS n
    FROM all_lines WINDOW input AS (PARTITION BY fuente ORDER BY secuencia))
SELECT fuente, 'particion' || coalesce(part, 0) AS particion, coalesce(min(n), 0) AS inicio,
    coalesce(max(n) + 1, 0) AS fin, count(*) FILTER (desenlace = 'ESCRITA') AS escritas,
    count(*) FILTER (desenlace = 'FILTRADA') AS filtradas, count(etapa) AS descartadas
FROM sources LEFT JOIN ranged USING (fuente) GROUP BY ALL"""
