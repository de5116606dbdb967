"""DuckDB reference queries that the tests compare the ``ledger`` reports against."""


def format_pesos(amount: str) -> str:
    return f"coalesce('$' || replace(format('{{:,}}', round({amount})::BIGINT), ',', '.'), '-')"


def daily_summary_sql(ledger_table: str) -> str:
    return f"""
    SELECT fecha, coalesce(sum(monto) FILTER (tipo = 'debito'), 0) AS total_debitos,
        coalesce(sum(monto) FILTER (tipo IS DISTINCT FROM 'debito'), 0) AS total_creditos,
        count(*) AS cantidad_transacciones, count(*) FILTER (anomalia) AS cantidad_anomalias
    FROM {ledger_table} WHERE fecha IS NOT NULL GROUP BY fecha"""


DAILY_SUMMARY = daily_summary_sql("transaccion")

LATEST_TRANSACTIONS = """
SELECT (row_number() OVER (ORDER BY fecha DESC NULLS LAST, id))::INT AS posicion, id, fecha, monto, tipo, anomalia
FROM transaccion QUALIFY posicion <= 5"""

PAGED_LEDGER = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY fecha DESC, id) - 1 AS n, (count(*) OVER () + 24) // 25 AS pages
    FROM transaccion WHERE year(fecha) = 2024)
SELECT id, n // 25 AS pagina, (n % 25 + 1)::INT AS posicion, fecha, monto, {format_pesos("monto")} AS monto_formateado, tipo,
    anomalia OR coalesce(monto, 0) > 2500 AS anomalia, tipo IS NOT DISTINCT FROM 'desconocido' AS tipo_desconocido,
    pages AS total_paginas, n // 25 + 1 < pages AS hay_siguiente
FROM placed"""

FIRST_PAGE = f"SELECT * FROM ({PAGED_LEDGER}) WHERE pagina = 0"

PAGE_RESPONSES = """
WITH requests AS (
    SELECT DISTINCT llamada_id, coalesce(consulta.desde, DATE '2024-01-01') AS desde,
        coalesce(consulta.hasta, DATE '2024-12-31') AS hasta, coalesce(consulta.pagina, 0) AS pagina,
        least(greatest(coalesce(consulta.tamano, 25), 1), 200) AS tamano
    FROM llamada WHERE recurso = 'transacciones'),
periods AS (
    SELECT desde, hasta, count(id) AS n, list(id ORDER BY fecha DESC, id) AS ids
    FROM (SELECT DISTINCT desde, hasta FROM requests) LEFT JOIN transaccion ON fecha BETWEEN desde AND hasta
    GROUP BY ALL)
SELECT llamada_id, pagina, tamano, n AS total_elementos, (n + tamano - 1) // tamano AS total_paginas,
    pagina >= 0 AND pagina < total_paginas - 1 AS hay_siguiente,
    CASE WHEN pagina >= 0 AND pagina < total_paginas THEN ids[pagina * tamano + 1:(pagina + 1) * tamano] ELSE []
    END AS ids
FROM requests JOIN periods USING (desde, hasta)"""
