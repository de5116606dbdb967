"""DuckDB reference queries that the tests use to check the final output of the consumers in ``monitors``."""

from cuadre.plans.atm_sql import SESSIONS
from cuadre.plans.ingest_sql import MATCHED_TRANSACTIONS
from cuadre.plans.ledger_sql import daily_summary_sql

DAILY_SUMMARY = daily_summary_sql("transaccion")

ALERTS = f"""
WITH {MATCHED_TRANSACTIONS}
SELECT secuencia, id, fecha, monto, tipo, duplicado_de, high AS sobre_umbral
FROM matched WHERE high OR duplicado_de IS NOT NULL"""

SESSION_SUMMARIES = f"""
WITH {SESSIONS}
SELECT sesion, s.cuenta_id, s.terminal, s.ocurrido_en AS abierta_en,
    count(*) FILTER (estado = 'VIGENTE' AND r.tipo = 'saldo') AS consultas,
    count(*) FILTER (estado = 'VIGENTE' AND r.tipo = 'retiro') AS retiros,
    coalesce(sum(r.monto) FILTER (estado = 'VIGENTE' AND r.tipo = 'retiro'), 0) AS monto_pedido,
    count(*) FILTER (estado <> 'VIGENTE') AS invalidas
FROM sessions s LEFT JOIN audited r USING (sesion) GROUP BY ALL"""

HEALTH_WINDOWS = """
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, terminada_en) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS inicio
    FROM (SELECT DISTINCT * FROM llamada))
SELECT canal, servicio, inicio, count(*) AS llamadas, count(*) FILTER (codigo = 503) AS ocupadas,
    count(*) FILTER (codigo IS NULL OR (codigo >= 500 AND codigo <> 503)) AS fallidas,
    count(*) FILTER (duracion_ms > if(canal = 'cajero', 1000, 2000)) AS lentas, max(duracion_ms) AS maximo_ms
FROM windowed GROUP BY ALL"""
