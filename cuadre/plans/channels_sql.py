"""DuckDB reference queries that the tests compare the ``channels`` reports against."""

from cuadre.plans.accounts_sql import AGE_SEGMENT, TYPE_TOTALS
from cuadre.plans.ledger_sql import format_pesos


def mean_amount(count_expr: str) -> str:
    """Return SQL for the mean of ``monto`` over ``count_expr`` rows, rounded half up to the nearest cent."""
    total_cents = "(sum(monto) * 100)::HUGEINT"
    mean_cents = f"sign({total_cents}) * ((2 * abs({total_cents}) + {count_expr}) // (2 * nullif({count_expr}, 0)))"
    return f"(coalesce({mean_cents}, 0)::DECIMAL(30,0) * 0.01)::DECIMAL(19,2)"


PORTFOLIO = f"""
SELECT cuenta_id, nombre AS titular, tipo AS tipo_cuenta, saldo_final AS saldo,
    {format_pesos("saldo_final")} AS saldo_formateado, edad, {AGE_SEGMENT} AS segmento_etario,
    cantidad_movimientos, total_depositos, total_retiros, monto_promedio,
    CASE WHEN tipo = 'desconocido' THEN 'tipo de cuenta no clasificado en el origen'
        WHEN edad IS NULL THEN 'edad ausente o fuera de rango en el origen' END AS observacion_calidad
FROM (
    SELECT cuenta.*, count(id) AS cantidad_movimientos, {TYPE_TOTALS}, {mean_amount("count(id)")} AS monto_promedio
    FROM cuenta LEFT JOIN movimiento_anual USING (cuenta_id) GROUP BY ALL)"""


def _responses_sql(resource: str, details_sql: str) -> str:
    return f"""
WITH details AS ({details_sql}),
calls AS (
    SELECT DISTINCT llamada_id, cuenta_id, CASE WHEN usuario IS NULL THEN 401
        WHEN cuenta_id IS NULL THEN 403
        WHEN (cuenta_id = cuenta_token OR list_contains(roles_token, 'EJECUTIVO')) IS NOT TRUE THEN 403
        WHEN cuenta_id NOT IN (SELECT cuenta_id FROM cuenta) THEN 404 ELSE 200 END AS estado
    FROM llamada WHERE canal = 'web' AND recurso = '{resource}')
SELECT calls.*, details.* EXCLUDE (cuenta_id)
FROM calls LEFT JOIN details ON details.cuenta_id = CASE WHEN estado = 200 THEN calls.cuenta_id END"""


ACCOUNT_DETAILS = _responses_sql(
    "detalle",
    """
    SELECT cuenta_id, nombre AS titular, saldo_final AS saldo, count(id) AS cantidad_movimientos,
        coalesce((list(id ORDER BY fecha DESC NULLS LAST, id) FILTER (id IS NOT NULL))[:5], []) AS recientes
    FROM cuenta LEFT JOIN movimiento_anual USING (cuenta_id) GROUP BY ALL""",
)

REQUESTED_STATEMENTS = _responses_sql(
    "estado_anual",
    f"""
    SELECT cuenta_id, nombre AS titular, {TYPE_TOTALS}, total_depositos - total_retiros - total_compras AS saldo_neto,
        count(id) AS cantidad_movimientos
    FROM cuenta LEFT JOIN (SELECT * FROM movimiento_anual WHERE year(fecha) = 2024) USING (cuenta_id)
    GROUP BY cuenta_id, nombre""",
)

ITEMISED_STATEMENTS = f"""
WITH items AS (
    SELECT * FROM cuenta LEFT JOIN (SELECT * FROM movimiento_anual WHERE year(fecha) = 2024) USING (cuenta_id)),
headers AS (
    SELECT cuenta_id, {TYPE_TOTALS}, total_depositos - total_retiros - total_compras AS saldo_neto,
        count(id) AS cantidad_movimientos
    FROM items GROUP BY cuenta_id)
SELECT cuenta_id, count(id) OVER (PARTITION BY cuenta_id ORDER BY fecha, id) AS posicion, nombre AS titular,
    headers.* EXCLUDE (cuenta_id), id AS movimiento_id, fecha, tipo_transaccion AS transaccion, monto, descripcion
FROM items JOIN headers USING (cuenta_id)"""

MOBILE_SUMMARIES = """
WITH latest AS (
    SELECT cuenta_id,
        list({fecha: fecha, monto: monto, tipo: tipo_transaccion} ORDER BY fecha DESC NULLS LAST, id)[:5] AS ultimos
    FROM movimiento_anual GROUP BY cuenta_id)
SELECT cuenta_id, saldo_final AS saldo, 'CLP' AS moneda, coalesce(ultimos, []) AS ultimos
FROM cuenta LEFT JOIN latest USING (cuenta_id)"""
