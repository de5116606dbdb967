"""DuckDB SQL reference implementations of the ``accounts`` reports, used for comparison in tests."""

_MOVEMENT_TYPE = "CASE WHEN strlen(tipo_transaccion) = length(tipo_transaccion) THEN lower(tipo_transaccion) END"

TYPE_TOTALS = f"""
    coalesce(sum(monto) FILTER ({_MOVEMENT_TYPE} = 'deposito'), 0) AS total_depositos,
    coalesce(sum(monto) FILTER ({_MOVEMENT_TYPE} = 'retiro'), 0) AS total_retiros,
    coalesce(sum(monto) FILTER ({_MOVEMENT_TYPE} = 'compra'), 0) AS total_compras"""

AGE_SEGMENT = """
    CASE WHEN edad IS NULL THEN 'sin informacion' WHEN edad < 30 THEN 'joven' WHEN edad < 60 THEN 'adulto'
    ELSE 'senior' END"""

INTEREST_RATE = "CASE tipo WHEN 'ahorro' THEN 0.005 WHEN 'prestamo' THEN 0.015 END"

MOVEMENT_HISTORY = """
SELECT id, cuenta_id, row_number() OVER history AS posicion, fecha, tipo_transaccion, monto,
    sum(coalesce(monto, 0)) OVER history AS acumulado
FROM movimiento_anual SEMI JOIN cuenta USING (cuenta_id)
WINDOW history AS (PARTITION BY cuenta_id ORDER BY fecha NULLS LAST, id)"""

TOP_BALANCE = """
SELECT cuenta_id, nombre AS titular, tipo AS tipo_cuenta, saldo_final AS saldo
FROM cuenta WHERE saldo_final IS NOT NULL ORDER BY saldo_final DESC, cuenta_id LIMIT 1"""

ANNUAL_TOTALS = f"""
SELECT ['CUENTA', 'ANIO', 'TOTAL'][1 + grouping(anio) + grouping(cuenta_id)] AS nivel, cuenta_id, anio, {TYPE_TOTALS},
    total_depositos + total_retiros + total_compras AS saldo_neto,
    total_depositos - total_retiros - total_compras AS saldo_neto_web, count(*) AS cantidad_movimientos
FROM (SELECT *, year(fecha)::INT AS anio FROM movimiento_anual)
WHERE cuenta_id IS NOT NULL AND fecha IS NOT NULL AND {_MOVEMENT_TYPE} IN ('deposito', 'retiro', 'compra')
GROUP BY ROLLUP (anio, cuenta_id)"""

SEGMENT_TOTALS = f"""
WITH activity AS (SELECT cuenta_id, count(*) AS n, sum(monto) AS amount FROM movimiento_anual GROUP BY cuenta_id)
SELECT CASE WHEN tipo IN ('ahorro', 'prestamo') THEN tipo ELSE 'desconocido' END AS tipo,
    {AGE_SEGMENT} AS segmento_etario, count(*) AS cuentas, coalesce(sum(saldo_final), 0) AS saldo_total,
    coalesce(sum(round(saldo_final * {INTEREST_RATE}, 2)) FILTER (saldo_final >= 0), 0) AS interes_proximo,
    coalesce(sum(n), 0)::BIGINT AS movimientos, coalesce(sum(amount), 0) AS monto_movimientos,
    count(*) - count(n) AS cuentas_sin_movimientos
FROM cuenta LEFT JOIN activity USING (cuenta_id) GROUP BY 1, 2"""

PROJECTED_INTEREST = f"""
WITH RECURSIVE runs (cuenta_id, rate, periodo, saldo_inicial, saldo_final) AS (
    SELECT cuenta_id, {INTEREST_RATE}, 0, NULL::DECIMAL(30,2), saldo_final::DECIMAL(30,2)
    FROM cuenta WHERE tipo IN ('ahorro', 'prestamo') AND saldo_final >= 0
    UNION ALL
    SELECT cuenta_id, rate, periodo + 1, saldo_final, saldo_final + round(saldo_final * rate, 2)
    FROM runs WHERE periodo < 12)
SELECT cuenta_id, periodo, saldo_inicial::DECIMAL(38,2) AS saldo_inicial,
    (saldo_final - saldo_inicial)::DECIMAL(38,2) AS interes, saldo_final::DECIMAL(38,2) AS saldo_final
FROM runs WHERE periodo > 0"""

UNKNOWN_ACCOUNTS = """
WITH used AS (
    SELECT cuenta_id FROM llamada UNION SELECT cuenta_id FROM movimiento_anual
    UNION SELECT cuenta_origen FROM solicitud_transferencia UNION SELECT cuenta_destino FROM solicitud_transferencia)
SELECT cuenta_id,
    (SELECT count(DISTINCT llamada_id) FROM llamada l WHERE l.cuenta_id = u.cuenta_id) AS llamadas,
    (SELECT count(*) FROM movimiento_anual m WHERE m.cuenta_id = u.cuenta_id) AS movimientos,
    (SELECT coalesce(sum(monto), 0) FROM movimiento_anual m WHERE m.cuenta_id = u.cuenta_id) AS monto_movimientos,
    (SELECT count(*) FROM solicitud_transferencia WHERE cuenta_origen = u.cuenta_id) AS como_origen,
    (SELECT count(*) FROM solicitud_transferencia WHERE cuenta_destino = u.cuenta_id) AS como_destino
FROM used u ANTI JOIN cuenta USING (cuenta_id) WHERE cuenta_id IS NOT NULL"""
