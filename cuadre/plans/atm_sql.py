"""DuckDB SQL reference implementations of the ``atm`` reports, used for comparison in tests."""

SESSIONS = """
    operations AS (SELECT DISTINCT * FROM operacion_cajero),
    sessions AS (
        SELECT * FROM operations WHERE tipo = 'apertura' AND sesion IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sesion ORDER BY ocurrido_en, operacion_id) = 1),
    audited AS (
        SELECT r.* EXCLUDE (cuenta_id), s.cuenta_id,
            epoch_us(r.ocurrido_en) - epoch_us(s.ocurrido_en) AS transcurrido_us,
            CASE WHEN s.sesion IS NULL THEN 'SIN_SESION' WHEN transcurrido_us < 0 THEN 'ANTICIPADA'
                WHEN transcurrido_us > 120000000 THEN 'VENCIDA' WHEN r.terminal <> s.terminal THEN 'OTRO_TERMINAL'
                ELSE 'VIGENTE' END AS estado
        FROM operations r LEFT JOIN sessions s ON r.sesion = s.sesion WHERE r.tipo IN ('saldo', 'retiro'))"""

RULE_BREAKDOWN = """
SELECT terminal, timezone('America/Santiago', ocurrido_en)::DATE AS fecha,
    CASE WHEN coalesce(monto, 0) <= 0 THEN 'MONTO_INVALIDO' WHEN monto % 10000 <> 0 THEN 'MONTO_NO_DISPENSABLE'
        WHEN monto > 200000 THEN 'SOBRE_TOPE' ELSE 'DISPENSABLE' END AS codigo,
    count(*) AS solicitudes, coalesce(sum(monto), 0) AS monto_total
FROM (SELECT DISTINCT * FROM operacion_cajero) WHERE tipo = 'retiro' GROUP BY ALL"""

SESSION_AUDIT = f"WITH {SESSIONS} SELECT operacion_id, estado, cuenta_id, transcurrido_us FROM audited"
