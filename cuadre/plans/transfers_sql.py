"""DuckDB reference queries that the tests use to verify the ``transfers`` reports."""

ACCOUNT_CHECKS = """
SELECT solicitud_id,
    CASE WHEN o.cuenta_id IS NULL THEN 'ORIGEN_INEXISTENTE' WHEN d.cuenta_id IS NULL THEN 'DESTINO_INEXISTENTE'
        WHEN o.saldo_final IS NULL OR d.saldo_final IS NULL THEN 'SIN_SALDO' ELSE 'OK' END AS estado,
    o.saldo_final AS saldo_origen, d.saldo_final AS saldo_destino,
    (estado = 'OK' AND monto > 0 AND o.saldo_final >= monto) IS TRUE AS cubierta
FROM solicitud_transferencia
LEFT JOIN cuenta o ON o.cuenta_id = cuenta_origen LEFT JOIN cuenta d ON d.cuenta_id = cuenta_destino"""

QUOTA_USAGE = """
SELECT cuenta_origen || ':' || fecha AS cupo_id, cuenta_origen AS cuenta, fecha, count(*) AS transferencias,
    sum(monto) AS solicitado, coalesce(sum(monto) FILTER (estado = 'RECHAZADA'), 0) AS liberado,
    solicitado - liberado AS reservado, 500000 - reservado AS disponible
FROM transferencia GROUP BY cuenta_origen, fecha"""

STATUS_BOARD = """
SELECT count(*) - count(publicado_en) AS pendientes_de_publicar, count(publicado_en) AS publicados,
    min(creado_en) FILTER (publicado_en IS NULL) AS pendiente_desde,
    (SELECT count(*) FROM transferencia WHERE estado = 'PENDIENTE') AS transferencias_pendientes,
    (SELECT count(*) FROM transferencia WHERE estado = 'COMPLETADA') AS transferencias_completadas,
    (SELECT count(*) FROM transferencia WHERE estado = 'RECHAZADA') AS transferencias_rechazadas
FROM evento_saliente"""
