"""DuckDB reference queries that the tests compare the ``messaging`` reports against."""

from cuadre.sources.messages_sql import MESSAGES, decoded

NEXT_BATCH = """
SELECT (row_number() OVER (ORDER BY creado_en, evento_id))::INT AS posicion, evento_id, topico, transferencia_id,
    creado_en, intentos
FROM evento_saliente WHERE publicado_en IS NULL QUALIFY posicion <= 100"""

OUTBOX_DELIVERIES = f"""
WITH {MESSAGES}
SELECT evento_id,
    CASE WHEN publicado_en IS NULL THEN if(count(secuencia) = 0, 'PENDIENTE', 'SIN_MARCAR')
        ELSE ['PERDIDO', 'ENTREGADO', 'DUPLICADO'][least(count(secuencia), 2) + 1] END AS estado,
    count(secuencia) AS recibidos, epoch_us(min(recibido_en)) - epoch_us(creado_en) AS demora_us
FROM evento_saliente LEFT JOIN decodable USING (evento_id) GROUP BY evento_id, publicado_en, creado_en"""

PAYLOAD_FINDINGS = f"""
WITH queued AS (SELECT evento_id AS fila, transferencia_id AS id, topico, tipo, payload AS cuerpo FROM evento_saliente),
{decoded("queued")}
SELECT fila AS evento_id, e.id AS transferencia_id,
    CASE WHEN fault IS NOT NULL THEN 'ILEGIBLE_' || fault
        WHEN e.evento_id <> fila OR e.transferencia_id <> e.id THEN 'OTRO_ID' WHEN t.id IS NULL THEN 'SIN_TRANSFERENCIA'
        WHEN kind <> 'S' OR (e.cuenta_origen = t.cuenta_origen AND e.cuenta_destino = t.cuenta_destino
            AND e.monto = t.monto) THEN 'CORRECTO' ELSE 'OTROS_DATOS' END AS hallazgo,
    if(fault = 'JSON', json_object('ilegible', cuerpo)::VARCHAR, cuerpo) AS datos
FROM judged e LEFT JOIN transferencia t ON t.id = e.id"""

SUBSCRIPTION_COUNTERS = """
WITH deliveries AS (
    SELECT topico, recibido_en, entry.*,
        CASE WHEN entry.confirmado THEN 'acknowledged' WHEN entry.intentos >= 3 THEN 'dead' ELSE 'pending' END AS fate
    FROM (SELECT *, unnest(entregas) AS entry FROM mensaje) WHERE entry IS NOT NULL)
SELECT topico, suscripcion, count(*) AS recibidos, count(*) FILTER (fate = 'acknowledged') AS confirmados,
    count(*) FILTER (fate = 'dead') AS muertos, count(*) FILTER (fate = 'pending') AS pendientes,
    count(DISTINCT consumidor) AS consumidores, min(recibido_en) FILTER (fate = 'pending') AS pendiente_desde
FROM deliveries GROUP BY ALL"""

DEAD_DELIVERIES = f"""
WITH {MESSAGES}
SELECT secuencia, place::INT AS posicion, topico AS topico_original, entry.suscripcion, tipo, entry.intentos,
    coalesce(cuerpo, '(no es texto)') AS cuerpo, fault IS NULL AS decodificable
FROM (SELECT *, unnest(entregas) AS entry, generate_subscripts(entregas, 1) AS place FROM judged)
WHERE entry.intentos >= 3 AND entry.confirmado IS NOT TRUE"""
