"""DuckDB reference queries for the final output of the ``topics`` consumers, used as expected results in tests."""

from cuadre.plans.audit_sql import COMPENSATED, STATE
from cuadre.sources.messages_sql import MESSAGES

AUDIT_LOG = f"""
WITH {MESSAGES}
SELECT evento_id, secuencia, tipo, topico, transferencia_id, cuerpo AS payload, moment AS ocurrido_en, recibido_en
FROM facts"""

PROJECTED_STATES = f"""
WITH {MESSAGES}
SELECT transferencia_id, {STATE} AS estado, {COMPENSATED} AS compensada, count(*) AS eventos,
    min(moment) AS primero_en, max(moment) AS ultimo_en
FROM facts GROUP BY transferencia_id"""

ANSWER_DEADLINES = f"""
WITH {MESSAGES}
SELECT r.evento_id, r.transferencia_id, r.moment AS solicitada_en, a.evento_id AS respuesta_id,
    a.tipo AS respuesta_tipo, a.evento_id IS NULL AS vencida
FROM facts r LEFT JOIN facts a
    ON a.causa_evento_id = r.evento_id AND abs(epoch_us(a.moment) - epoch_us(r.moment)) <= 60000000
WHERE r.kind = 'S' QUALIFY row_number() OVER (PARTITION BY r.evento_id ORDER BY a.moment, a.secuencia) = 1"""

DEAD_LETTERS = f"""
WITH {MESSAGES}
SELECT secuencia, topico AS topico_original, tipo, fault AS motivo, cuerpo FROM judged WHERE fault IS NOT NULL"""

TYPED_EVENTS = f"""
WITH {MESSAGES}
SELECT secuencia, tipo, evento_id, transferencia_id, ocurrido_en, causa_evento_id, cuenta_origen, cuenta_destino, monto,
    saldo_origen, saldo_destino, procesado_por, motivo, estado_final, cupo_liberado
FROM decodable"""
