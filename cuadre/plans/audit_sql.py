"""DuckDB SQL reference implementations of the ``audit`` reports, used for comparison in tests."""

from cuadre.sources.messages_sql import MESSAGES

STATE = "coalesce(last(state ORDER BY place) FILTER (state IS NOT NULL), 'DESCONOCIDO')"
COMPENSATED = (
    "coalesce(last(cupo_liberado ORDER BY place) FILTER (kind = 'C') > 0, false)"
)

REBUILT_STATES = f"""
WITH {MESSAGES},
narrated AS (
    SELECT *, CASE kind WHEN 'S' THEN '1. solicitada: cupo reservado'
        WHEN 'A' THEN '2. aplicada por ' || coalesce(procesado_por, 'null')
        WHEN 'R' THEN '2. rechazada por ' || coalesce(procesado_por, 'null') || ': ' || coalesce(motivo, 'null')
        ELSE '3. cerrada '
            || coalesce(last_value(state IGNORE NULLS) OVER (PARTITION BY transferencia_id ORDER BY place),
                'DESCONOCIDO')
            || if(cupo_liberado > 0,
                ': COMPENSACION, cupo liberado ' || rtrim(rtrim(cupo_liberado::VARCHAR, '0'), '.'), '')
        END AS step
    FROM facts)
SELECT transferencia_id, {STATE} AS estado, last(coalesce(monto, 0) ORDER BY place) FILTER (kind = 'S') AS monto,
    last(procesado_por ORDER BY place) FILTER (kind IN ('A', 'R')) AS procesado_por,
    last(motivo ORDER BY place) FILTER (kind = 'R') AS motivo, {COMPENSATED} AS compensada,
    list(step ORDER BY place) AS pasos
FROM narrated GROUP BY transferencia_id"""

TIMELINES = f"""
WITH {MESSAGES}
SELECT transferencia_id, count(*) AS cantidad,
    list(struct_pack(secuencia, tipo, ocurrido_en := moment, datos := cuerpo) ORDER BY place) AS eventos
FROM facts GROUP BY transferencia_id"""

OUT_OF_ORDER_EVENTS = f"""
WITH {MESSAGES},
arrived AS (SELECT *, row_number() OVER (PARTITION BY transferencia_id ORDER BY secuencia) AS arrival FROM facts)
SELECT e.evento_id, transferencia_id, e.tipo, e.place AS posicion_hecho, e.arrival AS posicion_llegada,
    count(*) AS adelantados
FROM arrived e JOIN arrived o USING (transferencia_id) WHERE o.place < e.place AND o.arrival > e.arrival GROUP BY ALL"""

STEP_LATENCIES = f"""
WITH {MESSAGES}
SELECT transferencia_id, min(moment) FILTER (kind = 'S') AS solicitada_en,
    min(moment) FILTER (kind IN ('A', 'R')) AS respondida_en, min(moment) FILTER (kind = 'C') AS cerrada_en,
    epoch_us(respondida_en) - epoch_us(solicitada_en) AS respuesta_us,
    epoch_us(cerrada_en) - epoch_us(respondida_en) AS cierre_us,
    epoch_us(cerrada_en) - epoch_us(solicitada_en) AS total_us
FROM facts GROUP BY transferencia_id"""

RECONCILED_STATES = f"""
WITH {MESSAGES},
rebuilt AS (
    SELECT transferencia_id AS id, {STATE} AS implied, last(monto ORDER BY place) FILTER (kind = 'S') AS requested
    FROM facts GROUP BY transferencia_id)
SELECT id AS transferencia_id, estado AS estado_informado, implied AS estado_reconstruido,
    CASE WHEN estado IS NULL THEN 'SIN_REGISTRO' WHEN implied IS NULL THEN 'SIN_EVENTOS'
        WHEN estado = implied THEN 'COINCIDE'
        WHEN estado = 'PENDIENTE' AND implied IN ('APLICADA_EN_CUENTAS', 'RECHAZADA_EN_CUENTAS') THEN 'EN_CURSO'
        ELSE 'DIFIERE' END AS veredicto,
    (monto - requested)::DECIMAL(38,2) AS diferencia_monto
FROM transferencia FULL JOIN rebuilt USING (id)"""

CAUSE_LINKS = f"""
WITH {MESSAGES},
requests AS (SELECT * FROM facts WHERE kind = 'S'), answers AS (SELECT * FROM facts WHERE kind IN ('A', 'R'))
SELECT a.evento_id, a.tipo, a.transferencia_id, a.causa_evento_id AS causa_id,
    CASE WHEN r.transferencia_id = a.transferencia_id THEN 'ENLAZADA'
        WHEN r.evento_id IS NOT NULL THEN 'OTRA_TRANSFERENCIA' ELSE 'SIN_CAUSA' END AS enlace,
    epoch_us(a.moment) - epoch_us(r.moment) AS demora_us
FROM answers a LEFT JOIN requests r ON a.causa_evento_id = r.evento_id
UNION ALL
SELECT evento_id, tipo, transferencia_id, NULL, 'SIN_RESPUESTA', NULL
FROM requests r WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.causa_evento_id = r.evento_id)"""

_EVENT_COUNTS = """
    count(*) FILTER (NOT is_repeat) AS eventos, count(*) FILTER (is_repeat) AS repetidos,
    count(DISTINCT transferencia_id) FILTER (NOT is_repeat) AS transferencias"""

EVENT_TYPE_TOTALS = f"""
WITH {MESSAGES},
kinds AS (SELECT 'Transferencia' || unnest(['Solicitada', 'Aplicada', 'Rechazada', 'Cerrada']) AS tipo)
SELECT tipo, {_EVENT_COUNTS} FROM kinds LEFT JOIN decodable USING (tipo) GROUP BY tipo
UNION ALL SELECT 'TOTAL', {_EVENT_COUNTS} FROM decodable"""

INSTANCE_TOTALS = f"""
WITH {MESSAGES}
SELECT procesado_por AS instancia, count(*) FILTER (kind = 'A' AND NOT is_repeat) AS aplicadas,
    count(*) FILTER (kind = 'R' AND NOT is_repeat) AS rechazadas, count(*) FILTER (is_repeat) AS duplicados,
    count(*) AS procesados, count(*) / sum(count(*)) OVER () AS proporcion
FROM decodable WHERE kind IN ('A', 'R') GROUP BY procesado_por"""

RESPONSE_TRIAGE = f"""
WITH {MESSAGES}
SELECT secuencia, tipo, transferencia_id, estado AS estado_guardado,
    CASE WHEN id IS NULL THEN 'DESCONOCIDA' WHEN estado <> 'PENDIENTE' THEN 'YA_CERRADA'
        WHEN row_number() OVER arrival = 1 THEN 'CIERRA' WHEN tipo = first_value(tipo) OVER arrival THEN 'REPETIDA'
        ELSE 'CONTRADICTORIA' END AS clase
FROM decodable LEFT JOIN transferencia ON id = transferencia_id WHERE kind IN ('A', 'R')
WINDOW arrival AS (PARTITION BY transferencia_id ORDER BY secuencia)"""

COMPENSATION_FINDINGS = f"""
WITH {MESSAGES},
audited AS (
    SELECT id AS transferencia_id, estado, if(estado = 'RECHAZADA', t.monto, 0) AS esperado,
        coalesce(sum(cupo_liberado), 0) AS liberado, count(evento_id) AS cierres
    FROM transferencia t LEFT JOIN facts ON id = facts.transferencia_id AND kind = 'C'
    WHERE estado IN ('COMPLETADA', 'RECHAZADA') GROUP BY ALL)
SELECT *, CASE WHEN cierres = 0 THEN 'SIN_CIERRE' WHEN cierres > 1 THEN 'CIERRE_MULTIPLE'
    WHEN liberado < esperado THEN 'LIBERA_MENOS' ELSE 'LIBERA_MAS' END AS hallazgo
FROM audited WHERE cierres <> 1 OR liberado <> esperado"""
