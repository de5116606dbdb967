"""DuckDB reference query that the tests use to verify the job in ``recovery``."""

from cuadre.sources.messages_sql import MESSAGES

RECOVERY_ACTIONS = f"""
WITH {MESSAGES},
answers AS (
    SELECT DISTINCT ON (transferencia_id) transferencia_id, evento_id, kind, motivo
    FROM decodable WHERE kind IN ('A', 'R') ORDER BY secuencia),
requests AS (
    SELECT DISTINCT ON (transferencia_id) transferencia_id, evento_id, publicado_en
    FROM evento_saliente WHERE tipo = 'TransferenciaSolicitada' ORDER BY creado_en, evento_id)
SELECT id AS transferencia_id,
    CASE WHEN kind IS NOT NULL THEN 'CERRAR' WHEN requests.evento_id IS NULL THEN 'REVISAR'
        WHEN publicado_en IS NULL THEN 'ESPERAR' ELSE 'REENVIAR' END AS accion,
    coalesce(answers.evento_id, requests.evento_id) AS evento_id,
    CASE kind WHEN 'A' THEN 'COMPLETADA' WHEN 'R' THEN 'RECHAZADA' ELSE estado END AS estado, answers.motivo,
    CASE kind WHEN 'A' THEN 0 WHEN 'R' THEN monto END AS cupo_liberado
FROM transferencia LEFT JOIN answers ON answers.transferencia_id = id
    LEFT JOIN requests ON requests.transferencia_id = id
WHERE transferencia.estado = 'PENDIENTE'"""
