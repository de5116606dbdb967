"""DuckDB reference queries for the final output of the ``saga`` consumers, used as expected results in tests."""

from cuadre.sources.messages_sql import MESSAGES

SENT_MESSAGES_WITHOUT_TIME = """
SELECT evento_id, row_number() OVER (ORDER BY creado_en, evento_id) AS orden, topico, tipo,
    transferencia_id AS correlacion, payload AS cuerpo, intentos::BIGINT + 1 AS intentos
FROM evento_saliente WHERE publicado_en IS NULL"""

CLOSED_TRANSFERS = f"""
WITH {MESSAGES},
answers AS (
    SELECT * FROM decodable WHERE kind IN ('A', 'R')
    QUALIFY secuencia = min(secuencia) OVER (PARTITION BY transferencia_id))
SELECT id AS transferencia_id, CASE kind WHEN 'A' THEN 'COMPLETADA' WHEN 'R' THEN 'RECHAZADA' ELSE estado END AS estado,
    if(kind IS NULL, t.motivo, a.motivo) AS motivo, secuencia AS cerrada_por,
    CASE kind WHEN 'A' THEN 0 WHEN 'R' THEN t.monto END AS cupo_liberado
FROM transferencia t LEFT JOIN answers a ON a.transferencia_id = CASE WHEN estado = 'PENDIENTE' THEN id END"""
