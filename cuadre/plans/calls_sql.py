"""DuckDB reference queries that the tests compare the ``calls`` reports against."""

ACCESS_DECISIONS = """
SELECT DISTINCT llamada_id, usuario, canal, cuenta_id,
    CASE WHEN usuario IS NULL THEN 'SIN_TOKEN' WHEN cuenta_id IS NULL THEN 'DENEGADO'
        WHEN cuenta_id = cuenta_token THEN 'TITULAR'
        WHEN canal = 'web' AND recurso <> 'transferir' AND list_contains(roles_token, 'EJECUTIVO') THEN 'EJECUTIVO'
        ELSE 'DENEGADO' END AS decision,
    decision IN ('TITULAR', 'EJECUTIVO') AS permitido
FROM llamada WHERE recurso <> 'transacciones'"""

LATENCIES = """
SELECT canal, servicio, codigo, count(*) AS llamadas, count(duracion_ms) AS medidas,
    avg(duracion_ms) / 1000 AS promedio_s, max(duracion_ms) / 1000 AS maximo_s
FROM (SELECT DISTINCT * FROM llamada) GROUP BY ALL"""

BREAKER_WINDOWS = """
WITH windows AS (
    SELECT llamada_id, canal, servicio, (count(*) OVER recent)::INT AS ventana,
        (count(*) FILTER (coalesce(codigo, 500) >= 500) OVER recent)::INT AS fallidas,
        (count(*) FILTER (duracion_ms > if(canal = 'cajero', 1000, 2000)) OVER recent)::INT AS lentas
    FROM (SELECT DISTINCT * FROM llamada) WHERE codigo IS DISTINCT FROM 503
    WINDOW recent AS (PARTITION BY canal, servicio ORDER BY terminada_en, llamada_id ROWS 9 PRECEDING))
SELECT *, ventana >= 5 AND (fallidas >= ventana * if(canal = 'cajero', 0.34, 0.5) OR lentas >= ventana * 0.5) AS abrir
FROM windows"""

CONCURRENCY_PEAKS = """
WITH calls AS (
    SELECT DISTINCT llamada_id, canal, servicio, terminada_en, terminada_en - to_milliseconds(duracion_ms) AS inicio
    FROM llamada WHERE codigo IS DISTINCT FROM 503 AND duracion_ms > 0),
edges AS (
    SELECT canal, servicio, inicio AS instante, 1 AS cambio FROM calls
    UNION ALL SELECT canal, servicio, terminada_en, -1 FROM calls),
loads AS (
    SELECT *, sum(cambio) OVER (PARTITION BY canal, servicio ORDER BY instante) AS carga,
        if(canal = 'web' AND servicio = 'transferencias', 5, 20) AS limite
    FROM edges QUALIFY cambio = 1)
SELECT canal, servicio, (instante AT TIME ZONE 'America/Santiago')::DATE AS fecha, count(*) AS llamadas,
    max(carga)::BIGINT AS pico, first(instante ORDER BY carga DESC, instante) AS pico_en, limite,
    count(*) FILTER (carga >= limite) AS al_limite
FROM loads GROUP BY canal, servicio, fecha, limite"""
