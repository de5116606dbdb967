"""DuckDB reference queries that the tests compare the ``ingest`` reports against."""

from cuadre.operators.routing_sql import (
    LENIENT_ALL,
    STRICT_ACCOUNTS,
    STRICT_MOVEMENTS,
    STRICT_TRANSACTIONS,
)

VALIDATED_TRANSACTIONS = f"""
WITH {STRICT_TRANSACTIONS}
SELECT secuencia, desenlace, etapa, campo, id, fecha, monto, tipo FROM transaction_lines WHERE etapa IS NULL
UNION ALL BY NAME SELECT secuencia, desenlace, etapa, campo FROM transaction_lines WHERE etapa IS NOT NULL"""

VALIDATED_ACCOUNTS = f"""
WITH {STRICT_ACCOUNTS}
SELECT secuencia, desenlace, etapa, campo, cuenta_id, nombre, saldo, edad, tipo FROM account_lines WHERE etapa IS NULL
UNION ALL BY NAME SELECT secuencia, desenlace, etapa, campo FROM account_lines WHERE etapa IS NOT NULL"""

VALIDATED_MOVEMENTS = f"""
WITH {STRICT_MOVEMENTS}
SELECT secuencia, desenlace, etapa, campo, cuenta_id, fecha, tipo AS tipo_transaccion, monto, descripcion
FROM movement_lines WHERE etapa IS NULL
UNION ALL BY NAME SELECT secuencia, desenlace, etapa, campo FROM movement_lines WHERE etapa IS NOT NULL"""

MATCHED_TRANSACTIONS = f"""{STRICT_TRANSACTIONS},
    matched AS (
        SELECT *, exact > 2500 AS high,
            nullif(first_value(id) OVER (PARTITION BY fecha, exact, tipo ORDER BY secuencia), id) AS duplicado_de,
            concat_ws('|', fecha, rtrim(rtrim(exact::VARCHAR, '0'), '.'), tipo) AS match_key
        FROM written_transactions)"""

FLAGGED_TRANSACTIONS = f"""
WITH {MATCHED_TRANSACTIONS}
SELECT secuencia, id, fecha, monto, tipo, duplicado_de, high OR duplicado_de IS NOT NULL AS anomalia,
    CASE WHEN high AND duplicado_de IS NOT NULL
            THEN 'posible duplicado de (' || match_key || ') y monto sobre el umbral 2500'
        WHEN duplicado_de IS NOT NULL THEN 'posible duplicado de (' || match_key || ')'
        WHEN high THEN 'monto ' || f[3] || ' supera el umbral 2500' END AS motivo_anomalia
FROM matched"""

NOTED_ACCOUNTS = f"""{STRICT_ACCOUNTS},
    owned AS (
        SELECT *, concat_ws('|', nombre, saldo, edad, tipo) AS match_key,
            nullif(first_value(cuenta_id) OVER (PARTITION BY match_key ORDER BY secuencia), cuenta_id) AS duplicado_de
        FROM written_accounts),
    noted AS (
        SELECT *, nullif(concat_ws(' ; ',
            'posible duplicado de la cuenta ' || duplicado_de || ' (' || match_key || ')',
            CASE WHEN saldo = 0 THEN 'saldo inicial en cero, interes 0' END,
            CASE WHEN edad >= 80 THEN 'edad ' || edad || ' alcanza el limite de revision (80)' END), '') AS observacion
        FROM owned)"""

REVIEW_NOTES = f"""
WITH {NOTED_ACCOUNTS}
SELECT secuencia, cuenta_id, duplicado_de, observacion FROM noted WHERE observacion IS NOT NULL"""

LENIENT_ACCOUNTS = f"WITH {LENIENT_ALL} SELECT * FROM kept_accounts"
LENIENT_TRANSACTIONS = f"WITH {LENIENT_ALL} SELECT * FROM kept_transactions"
LENIENT_MOVEMENTS = f"WITH {LENIENT_ALL} SELECT * FROM kept_movements"
