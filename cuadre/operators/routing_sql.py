"""Strict and lenient parsing as DuckDB CTEs, used by the reference SQL that the reports are tested against.

Amounts are exact to 20 decimal places here.
"""


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def _amount(expr: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') THEN TRY_CAST({expr} AS DECIMAL(35,20)) END"


def _fields(table: str, strict: bool) -> str:
    """Build a subquery that splits each data line into the field list ``f`` and parses the second field as a date."""
    if strict:
        parts = """regexp_extract_all(',' || contenido, ',((?:[^,"]|"[^"]*"?)*)', 1)"""
        unquoted = _trim("""replace(x[2:-2], '""', '"')""")
        cleaned = f"""CASE WHEN x LIKE '"%"' THEN {unquoted} ELSE x END"""
    else:
        parts = "string_split(contenido, ',')"
        cleaned = "x"
    clamp_condition = "f[2][5] <> '-'" if strict else "true"
    return f"""(
        SELECT *,
            list_transform(list_transform({parts}, lambda x: {_trim("x")}), lambda x: nullif({cleaned}, '')) AS f,
            CASE
                WHEN regexp_replace(f[2], '[0-9]', '9', 'g') IN ('9999-99-99', '9999/99/99')
                THEN regexp_split_to_array(f[2], '[-/]')
                WHEN regexp_replace(f[2], '[0-9]', '9', 'g') IN ('99-99-9999', '99/99/9999')
                THEN list_reverse(regexp_split_to_array(f[2], '[-/]'))
            END::INT[] AS ymd,
            CASE WHEN ymd[1] >= 1 AND ymd[2] BETWEEN 1 AND 12 AND ymd[3] BETWEEN 1 AND 31
                THEN day(last_day(make_date(ymd[1], ymd[2], 1))) END AS month_days,
            CASE WHEN ymd[3] <= month_days OR (ymd[3] > month_days AND {clamp_condition})
                THEN make_date(ymd[1], ymd[2], least(ymd[3], month_days)) END AS fecha
        FROM {table} WHERE linea <> 1)"""


def _routing_ctes(name: str, parse_query: str, filtered: str = "false") -> str:
    return f"""
    {name}_lines AS (
        SELECT *, failed[1] AS etapa, failed[2] AS campo,
            CASE WHEN failed IS NOT NULL THEN 'DESCARTADA' WHEN {filtered} THEN 'FILTRADA' ELSE 'ESCRITA'
            END AS desenlace
        FROM ({parse_query})),
    written_{name}s AS (SELECT * FROM {name}_lines WHERE desenlace = 'ESCRITA')"""


STRICT_TRANSACTIONS = _routing_ctes(
    "transaction",
    f"""SELECT *, {_integer("f[1]")} AS id, {_amount("f[3]")} AS exact, round(exact, 2)::DECIMAL(19,2) AS monto,
        CASE WHEN strlen(f[4]) = length(f[4]) THEN lower(f[4]) END AS tipo,
        CASE WHEN len(f) <> 4 THEN ['LECTURA', 'campos'] WHEN id IS NULL THEN ['LECTURA', 'id']
            WHEN fecha IS NULL THEN ['LECTURA', 'fecha'] WHEN exact IS NULL THEN ['LECTURA', 'monto']
            WHEN coalesce(tipo, '') NOT IN ('debito', 'credito') THEN ['PROCESO', 'tipo'] END AS failed
    FROM {_fields("archivo_transacciones", strict=True)}""",
    filtered="exact <= 0",
)

STRICT_ACCOUNTS = _routing_ctes(
    "account",
    f"""SELECT *, {_integer("f[1]")} AS cuenta_id, f[2] AS nombre, {_amount("f[3]")} AS exact,
        round(exact, 2)::DECIMAL(19,2) AS saldo, {_integer("f[4]", "INT")} AS edad,
        CASE WHEN strlen(f[5]) = length(f[5]) THEN lower(f[5]) END AS tipo,
        CASE WHEN len(f) <> 5 THEN ['LECTURA', 'campos'] WHEN cuenta_id IS NULL THEN ['LECTURA', 'cuenta_id']
            WHEN nombre IS NULL THEN ['LECTURA', 'nombre'] WHEN exact IS NULL THEN ['LECTURA', 'saldo']
            WHEN edad IS NULL THEN ['LECTURA', 'edad'] WHEN exact < 0 THEN ['PROCESO', 'saldo']
            WHEN coalesce(tipo, '') NOT IN ('ahorro', 'prestamo') THEN ['PROCESO', 'tipo'] END AS failed
    FROM {_fields("archivo_cuentas", strict=True)}""",
)

STRICT_MOVEMENTS = _routing_ctes(
    "movement",
    f"""SELECT *, {_integer("f[1]")} AS cuenta_id, {_amount("f[4]")} AS exact, round(exact, 2)::DECIMAL(19,2) AS monto,
        CASE WHEN strlen(f[3]) = length(f[3]) THEN lower(f[3]) END AS tipo, f[5] AS descripcion,
        CASE WHEN len(f) <> 5 THEN ['LECTURA', 'campos'] WHEN cuenta_id IS NULL THEN ['LECTURA', 'cuenta_id']
            WHEN fecha IS NULL THEN ['LECTURA', 'fecha'] WHEN exact IS NULL THEN ['LECTURA', 'monto']
            WHEN coalesce(tipo, '') NOT IN ('deposito', 'retiro', 'compra') THEN ['PROCESO', 'transaccion']
        END AS failed
    FROM {_fields("archivo_movimientos", strict=True)}""",
)

_OUTCOME_COLUMNS = "secuencia, archivo, linea, contenido, desenlace, etapa, campo"

STRICT_ALL = f"""{STRICT_TRANSACTIONS}, {STRICT_ACCOUNTS}, {STRICT_MOVEMENTS},
    all_lines AS (
        SELECT 'archivo_transacciones' AS fuente, {_OUTCOME_COLUMNS} FROM transaction_lines
        UNION ALL SELECT 'archivo_cuentas', {_OUTCOME_COLUMNS} FROM account_lines
        UNION ALL SELECT 'archivo_movimientos', {_OUTCOME_COLUMNS} FROM movement_lines)"""

LENIENT_ALL = f"""
    lenient_fields AS (
        SELECT 'archivo_transacciones' AS fuente, 4 AS needed, f[3] AS amount, *
        FROM {_fields("archivo_transacciones", strict=False)}
        UNION ALL SELECT 'archivo_cuentas', 5, f[3], * FROM {_fields("archivo_cuentas", strict=False)}
        UNION ALL SELECT 'archivo_movimientos', 5, f[4], * FROM {_fields("archivo_movimientos", strict=False)}),
    lenient_lines AS (
        SELECT *, {_integer("f[1]")} AS id, {_amount("amount")} AS exact, round(exact, 2)::DECIMAL(19,2) AS monto,
            CASE WHEN strlen(f[needed]) = length(f[needed]) THEN lower(f[needed]) END AS last_field,
            CASE WHEN len(f) < needed THEN 'IGNORADA'
                WHEN id IS NULL OR exact IS NULL THEN 'DESCARTADA'
                WHEN fuente <> 'archivo_cuentas' AND fecha IS NULL THEN 'DESCARTADA'
                WHEN fuente = 'archivo_transacciones' AND exact <= 0 THEN 'DESCARTADA'
                ELSE 'CONSERVADA' END AS tolerante
        FROM lenient_fields),
    kept_accounts AS (
        SELECT id AS cuenta_id, f[2] AS nombre, monto AS saldo_inicial,
            CASE WHEN {_integer("f[4]", "INT")} BETWEEN 0 AND 120 THEN f[4]::INT END AS edad,
            CASE WHEN last_field IN ('ahorro', 'prestamo') THEN last_field ELSE 'desconocido' END AS tipo,
            monto AS saldo_final
        FROM lenient_lines WHERE fuente = 'archivo_cuentas' AND tolerante = 'CONSERVADA'
        QUALIFY secuencia = max(secuencia) OVER (PARTITION BY id)),
    kept_transactions AS (
        SELECT id, fecha, monto,
            CASE WHEN last_field IN ('debito', 'credito') THEN last_field ELSE 'desconocido' END AS tipo,
            false AS anomalia
        FROM lenient_lines WHERE fuente = 'archivo_transacciones' AND tolerante = 'CONSERVADA'
        QUALIFY secuencia = max(secuencia) OVER (PARTITION BY id)),
    kept_movements AS (
        SELECT secuencia, id AS cuenta_id, fecha, f[3] AS tipo_transaccion, monto, f[5] AS descripcion
        FROM lenient_lines WHERE fuente = 'archivo_movimientos' AND tolerante = 'CONSERVADA')"""
