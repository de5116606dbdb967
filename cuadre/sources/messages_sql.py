"""Message decoding as DuckDB common table expressions, for the reference SQL that the reports are tested against."""


def _string(name: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' THEN body ->> '{name}' END"
    )


def _long(name: str) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') LIKE '%BIGINT' THEN TRY_CAST(body ->> '{name}' AS BIGINT) END"


def _money(name: str) -> str:
    is_number = f"json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN {is_number} THEN TRY_CAST(body ->> '{name}' AS DECIMAL(19,2)) END"
    )


def _timestamp(name: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)"
    matches_pattern = f"regexp_full_match({_string(name)}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} THEN TRY_CAST(body ->> '{name}' AS TIMESTAMPTZ) END"


# Column name, JSON field name, extractor, and the initials of the event types that have the field.
_OPTIONAL_FIELDS = (
    ("ocurrido_en", "ocurridoEn", _timestamp, "SARC"),
    ("causa_evento_id", "causaEventoId", _string, "AR"),
    ("cuenta_origen", "cuentaOrigen", _long, "SA"),
    ("cuenta_destino", "cuentaDestino", _long, "SA"),
    ("monto", "monto", _money, "SA"),
    ("saldo_origen", "saldoOrigen", _money, "A"),
    ("saldo_destino", "saldoDestino", _money, "A"),
    ("procesado_por", "procesadoPor", _string, "AR"),
    ("motivo", "motivo", _string, "RC"),
    ("estado_final", "estadoFinal", _string, "C"),
    ("cupo_liberado", "cupoLiberado", _money, "C"),
)
_VALUES = ",\n".join(
    f"CASE WHEN contains('{type_codes}', kind) THEN {extract(name)} END AS {column}"
    for column, name, extract, type_codes in _OPTIONAL_FIELDS
)
_WRONG_TYPE = "\nOR ".join(
    f"(contains('{type_codes}', kind) AND json_type(body, '$.{name}') <> 'NULL' AND {column} IS NULL)"
    for column, name, _, type_codes in _OPTIONAL_FIELDS
)


def decoded(messages: str) -> str:
    """Return the CTEs that define ``judged``: the messages with their typed fields and decode error (``fault``)."""
    return f"""
    bodies AS (
        SELECT *,
            CASE WHEN json_valid(cuerpo) THEN CASE WHEN json_type(cuerpo) = 'OBJECT' THEN cuerpo::JSON END END AS body,
            CASE tipo || ' ' || topico
                WHEN 'TransferenciaSolicitada banco.transferencia.solicitada' THEN 'S'
                WHEN 'TransferenciaAplicada banco.transferencia.aplicada' THEN 'A'
                WHEN 'TransferenciaRechazada banco.transferencia.rechazada' THEN 'R'
                WHEN 'TransferenciaCerrada banco.transferencia.cerrada' THEN 'C' END AS kind
        FROM {messages}),
    typed AS (
        SELECT *, {_string("eventoId")} AS evento_id, {_string("transferenciaId")} AS transferencia_id, {_VALUES}
        FROM bodies),
    judged AS (
        SELECT *, CASE WHEN kind IS NULL THEN 'TIPO' WHEN body IS NULL THEN 'JSON'
            WHEN evento_id IS NULL OR transferencia_id IS NULL OR {_WRONG_TYPE} THEN 'CAMPO' END AS fault
        FROM typed)"""


MESSAGES = f"""{decoded("mensaje")},
    decodable AS (
        SELECT *, secuencia > min(secuencia) OVER (PARTITION BY evento_id) AS is_repeat
        FROM judged WHERE fault IS NULL),
    facts AS (
        SELECT *, coalesce(ocurrido_en, recibido_en) AS moment,
            CASE kind WHEN 'S' THEN 'PENDIENTE' WHEN 'A' THEN 'APLICADA_EN_CUENTAS'
                WHEN 'R' THEN 'RECHAZADA_EN_CUENTAS' ELSE estado_final END AS state,
            row_number() OVER (
                PARTITION BY transferencia_id
                ORDER BY moment, CASE kind WHEN 'S' THEN 1 WHEN 'C' THEN 3 ELSE 2 END, secuencia) AS place
        FROM decodable WHERE NOT is_repeat)"""
