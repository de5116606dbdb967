"""The four transfer topics and the JSON bodies of their messages."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cuadre.functions.dates import JSON_TIMESTAMP_OPTIONS
from cuadre.functions.money import MONEY_TYPE
from cuadre.operators.keyed import evaluate_once
from cuadre.session import built_once
from cuadre.sources.tables import read_for_parsing

# Maps the column name of each body field to its JSON field name and SQL type.
BODY_FIELDS = {
    "evento_id": ("eventoId", "string"),
    "transferencia_id": ("transferenciaId", "string"),
    "ocurrido_en": ("ocurridoEn", "timestamp"),
    "causa_evento_id": ("causaEventoId", "string"),
    "cuenta_origen": ("cuentaOrigen", "bigint"),
    "cuenta_destino": ("cuentaDestino", "bigint"),
    "monto": ("monto", MONEY_TYPE),
    "saldo_origen": ("saldoOrigen", MONEY_TYPE),
    "saldo_destino": ("saldoDestino", MONEY_TYPE),
    "procesado_por": ("procesadoPor", "string"),
    "motivo": ("motivo", "string"),
    "estado_final": ("estadoFinal", "string"),
    "cupo_liberado": ("cupoLiberado", MONEY_TYPE),
}
_REQUIRED = ("evento_id", "transferencia_id")


@dataclass(frozen=True)
class EventType:
    """An event type's header value, topic, saga step and type-specific fields."""

    name: str
    topic: str
    step: int
    details: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """All body fields, in the order producers write them."""
        return (*_REQUIRED, *self.details, "ocurrido_en")


REQUESTED = EventType(
    "TransferenciaSolicitada",
    "banco.transferencia.solicitada",
    1,
    ("cuenta_origen", "cuenta_destino", "monto"),
)
APPLIED = EventType(
    "TransferenciaAplicada",
    "banco.transferencia.aplicada",
    2,
    (
        "causa_evento_id",
        "cuenta_origen",
        "cuenta_destino",
        "monto",
        "saldo_origen",
        "saldo_destino",
        "procesado_por",
    ),
)
REJECTED = EventType(
    "TransferenciaRechazada",
    "banco.transferencia.rechazada",
    2,
    ("causa_evento_id", "motivo", "procesado_por"),
)
CLOSED = EventType(
    "TransferenciaCerrada",
    "banco.transferencia.cerrada",
    3,
    ("estado_final", "motivo", "cupo_liberado"),
)
EVENT_TYPES = (REQUESTED, APPLIED, REJECTED, CLOSED)

# Column holding the decode error: TIPO (header), JSON (syntax) or CAMPO (invalid field). Null for valid messages.
DECODE_ERROR = "fallo"

MESSAGE_SCHEMA = (
    "secuencia bigint, topico string, tipo string, cuerpo string, recibido_en timestamp"
)
DEAD_LETTER_SCHEMA = "secuencia bigint, topico_original string, tipo string, motivo string, cuerpo string"

_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "1000000",
}
_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", **JSON_TIMESTAMP_OPTIONS}

# Regex per SQL type for JSON values that need no unescaping or rounding and cannot overflow.
_FAST_PATH_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "timestamp": f'"{_TIMESTAMP_PATTERN}"',
    "bigint": "(?:0|-?[1-9][0-9]{0,17})",
    MONEY_TYPE: r"-?(?:0|[1-9][0-9]{0,16})(?:\.[0-9]{1,2})?",
}


def body_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema for the given body fields."""
    return ", ".join(f"{column} {BODY_FIELDS[column][1]}" for column in columns)


def filter_by_topics(messages: DataFrame, *event_types: EventType) -> DataFrame:
    """Return the messages on the topics of ``event_types``, including undecodable ones."""
    return messages.filter(
        col("topico").isin([event_type.topic for event_type in event_types])
    )


def is_type(*event_types: EventType) -> Column:
    return col("tipo").isin([event_type.name for event_type in event_types])


def is_response() -> Column:
    return is_type(APPLIED, REJECTED)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``DECODE_ERROR`` and one typed column per body field to a table or stream of messages.

    A column is null if its field is absent, null or not part of the message's type, and on undecodable messages.
    """
    decode_error, fields = _validation_columns()
    for step in _parsing_steps():
        messages = messages.withColumns(step)
    return (
        evaluate_once(messages, **{DECODE_ERROR: decode_error})
        .withColumns(fields)
        .drop("_plain", "_sealed", "_body")
    )


@built_once
def _parsing_steps() -> list[dict[str, Column]]:
    """Build the projections that parse the raw text into ``_body`` and then into typed columns.

    ``_body`` is a struct of JSON values, or null if the text is not a JSON object. Duplicate keys for a known field are
    ambiguous and treated as malformed. Bodies in the canonical format written by ``build_envelope`` need no such checks
    and are parsed into ``_plain`` instead, on a much cheaper fast path.
    """
    text = col("cuerpo")
    fast_path_body = col("_plain")
    body = col("_body")
    variant_schema = ", ".join(f"{name} variant" for name, _ in BODY_FIELDS.values())
    # The parser stops after the first value. To detect trailing content, wrap the body in an array and require the
    # next element to be a sentinel: the body's own hash.
    sentinel = xxhash64(text)
    is_fully_parsed = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    parsed = when(
        is_fully_parsed, try_variant_get("_sealed", "$[0]", f"struct<{variant_schema}>")
    )
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return [
        {"_plain": _parse_fast_path(text)},
        {"_sealed": when(fast_path_body.isNull(), try_parse_json(wrapped_json))},
        {
            "_body": when(
                fast_path_body.isNull(),
                parsed.when(
                    isnull("_sealed"), _parse_known_fields(text, variant_schema)
                ),
            )
        },
        {
            column: when(
                fast_path_body.isNull(), _cast_json_field(body, name, sql_type)
            ).otherwise(fast_path_body[name].try_cast(sql_type))
            for column, (name, sql_type) in BODY_FIELDS.items()
        },
    ]


def _parse_fast_path(text: Column) -> Column:
    """Parse compact JSON with exactly its event type's fields, in order and with simple values; otherwise return null."""

    def is_canonical(event_type: EventType) -> Column:
        fields = (BODY_FIELDS[column] for column in event_type.fields)
        fields_pattern = ",".join(
            f'"{name}":(?:{_FAST_PATH_VALUE_PATTERNS[sql_type]}|null)'
            for name, sql_type in fields
        )
        return is_type(event_type) & text.rlike(rf"^\{{{fields_pattern}\}}\z")

    schema = ", ".join(
        f"{name} {sql_type.replace('timestamp', 'string')}"
        for name, sql_type in BODY_FIELDS.values()
    )
    return when(reduce(or_, map(is_canonical, EVENT_TYPES)), from_json(text, schema))


def _parse_known_fields(text: Column, variant_schema: str) -> Column:
    """Parse only the known fields, as a slower fallback when the variant parser rejects the content of unknown ones."""
    known_names_pattern = "|".join(name for name, _ in BODY_FIELDS.values())
    field_names = regexp_extract_all(text, lit(rf'"({known_names_pattern})"\s*:'))
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit('{"all":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )
    parsed = from_json(
        wrapped_json,
        f"all array<struct<{variant_schema}, _seal bigint>>, _corrupt_record string",
        _JSON_READ_OPTIONS,
    )

    def extract_valid_body(result: Column) -> Column:
        is_fully_parsed = result["_corrupt_record"].isNull() & (
            get(result["all"], 1)["_seal"] == sentinel
        )
        return when(is_fully_parsed, get(result["all"], 0).dropFields("_seal"))

    return when(
        field_names == array_distinct(field_names),
        transform(array(parsed), extract_valid_body)[0],
    )


def _cast_json_field(body: Column, name: str, sql_type: str) -> Column:
    """Cast a JSON field to ``sql_type``, returning null on a type mismatch or if the value does not fit."""
    value = body[name]
    json_type = schema_of_variant(value)
    if sql_type == "bigint":
        return when(json_type == "BIGINT", value.try_cast(sql_type))
    if sql_type == MONEY_TYPE:
        # Numbers with an exponent or over 38 digits are parsed as doubles, so reparse the text to preserve precision.
        needs_reparse = (json_type == "DOUBLE") & F.abs(
            value.try_cast("double")
        ).between(1e-3, 1e18)
        exact_value = from_json("cuerpo", f"{name} {sql_type}", _JSON_READ_OPTIONS)[
            name
        ]
        return when(needs_reparse, exact_value).when(
            ~json_type.isin("STRING", "BOOLEAN"), value.try_cast(sql_type)
        )
    string_value = when(json_type == "STRING", value.cast("string"))
    return (
        string_value
        if sql_type == "string"
        else regexp_extract(string_value, rf"^{_TIMESTAMP_PATTERN}\z", 0).try_cast(
            sql_type
        )
    )


@built_once
def _validation_columns() -> tuple[Column, dict[str, Column]]:
    """Build expressions for a parsed message's first decode error and for the fields of its event type.

    The field expressions require the error to have been added as the ``DECODE_ERROR`` column.
    """
    fast_path_body = col("_plain")
    body = col("_body")
    fields = {}
    invalid_conditions = []
    for column, (name, _) in BODY_FIELDS.items():
        is_applicable = is_type(
            *(event_type for event_type in EVENT_TYPES if column in event_type.fields)
        )
        fields[column] = when(isnull(DECODE_ERROR) & is_applicable, col(column))
        is_present = (
            fast_path_body[name].isNotNull()
            | (body[name].isNotNull() & ~is_variant_null(body[name]))
        ) & is_applicable
        invalid_conditions.append(
            isnull(column) if column in _REQUIRED else isnull(column) & is_present
        )
    type_matches_topic = reduce(
        or_,
        (
            is_type(event_type) & (col("topico") == event_type.topic)
            for event_type in EVENT_TYPES
        ),
    )
    body_error = when(fast_path_body.isNull() & body.isNull(), "JSON").when(
        reduce(or_, invalid_conditions), "CAMPO"
    )
    return when(type_matches_topic, body_error).otherwise("TIPO"), fields


def filter_decodable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col(DECODE_ERROR).isNull())


def select_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the undecodable messages with their raw bodies and decode errors."""
    return decoded.filter(col(DECODE_ERROR).isNotNull()).select(
        "secuencia",
        col("topico").alias("topico_original"),
        "tipo",
        col(DECODE_ERROR).alias("motivo"),
        "cuerpo",
    )


def read_decodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decodable stored messages with their typed fields, including duplicates."""
    return filter_decodable(decode(read_for_parsing(spark, data_dir, "mensaje")))


def build_envelope(event_type: EventType, **overrides: Column | str) -> Column:
    """Build an event struct of ``evento_id``, ``topico``, ``tipo``, ``transferencia_id`` and the JSON ``cuerpo``.

    Each body field comes from the column of the same name, unless it is set in ``overrides``.
    """

    def resolve_column(column: str) -> Column:
        source = overrides.get(column, column)
        return col(source) if isinstance(source, str) else source

    body = struct(
        *(
            resolve_column(column).alias(BODY_FIELDS[column][0])
            for column in event_type.fields
        )
    )
    return struct(
        resolve_column("evento_id").alias("evento_id"),
        lit(event_type.topic).alias("topico"),
        lit(event_type.name).alias("tipo"),
        resolve_column("transferencia_id").alias("transferencia_id"),
        to_json(body, _JSON_WRITE_OPTIONS).alias("cuerpo"),
    )
