"""Parse, validate and route legacy lines in a single pass without a shuffle.

There are two parsing modes. *Strict* mode, used by the batch jobs, honours quotes, requires the exact number of
fields and reports the first check that an invalid line fails. *Lenient* mode, used to seed empty tables at start-up,
splits on every comma and keeps any line with a parseable key, date and amount.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, elt, get, isnull, lit, when

from cuadre.functions import amounts, dates, text
from cuadre.operators.keyed import evaluate_once
from cuadre.session import built_once
from cuadre.sources.layouts import FieldKind, Layout

WRITTEN = "ESCRITA"
FILTERED = "FILTRADA"
DISCARDED = "DESCARTADA"
KEPT, IGNORED = "CONSERVADA", "IGNORADA"
READING, PROCESSING = "LECTURA", "PROCESO"

FIELD_COUNT = "campos"
EXACT_AMOUNT = "monto_exacto"


def raw(field: str) -> Column:
    """Return a field's unparsed text after splitting and cleaning, or null if it is empty."""
    return col(f"texto_{field}")


def parsed_columns(layout: Layout) -> list[Column | str]:
    """Return the columns that the business rules need from a ``WRITTEN`` line."""
    return ["secuencia", *layout.fields, EXACT_AMOUNT, raw(layout.amount)]


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(col("linea") != 1)


def split_fields(lines: DataFrame, layout: Layout, strict: bool = True) -> DataFrame:
    """Return the data lines with their ``FIELD_COUNT`` and the ``raw`` text of each field."""
    field_exprs = (
        f"nullif(get(_fields, {index}), '') AS texto_{name}"
        for index, name in enumerate(layout.fields)
    )
    split_df = drop_headers(lines).select("*", _cleaned_fields(strict).alias("_fields"))
    return split_df.selectExpr(
        "* EXCEPT (_fields)", f"size(_fields) AS {FIELD_COUNT}", *field_exprs
    )


def route_strict(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``desenlace`` and the typed fields to each data line.

    A discarded line has null fields, and ``etapa``, ``campo`` and ``motivo`` describe its first failed check.
    """
    first_failed, outcome_cols = _strict_routing(layout)
    return (
        evaluate_once(_parse_lines(lines, layout, strict=True), _failed=first_failed)
        .withColumns(outcome_cols)
        .drop("_failed")
    )


def filter_written(routed_df: DataFrame) -> DataFrame:
    return routed_df.filter(col("desenlace") == WRITTEN)


def filter_discarded(routed_df: DataFrame) -> DataFrame:
    return routed_df.filter(col("desenlace") == DISCARDED)


def route_lenient(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``desenlace`` (kept, discarded or ignored) and typed fields, null unless kept. ``TYPE`` fields stay raw."""
    required = [
        name
        for name, kind in layout.fields.items()
        if kind in (FieldKind.LONG, FieldKind.DATE, FieldKind.AMOUNT)
    ]
    is_invalid = reduce(or_, (isnull(name) for name in required))
    if layout.positive_only:
        is_invalid |= ~amounts.is_positive(col(EXACT_AMOUNT))
    outcome = (
        when(col(FIELD_COUNT) < len(layout.fields), IGNORED)
        .when(is_invalid, DISCARDED)
        .otherwise(KEPT)
    )
    routed_df = evaluate_once(
        _parse_lines(lines, layout, strict=False), desenlace=outcome
    )
    return routed_df.withColumns(
        {name: when(col("desenlace") == KEPT, col(name)) for name in layout.fields}
    )


def kept(routed_df: DataFrame) -> DataFrame:
    return routed_df.filter(col("desenlace") == KEPT)


def _parse_lines(lines: DataFrame, layout: Layout, strict: bool) -> DataFrame:
    exact_amount, typed_cols = _field_parsers(layout, strict)
    return (
        split_fields(lines, layout, strict)
        .withColumn(EXACT_AMOUNT, exact_amount)
        .withColumns(typed_cols)
    )


@built_once
def _cleaned_fields(strict: bool) -> Column:
    return (text.split_strictly if strict else text.split_leniently)(col("contenido"))


@built_once
def _field_parsers(layout: Layout, strict: bool) -> tuple[Column, dict[str, Column]]:
    """Return the exact amount and one typed column per field, null where parsing fails."""
    parsers = {
        FieldKind.LONG: text.parse_integer,
        FieldKind.INT: lambda field: text.parse_integer(field, "int"),
        FieldKind.DATE: lambda field: dates.parse_date(field, clamp_iso=not strict),
        FieldKind.AMOUNT: lambda _: amounts.to_money(col(EXACT_AMOUNT)),
        FieldKind.TYPE: lambda field: (
            text.match_allowed_value(field, layout.types) if strict else field
        ),
        FieldKind.NAME: lambda field: field,
        FieldKind.OPTIONAL_TEXT: lambda field: field,
    }
    typed_cols = {
        name: parsers[kind](raw(name)) for name, kind in layout.fields.items()
    }
    return amounts.normalize_amount(raw(layout.amount)), typed_cols


@built_once
def _strict_routing(layout: Layout) -> tuple[Column, dict[str, Column]]:
    """Return the index of the first failed check, and the output columns, which expect that index in ``_failed``."""
    stages, fields, conditions, reasons = zip(*_strict_checks(layout))
    failed_index = col("_failed")
    outcome = when(failed_index.isNotNull(), DISCARDED)
    if layout.positive_only:
        outcome = outcome.when(~amounts.is_positive(col(EXACT_AMOUNT)), FILTERED)
    return coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions))
    ), {
        "desenlace": outcome.otherwise(WRITTEN),
        "etapa": get(lit(list(stages)), failed_index),
        "campo": get(lit(list(fields)), failed_index),
        "motivo": elt(failed_index + 1, *reasons),
        **{
            name: when(failed_index.isNull(), col(name))
            for name in (*layout.fields, EXACT_AMOUNT)
        },
    }


def _strict_checks(layout: Layout) -> list[tuple[str, str, Column, Column]]:
    """Return the stage, field, failure condition and error message of each check, in evaluation order."""

    def build_check(stage: str, name: str) -> tuple[str, str, Column, Column]:
        error_message = _field_error_message(name, f"no es {layout.fields[name].value}")
        return (
            stage,
            name,
            col(name).isNull(),
            coalesce(error_message, lit(f"el campo '{name}' viene vacio")),
        )

    expected_count = len(layout.fields)
    actual_count = col(FIELD_COUNT)
    field_count_error = concat(
        lit(f"se esperaban {expected_count} campos y hay "), actual_count.cast("string")
    )
    checks = [(READING, FIELD_COUNT, actual_count != expected_count, field_count_error)]
    checks += [
        build_check(READING, name)
        for name, kind in layout.fields.items()
        if kind not in (FieldKind.TYPE, FieldKind.OPTIONAL_TEXT)
    ]
    if layout.negative_is_error:
        is_negative = amounts.is_negative(col(EXACT_AMOUNT))
        checks.append(
            (
                PROCESSING,
                layout.amount,
                is_negative,
                _field_error_message(layout.amount, "es negativo"),
            )
        )
    return [*checks, build_check(PROCESSING, layout.type)]


def _field_error_message(field: str, reason: str) -> Column:
    return concat(lit(f"el campo '{field}' {reason}: '"), raw(field), lit("'"))
