"""Test edge cases in parsing fields, amounts, dates and message bodies. All malformed input is synthetic."""

import calendar
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct, when

from cuadre.functions import amounts, dates, money, text
from cuadre.sources.legacy_files import read_csv_lines
from cuadre.sources.messages import DECODE_ERROR, MESSAGE_SCHEMA, decode
from tests.comparing import assert_rows
from tests.tables import make_message


def assert_column_mapping(spark, transform, expected: dict) -> None:
    df = spark.createDataFrame(pa.table({"value": list(expected)}))
    assert_rows(df.withColumn("result", transform(df.value)), expected.items())


def generate_random_strings(alphabet: str, length_limit: int) -> set[str]:
    rng = random.Random(0)
    return {
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(3000)
    }


def test_strict_split_respects_quote_parity(spark):
    def reference_split(line):
        padding = "".join(map(chr, range(33)))
        commas = [
            i
            for i, char in enumerate(line)
            if char == "," and line[:i].count('"') % 2 == 0
        ]
        fields = [
            line[start + 1 : end].strip(padding)
            for start, end in zip([-1, *commas], [*commas, len(line)])
        ]
        return [
            (
                f[1:-1].replace('""', '"').strip(padding)
                if len(f) > 1 and f[0] == f[-1] == '"'
                else f
            )
            for f in fields
        ]

    lines = generate_random_strings('aa,,""" \t\n\x00\xa0ñ\\', 12) | {
        '"a""b"' * 50_000 + ",c",
        " a😀\n" * 50_000,
        " " * 200_000,
    }
    assert_column_mapping(
        spark, text.split_strictly, {line: reference_split(line) for line in lines}
    )


def test_parse_integer(spark):
    valid_cases = {
        "007": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 40 + "1": 1,
    }
    assert_column_mapping(
        spark,
        text.parse_integer,
        valid_cases | dict.fromkeys(["7.0", "1e3", "+", "7L", "٧", "7 ", str(2**63)]),
    )


def test_amount_parsing_is_exact_at_arbitrary_precision(spark):
    def reference_parse(number):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number, re.ASCII):
            return None
        with localcontext(prec=200):
            value = Decimal(number) + 0
            if abs(value) >= 10**15:
                return None
            return (
                f"{value.normalize():f}",
                value.quantize(Decimal("0.01"), ROUND_HALF_UP),
                value > 0,
                value > 2500,
            )

    edge_cases = {
        "2500",
        "25E2",
        "2500.004",
        "2499.995",
        f"2500.{'0' * 60}1",
        f"2499.{'9' * 60}",
        "1E-60",
        "0E99",
        "-0.005",
    }
    edge_cases |= {
        "999999999999999.995",
        "1000000000000000",
        f"0.004{'9' * 50}",
        "NaN",
        "Infinity",
        "1_0",
        "1d",
        "５",
    }
    numbers = edge_cases | {
        n
        for n in generate_random_strings("00011259..+-eE", 8)
        if not re.search(r"[eE].?\d{3}", n)
    }
    df = spark.createDataFrame(pa.table({"value": list(numbers)}))
    df = df.withColumn("exact", amounts.normalize_amount(df.value))
    exact = col("exact")
    rounded = amounts.to_money(col("exact"))
    parsed = struct(
        exact,
        rounded,
        amounts.is_positive(exact),
        amounts.exceeds_threshold(exact, rounded, Decimal(2500)),
    )
    assert_rows(
        df.select("value", when(exact.isNotNull(), parsed)),
        [(number, reference_parse(number)) for number in numbers],
    )


def test_amount_parsing_handles_extreme_exponents(spark):
    expected = {
        "1E-999999999": 0,
        "1E999999999": None,
        "0E999999999": 0,
        "1E99999999999999999999": None,
    }
    assert_column_mapping(
        spark, lambda value: amounts.to_money(amounts.normalize_amount(value)), expected
    )


@pytest.mark.parametrize("clamp_iso", [False, True])
def test_parse_date_supports_all_four_formats(spark, clamp_iso):
    expected = dict.fromkeys(
        [
            "2024-1-4",
            "2024",
            "2024-01-04 10:00",
            "2024-01/04",
            "04.01.2024",
            "+2024-01-04",
        ]
    )
    formats = (
        "{0:04}-{1:02}-{2:02}",
        "{0:04}/{1:02}/{2:02}",
        "{2:02}-{1:02}-{0:04}",
        "{2:02}/{1:02}/{0:04}",
    )
    for fmt, year, month, day in product(
        formats,
        (0, 1, 1582, 1900, 2024, 9999),
        range(14),
        (0, 1, 10, 28, 29, 30, 31, 32),
    ):
        last_day = (
            calendar.monthrange(year, month)[1]
            if year and 1 <= month <= 12 and 1 <= day <= 31
            else None
        )
        is_valid = last_day and (day <= last_day or clamp_iso or fmt != formats[0])
        expected[fmt.format(year, month, day)] = (
            date(year, month, min(day, last_day)) if is_valid else None
        )
    assert_column_mapping(
        spark, lambda value: dates.parse_date(value, clamp_iso), expected
    )


def test_business_date_respects_dst_in_any_session_time_zone(strained):
    expected = {
        datetime(2024, 9, 8, 3, 59, 59, 999_999, UTC): date(2024, 9, 7),
        datetime(2024, 9, 8, 4, tzinfo=UTC): date(2024, 9, 8),
        datetime(2024, 9, 9, 2, 59, tzinfo=UTC): date(2024, 9, 8),
        datetime(2024, 9, 9, 3, tzinfo=UTC): date(2024, 9, 9),
    }
    assert_column_mapping(strained, dates.business_date, expected)


def test_format_pesos(spark):
    expected = {
        "4649.50": "$4.650",
        "2.50": "$3",
        "-1199.50": "$-1.200",
        "-0.49": "$0",
        "1234567.00": "$1.234.567",
    }
    assert_column_mapping(
        spark,
        money.format_pesos,
        {Decimal(amount): result for amount, result in expected.items()} | {None: "-"},
    )


def test_mean_amount_rounds_only_once(spark):
    means = {
        "49999.99": "0.00",
        "50000.00": "0.01",
        "-50000.00": "-0.01",
        f"{10**23}.00": f"{10**16}.00",
    }
    expected = {Decimal(total): Decimal(mean) for total, mean in means.items()}
    assert_column_mapping(
        spark, lambda total: money.mean_amount(total, lit(10**7)), expected
    )


def test_decode_classifies_errors(spark):
    ids = '"eventoId":"e","transferenciaId":"t"'
    expected_errors = dict.fromkeys(
        [
            "",
            " ",
            "null",
            "7",
            f"[{{{ids}}}]",
            f"{{{ids}",
            f"{{{ids},}}",
            f"{{{ids}}}".replace('"', "'"),
        ],
        "JSON",
    )
    expected_errors |= {
        f"{{{ids}}}{suffix}": "JSON" for suffix in ("x", "{}", ",{}", "]", ",1]")
    }
    expected_errors |= dict.fromkeys(
        [
            "{}",
            '{"eventoId":1,"transferenciaId":"t"}',
            '{"EventoId":"e","transferenciaId":"t"}',
        ],
        "CAMPO",
    )
    fields_by_error = {
        None: [
            *(
                '"monto":null',
                '"motivo":7',
                '"x":{"monto":"a"}',
                '"monto":99999999999999999.994',
            ),
            *(
                '"x":{"a":1,"a":2}',
                '"x":1,"x":2',
                f'"x":{"7" * 1200}',
                '"monto":1e-999999999',
            ),
        ],
        "JSON": [
            '"monto":NaN',
            '"monto":01',
            '"x":"\t"',
            '"monto":tru',
            '"monto":1,"monto":2',
            '"x":1,"x":"\\q"',
        ],
        "CAMPO": [
            '"x":1,"x":2,"monto":"12"',
            *(
                f'"monto":{value}'
                for value in (
                    '"12"',
                    "true",
                    "[1]",
                    "1e17",
                    "1e999999999",
                    "99999999999999999.995",
                )
            ),
            *(f'"cuentaOrigen":{value}' for value in ('"1"', "1.5", 2**63)),
            *(
                f'"ocurridoEn":{value}'
                for value in (
                    "1724687098",
                    '""',
                    '"2024-08-26"',
                    '"2024-02-30T00:00:00Z"',
                )
            ),
        ],
    }
    expected_errors |= {
        f" {{{ids},{field}}}\n": error
        for error, fields in fields_by_error.items()
        for field in fields
    }
    messages_df = spark.createDataFrame(
        [make_message(0, "Solicitada", body) for body in expected_errors],
        MESSAGE_SCHEMA,
    )
    assert_rows(
        decode(messages_df).select("cuerpo", DECODE_ERROR), expected_errors.items()
    )


def test_decode_returns_exact_values(strained):
    body = r"""{"eventoId":" ñ\"", "transferenciaId":"", "cuentaOrigen":-9223372036854775808, "motivo":"foreign",
        "monto":12345678901234567.885, "saldoOrigen":-0.005, "saldoDestino":1.85e3,
        "ocurridoEn":"2024-08-26T15:44:58.123456789Z"}"""
    decoded_df = decode(
        strained.createDataFrame([make_message(0, "Aplicada", body)], MESSAGE_SCHEMA)
    )
    expected = {
        "evento_id": ' ñ"',
        "transferencia_id": "",
        "cuenta_origen": -(2**63),
        "motivo": None,
        "monto": Decimal("12345678901234567.89"),
        "saldo_origen": Decimal("-0.01"),
        "saldo_destino": Decimal(1850),
        "ocurrido_en": datetime(2024, 8, 26, 15, 44, 58, 123456, UTC),
    }
    assert_rows(decoded_df.select(*expected), [expected])


def test_decode_preserves_precision_with_exponents_utc_offsets_and_unknown_fields(
    spark,
):
    body = """{"eventoId":"e", "transferenciaId":"t", "monto":1.234567890123456789E16, %s
        "saldoOrigen":1.00499999999999999E0, "saldoDestino":null, "ocurridoEn":"2024-08-26T12:00:00-03:00"}"""
    messages = [
        make_message(0, "Aplicada", body % unknown)
        for unknown in ("", '"x":{"a":1,"a":2},', f'"x":{"7" * 1200},')
    ]
    decoded_df = decode(spark.createDataFrame(messages, MESSAGE_SCHEMA))
    expected = (
        None,
        Decimal("12345678901234567.89"),
        Decimal("1.00"),
        None,
        datetime(2024, 8, 26, 15, tzinfo=UTC),
    )
    assert_rows(
        decoded_df.select(
            DECODE_ERROR, "monto", "saldo_origen", "saldo_destino", "ocurrido_en"
        ),
        [expected] * 3,
    )


def test_read_csv_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    files = {
        "a b+c.csv": ["head", "", *(f"{n},ñ" for n in range(500))],
        "b.csv": ["head"],
        "c.csv": ["head", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), "utf-8-sig")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    expected = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert_rows(
        read_csv_lines(session, str(tmp_path)),
        [(sequence, *row) for sequence, row in enumerate(expected, 1)],
    )
