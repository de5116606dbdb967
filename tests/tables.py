"""Builders for small banking test tables. All names, accounts and malformed messages are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.sources.tables import SCHEMAS

# Two hours before daylight saving time starts in Santiago at local midnight.
START = datetime(2024, 9, 8, 2, tzinfo=UTC)
HOT_ACCOUNT = 101
EVENT_KINDS = ("Solicitada", "Aplicada", "Rechazada", "Cerrada")


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_line_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build one row per line of each file, prepending a header to the given data lines."""
    rows = [
        {"archivo": name, "linea": line_number, "contenido": line}
        for name, lines in files.items()
        for line_number, line in enumerate(["header", *lines], 1)
    ]
    return [
        {"secuencia": 3 * position - 20, **row} for position, row in enumerate(rows)
    ]


def make_message(
    sequence: int, kind: str, body: str | Mapping | None, **columns
) -> dict:
    return {
        "secuencia": sequence,
        "topico": f"banco.transferencia.{kind.lower()}",
        "tipo": f"Transferencia{kind}",
        "cuerpo": (
            json.dumps(body, separators=(",", ":"))
            if isinstance(body, Mapping)
            else body
        ),
        "recibido_en": START,
        **columns,
    }


class EdgeCaseDataGenerator:
    """Generate random tables with nulls, ties, duplicates and boundary values.

    Most tables are skewed, with one hot key holding about a third of the rows.
    """

    def __init__(self, seed: int, size: int = 300) -> None:
        self.random = random.Random(seed)
        self.size = size

    def write(self, folder: Path) -> str:
        tables = {
            name: list(getattr(self, name)()) for name in SCHEMAS if hasattr(self, name)
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return write_tables(folder, **tables)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, typical, *edge_cases):
        return typical if self.random.random() < 0.88 else self.pick(*edge_cases)

    def skewed(self, hot_value, other_value):
        return hot_value if self.random.random() < 1 / 3 else other_value

    def account(self) -> int:
        return self.skewed(
            HOT_ACCOUNT,
            self.mostly(self.random.randrange(95, 125), 1000, 1010, -7, 2**62),
        )

    def day(self) -> date:
        return self.skewed(
            date(2024, 2, 29),
            date(2023, 12, 20) + timedelta(self.random.randrange(0, 390, 13)),
        )

    def instant(self) -> datetime:
        return START + timedelta(
            minutes=self.random.randrange(0, 3000, 20),
            microseconds=self.mostly(0, 1, -1),
        )

    def money(self, unit: int) -> Decimal:
        return Decimal(
            self.mostly(
                unit * self.random.randrange(1, 11),
                0,
                -unit,
                "0.01",
                "-0.49",
                "1234.50",
                "2500.01",
            )
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )

    def date_text(self) -> str:
        typical = self.day().strftime(
            self.pick("%Y-%m-%d", "%Y/%m/%d", "%d-%m-%Y", "%d/%m/%Y")
        )
        return self.mostly(
            typical,
            "",
            "2024-02-30",
            "31/02/2023",
            "2024/04/31",
            "2024-13-01",
            "1/2/2024",
            "2024-01/02",
        )

    def amount_text(self) -> str:
        typical = self.skewed(
            self.pick("800.5", "800.50", "+8.005E2"),
            str(500 * self.random.randrange(-1, 8)),
        )
        return self.mostly(
            typical,
            "",
            "2500.001",
            "2499.999",
            "0.004",
            "-0.005",
            "-0",
            "NaN",
            "1,5",
            ".5",
            "1E15",
            "$3",
        )

    def export(self, make_fields) -> list[dict]:
        def make_line() -> str:
            fields = [
                self.mostly(text, f'"{text}"', f" {text}\t", f' " {text} " ')
                for text in map(str, make_fields())
            ]
            line = ",".join(fields)
            return self.mostly(
                line,
                "",
                ";".join(fields),
                line + ",",
                '"' + line,
                ",".join(fields[1:]),
                "a\\\r\nb ",
            )

        line_counts = {
            "a.csv": self.size // 2,
            "b ñ\n.csv": self.size // 2,
            "header only.csv": 0,
            "": 3,
        }
        files = {
            name: [make_line() for _ in range(count)]
            for name, count in line_counts.items()
        }
        return make_line_rows({**files, "broken.csv": ["x"] * 4})

    def archivo_transacciones(self):
        def make_fields():
            transaction_id = self.mostly(
                self.skewed(7, self.random.randrange(2 * self.size)),
                "007",
                "7.0",
                "",
                2**63,
            )
            kind = self.mostly(
                self.pick("debito", "credito"), "DEBITO", "débito", "", "credİto"
            )
            return transaction_id, self.date_text(), self.amount_text(), kind

        return self.export(make_fields)

    def archivo_cuentas(self):
        def make_fields():
            name = self.mostly(
                self.pick("Ana", "Iñigo", "In\u0303igo"), "", '"Paz, ""la"" Luz"', "ana"
            )
            age = self.mostly(self.pick(30, 79, 80), "", -3, 0, 120, 121, 2**31, "30.0")
            kind = self.mostly(
                self.pick("ahorro", "prestamo"), "Ahorro", "hipoteca", ""
            )
            return (
                self.skewed(HOT_ACCOUNT, self.random.randrange(self.size)),
                name,
                self.amount_text(),
                age,
                kind,
            )

        return self.export(make_fields)

    def archivo_movimientos(self):
        def make_fields():
            kind = self.mostly(
                self.pick("deposito", "retiro", "compra"), "Retiro", "depósito", ""
            )
            return (
                self.account(),
                self.date_text(),
                kind,
                self.amount_text(),
                self.mostly("pago", "", "a, b", "x" * 5000),
            )

        return self.export(make_fields)

    def cuenta(self):
        for account_id in [*range(97, 125), 1000, 5000, -7]:
            yield {
                "cuenta_id": account_id,
                "nombre": self.mostly(f"Titular {account_id}", None, ""),
                "saldo_inicial": self.money(1000),
                "edad": self.pick(None, 0, 29, 30, 59, 60),
                "tipo": self.pick(
                    "ahorro", "ahorro", "prestamo", "desconocido", "Ahorro", None
                ),
                "saldo_final": (
                    Decimal(300_000)
                    if account_id == HOT_ACCOUNT
                    else self.mostly(self.money(40_000), None)
                ),
            }

    def transaccion(self):
        for transaction_id in [*range(self.size), 2**63 - 1, -(2**63)]:
            yield {
                "id": transaction_id,
                "fecha": self.mostly(
                    self.day(),
                    None,
                    date(2024, 1, 1),
                    date(2024, 12, 31),
                    date(2022, 1, 1 + transaction_id % 28),
                ),
                "monto": self.mostly(self.money(500), None),
                "tipo": self.mostly(
                    self.pick("debito", "credito"),
                    None,
                    "Debito",
                    "desconocido",
                    " ñ ",
                    "",
                ),
                "anomalia": self.mostly(False, True),
            }

    def movimiento_anual(self):
        for index in range(2 * self.size):
            yield {
                "id": 5 * index,
                "cuenta_id": self.mostly(self.account(), None),
                "fecha": self.mostly(self.day(), None),
                "tipo_transaccion": self.mostly(
                    self.pick("deposito", "retiro", "compra"),
                    None,
                    "RETIRO",
                    " compra",
                    "retİro",
                ),
                "monto": self.mostly(self.money(self.pick(333, -333)), None),
                "descripcion": self.pick("Abono sueldo", "Giro caja", "", None),
            }

    def transfer_id(self) -> str:
        return self.skewed("t0", f"t{self.random.randrange(self.size // 3)}")

    def transferencia(self):
        for index in [0, *range(10, self.size // 2)]:
            origin = self.account()
            created_at = self.instant()
            yield {
                "id": f"t{index}",
                "clave_idempotencia": self.pick(
                    None, None, f"{origin}:k{self.random.randrange(60)}"
                ),
                "cuenta_origen": origin,
                "cuenta_destino": self.account(),
                "monto": self.money(10_000),
                "estado": (
                    self.pick("PENDIENTE", "COMPLETADA", "RECHAZADA", "completada")
                    if index
                    else "PENDIENTE"
                ),
                "motivo": self.pick(None, "Anulada"),
                "fecha": self.mostly(created_at.date(), date(2024, 8, 20)),
                "creada_en": created_at,
                "actualizada_en": created_at,
            }

    def evento_saliente(self):
        for index in range(self.size):
            kind = self.pick(*EVENT_KINDS)
            body = self.body(index, kind)
            yield {
                "evento_id": self.mostly("e", "É", "E", "😀") + str(index),
                "topico": self.mostly(
                    f"banco.transferencia.{kind.lower()}", "", "otro/tópico"
                ),
                "tipo": f"Transferencia{kind}",
                "transferencia_id": body["transferenciaId"],
                "payload": self.mostly(json.dumps(body), "{}", 'not "json"', ""),
                "creado_en": self.skewed(START, self.instant()),
                "publicado_en": self.pick(None, START),
                "intentos": self.pick(0, 3, 2**31 - 1),
            }

    def body(self, index: int, kind: str) -> dict:
        def random_amount():
            return self.mostly(
                10_000 * self.random.randrange(11), None, -5, 0.005, 800.5
            )

        cause = {
            "causaEventoId": self.mostly(
                self.skewed("e1", f"e{self.random.randrange(2 * self.size)}"), None
            )
        }
        transfer = {
            "cuentaOrigen": self.mostly(self.account(), None),
            "cuentaDestino": self.account(),
            "monto": random_amount(),
        }
        processed_by = {"procesadoPor": self.pick("i1", "i2", "I1", None)}
        reason = {
            "motivo": self.pick("Saldo insuficiente", ' con "comillas", ñ ', "", None)
        }
        details = {
            "Solicitada": transfer,
            "Aplicada": cause
            | transfer
            | {"saldoOrigen": random_amount(), "saldoDestino": random_amount()}
            | processed_by,
            "Rechazada": cause | reason | processed_by,
            "Cerrada": {"estadoFinal": self.pick("COMPLETADA", "RECHAZADA", None)}
            | reason
            | {"cupoLiberado": random_amount()},
        }[kind]
        event_time = START + timedelta(
            seconds=self.random.randrange(0, 150, 30), microseconds=self.mostly(0, 1)
        )
        body = {
            "eventoId": self.mostly(f"e{index}", "e1", "e1", f"e{index - 3}"),
            "transferenciaId": self.transfer_id(),
            **details,
            "ocurridoEn": self.mostly(
                event_time.isoformat().replace("+00:00", "Z"), None
            ),
        }
        schema_mismatches = (
            {"monto": "12"},
            {"eventoId": 5},
            {"ocurridoEn": "ayer"},
            {"motivo": 1},
            {"cuentaOrigen": 1.5},
            {"x": [{}]},
        )
        return body | self.mostly({}, *schema_mismatches)

    def mensaje(self):
        def make_delivery():
            entry = {
                "suscripcion": self.pick("cuentas", "auditoria", None),
                "consumidor": self.pick("c1", "c2", None),
                "intentos": self.pick(0, 1, 3, 4, None),
                "confirmado": self.pick(True, False, None),
            }
            return self.mostly(entry, None)

        yield make_message(0, "Solicitada", {"eventoId": "e1", "transferenciaId": "t0"})
        for index in range(2, 2 * self.size):
            kind = self.pick(*EVENT_KINDS)
            body = self.body(index, kind)
            body_json = json.dumps(body, indent=1)
            yield make_message(
                7 * index,
                kind,
                self.mostly(
                    body,
                    body_json,
                    body_json,
                    None,
                    "",
                    "[1]",
                    "null",
                    body_json[:-1],
                    body_json + "x",
                ),
                recibido_en=START + timedelta(seconds=self.random.randrange(100)),
                entregas=self.mostly(
                    [make_delivery() for _ in range(self.random.randrange(3))], None
                ),
                **self.mostly(
                    {},
                    {},
                    {},
                    {"tipo": None},
                    {"topico": "banco.transferencia.cerrada"},
                ),
            )

    def solicitud_transferencia(self):
        for request_id in range(2 * self.size):
            yield {
                "solicitud_id": request_id,
                "recibida_en": self.instant(),
                "lote_id": self.pick(None, 1, self.random.randrange(20)),
                "clave": self.pick(
                    None, "", " \t", "k1", " k1", f"k{self.random.randrange(60)}"
                ),
                "cuenta_origen": self.mostly(self.account(), self.account(), None),
                "cuenta_destino": self.mostly(self.account(), self.account(), None),
                "monto": self.mostly(
                    self.money(25_000), None, Decimal(500_000), Decimal("500000.01")
                ),
            }

    def operacion_cajero(self):
        rows = []
        for operation_id in range(2 * self.size):
            session = self.skewed(0, self.random.randrange(self.size // 4))
            kind = self.pick("apertura", "saldo", "retiro", "retiro")
            seconds = (
                self.mostly(0, 30, -1)
                if kind == "apertura"
                else self.mostly(self.pick(0, 30, 120), -1, 120.000001)
            )
            rows.append(
                {
                    "operacion_id": operation_id,
                    "ocurrido_en": START
                    + timedelta(minutes=3 * session, seconds=seconds),
                    "terminal": self.mostly("T1", "T2"),
                    "tipo": self.mostly(kind, kind, "Retiro"),
                    "sesion": self.mostly(f"s{session}", f"s{session}", None, ""),
                    "cuenta_id": self.mostly(self.account(), None),
                    "monto": self.mostly(
                        self.money(20_000), None, Decimal(205_000), Decimal(210_000)
                    ),
                }
            )
        return self.with_copies(rows)

    def llamada(self):
        rows = []
        for call_id in range(2 * self.size):
            account = self.mostly(self.account(), None)
            query_params = {
                "desde": self.pick(None, self.day(), date(1, 1, 1)),
                "hasta": self.pick(None, self.day(), date(9999, 12, 31)),
                "pagina": self.mostly(self.pick(None, 0, 1, 2), -1, 9, 2**31 - 1),
                "tamano": self.pick(None, 0, 7, 120, 200, 1000),
            }
            rows.append(
                {
                    "llamada_id": call_id,
                    "terminada_en": self.instant(),
                    "canal": self.pick("web", "web", "movil", "cajero"),
                    "servicio": self.mostly("cuentas", "transferencias"),
                    "recurso": self.pick(
                        "detalle", "estado_anual", "transacciones", "transferir"
                    ),
                    "usuario": self.mostly("u", None),
                    "cuenta_token": self.pick(account, self.account(), None),
                    "roles_token": self.pick(
                        None, [], ["CLIENTE", None], [None, "EJECUTIVO"], ["ejecutivo"]
                    ),
                    "cuenta_id": account,
                    "consulta": self.mostly(query_params, None),
                    "codigo": self.pick(200, 200, 202, 404, 500, 503, None),
                    "duracion_ms": self.pick(
                        None, 1000, 1001, 2000, 2001, self.random.randrange(5000)
                    ),
                }
            )
        return self.with_copies(rows)
