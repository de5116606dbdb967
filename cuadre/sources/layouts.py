"""Record layouts and field validation rules for the three legacy exports."""

from dataclasses import dataclass
from enum import Enum

TRANSACTION_TYPES = ("debito", "credito")
ACCOUNT_TYPES = ("ahorro", "prestamo")
MOVEMENT_TYPES = ("deposito", "retiro", "compra")
UNKNOWN_TYPE = "desconocido"


class FieldKind(Enum):
    """The data type of a field. Each value describes the expected input in error messages."""

    LONG = "un entero de 64 bits"
    INT = "un entero de 32 bits"
    DATE = "una fecha reconocible"
    AMOUNT = "un monto valido"
    NAME = "un texto"
    TYPE = "un tipo conocido"
    OPTIONAL_TEXT = "un texto opcional"


@dataclass(frozen=True, eq=False)
class Layout:
    """The fields of one export in file order. Each layout has exactly one amount and one type field."""

    source: str
    fields: dict[str, FieldKind]
    types: tuple[str, ...]
    negative_is_error: bool = False
    positive_only: bool = False

    @property
    def amount(self) -> str:
        return self._only(FieldKind.AMOUNT)

    @property
    def type(self) -> str:
        return self._only(FieldKind.TYPE)

    def _only(self, target_kind: FieldKind) -> str:
        (name,) = (name for name, kind in self.fields.items() if kind is target_kind)
        return name


TRANSACTIONS = Layout(
    "archivo_transacciones",
    {
        "id": FieldKind.LONG,
        "fecha": FieldKind.DATE,
        "monto": FieldKind.AMOUNT,
        "tipo": FieldKind.TYPE,
    },
    TRANSACTION_TYPES,
    positive_only=True,
)
ACCOUNTS = Layout(
    "archivo_cuentas",
    {
        "cuenta_id": FieldKind.LONG,
        "nombre": FieldKind.NAME,
        "saldo": FieldKind.AMOUNT,
        "edad": FieldKind.INT,
        "tipo": FieldKind.TYPE,
    },
    ACCOUNT_TYPES,
    negative_is_error=True,
)
MOVEMENTS = Layout(
    "archivo_movimientos",
    {
        "cuenta_id": FieldKind.LONG,
        "fecha": FieldKind.DATE,
        "transaccion": FieldKind.TYPE,
        "monto": FieldKind.AMOUNT,
        "descripcion": FieldKind.OPTIONAL_TEXT,
    },
    MOVEMENT_TYPES,
)
LAYOUTS = (TRANSACTIONS, ACCOUNTS, MOVEMENTS)
