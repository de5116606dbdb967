"""Sequential reference implementations of the services' business rules, used to verify the parallel versions."""

from collections import Counter
from collections.abc import Iterable, Iterator
from decimal import Decimal
from operator import itemgetter
from zoneinfo import ZoneInfo

from tests.tables import read_rows

QUOTA = Decimal(500_000)


def read_balances(folder: str) -> dict[int, Decimal | None]:
    return {
        account["cuenta_id"]: account["saldo_final"]
        for account in read_rows(folder, "cuenta")
    }


def read_transfer_requests(folder: str, *sort_keys: str) -> list[dict]:
    """Return transfer requests with their business date, sorted by ``sort_keys`` (arrival order by default)."""
    requests = sorted(
        read_rows(folder, "solicitud_transferencia"),
        key=itemgetter(*sort_keys or ("recibida_en", "solicitud_id")),
    )
    return [
        {**r, "fecha": r["recibida_en"].astimezone(ZoneInfo("America/Santiago")).date()}
        for r in requests
    ]


def read_atm_requests(folder: str, *request_types: str) -> list[dict]:
    """Return deduplicated ATM requests in time order, each with its session's ``opening`` event and account."""
    rows_by_id = {
        row["operacion_id"]: row for row in read_rows(folder, "operacion_cajero")
    }
    log = sorted(rows_by_id.values(), key=itemgetter("ocurrido_en", "operacion_id"))
    open_events = {
        row["sesion"]: row
        for row in reversed(log)
        if row["tipo"] == "apertura" and row["sesion"] is not None
    }
    return [
        {
            **row,
            "opening": open_events.get(row["sesion"]),
            "cuenta_id": open_events.get(row["sesion"], {}).get("cuenta_id"),
        }
        for row in log
        if row["tipo"] in request_types
    ]


def settle_transfer(
    balances: dict, request: dict
) -> tuple[bool, str | None, Decimal | None, Decimal | None]:
    """Settle a transfer in place and return (applied, rejection reason, new origin balance, new destination balance)."""
    origin = request["cuenta_origen"]
    destination = request["cuenta_destino"]
    amount = request["monto"]
    if not amount or amount < 0:
        reason = "El monto debe ser mayor que cero"
    elif origin in (None, destination):
        reason = "Origen y destino deben ser cuentas distintas"
    elif origin not in balances:
        reason = "Cuenta de origen inexistente"
    elif destination not in balances:
        reason = "Cuenta de destino inexistente"
    elif None in (balances[origin], balances[destination]):
        reason = "Una de las cuentas no tiene saldo registrado"
    elif balances[origin] < amount:
        reason = "Saldo insuficiente"
    else:
        balances[origin] -= amount
        balances[destination] += amount
        return True, None, balances[origin], balances[destination]
    return False, reason, None, None


def settle_withdrawal(
    balances: dict, request: dict
) -> tuple[bool, str, Decimal | None]:
    """Settle a withdrawal in place and return (authorised, reason, balance or None if funds were never checked)."""
    account = request["cuenta_id"]
    amount = request["monto"]
    if not amount or amount < 0:
        return False, "El monto debe ser mayor que cero", None
    if account not in balances:
        return False, "Cuenta inexistente", None
    if balances[account] is None:
        return False, "La cuenta no tiene saldo registrado", None
    if balances[account] < amount:
        return False, "Saldo insuficiente", balances[account]
    balances[account] -= amount
    return True, "Retiro autorizado", balances[account]


def atm_journal(balances: dict, requests: Iterable[dict]) -> Iterator[tuple]:
    closed_sessions = set()
    for request in requests:
        open_event = request["opening"]
        amount = request["monto"]
        within_timeout = (
            open_event
            and 0
            <= (request["ocurrido_en"] - open_event["ocurrido_en"]).total_seconds()
            <= 120
        )
        if (
            not within_timeout
            or open_event["terminal"] != request["terminal"]
            or request["sesion"] in closed_sessions
        ):
            code = "SIN_SESION"
        elif request["tipo"] == "saldo":
            code = "CONSULTA"
        elif not amount or amount < 0:
            code = "MONTO_INVALIDO"
        elif amount % 10_000:
            code = "MONTO_NO_DISPENSABLE"
        elif amount > 200_000:
            code = "SOBRE_TOPE"
        elif settle_withdrawal(balances, request)[0]:
            code = "AUTORIZADO"
            closed_sessions.add(request["sesion"])
        else:
            code = "RECHAZADO"
        balance = (
            balances.get(request["cuenta_id"])
            if code in ("CONSULTA", "RECHAZADO", "AUTORIZADO")
            else None
        )
        yield request["operacion_id"], request["cuenta_id"], code, (
            amount if code == "AUTORIZADO" else None
        ), balance


class ReferenceTransferService:
    """In-memory model of the transfer service's idempotency keys and daily quota."""

    def __init__(self, existing_transfers: Iterable[dict] = ()) -> None:
        self.keys, self.reserved = set(), Counter()
        for row in existing_transfers:
            self.keys.add(row["clave_idempotencia"])
            self.reserved[row["cuenta_origen"], row["fecha"]] += (
                0 if row["estado"] == "RECHAZADA" else row["monto"]
            )

    def take(self, request: dict) -> str:
        origin = request["cuenta_origen"]
        destination = request["cuenta_destino"]
        amount = request["monto"]
        has_key = origin is not None and max(request["clave"] or " ") > " "
        idempotency_key = f"{origin}:{request['clave']}" if has_key else None
        if has_key and idempotency_key in self.keys:
            return "REPETIDA"
        if not amount or amount < 0:
            return "MONTO_INVALIDO"
        if None in (origin, destination):
            return "CUENTA_REQUERIDA"
        if origin == destination:
            return "MISMA_CUENTA"
        if self.reserved[origin, request["fecha"]] + amount > QUOTA:
            return "CUPO_EXCEDIDO"
        self.keys.add(idempotency_key)
        self.reserved[origin, request["fecha"]] += amount
        return "ACEPTADA"

    def release(self, request: dict) -> None:
        self.reserved[request["cuenta_origen"], request["fecha"]] -= request["monto"]

    def quota_rows(self) -> list[tuple]:
        """Return ``(cupo_id, reservado)`` for each account and day with a non-zero reserved amount."""
        return [
            (f"{account}:{day}", amount)
            for (account, day), amount in self.reserved.items()
            if amount
        ]
