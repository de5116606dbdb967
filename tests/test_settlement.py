"""Test that ordered settlement exactly matches processing requests sequentially."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from operator import itemgetter

import pytest

from cuadre.jobs import transfers as jobs
from cuadre.plans.atm import settle_withdrawals
from cuadre.plans.transfers import idempotent_request, settle_transfers
from cuadre.sinks.tables import Table
from cuadre.sources.messages import decode
from cuadre.sources.tables import SCHEMAS, read_table
from cuadre.storage import work_area
from tests.comparing import assert_rows
from tests.one_by_one import (
    ReferenceTransferService,
    atm_journal,
    read_atm_requests,
    read_balances,
    read_transfer_requests,
    settle_transfer,
    settle_withdrawal,
)
from tests.tables import START, read_rows, write_tables


def assert_balances(area, balances):
    assert_rows(
        Table(area / "cuenta", SCHEMAS["cuenta"])
        .read()
        .select("cuenta_id", "saldo_final"),
        balances.items(),
    )


def check_transfers(session, folder):
    balances = read_balances(folder)
    assert_rows(
        settle_transfers(session, folder),
        [
            (r["solicitud_id"], *settle_transfer(balances, r))
            for r in read_transfer_requests(folder)
        ],
    )


def write_transfer_backlog(folder, balances, transfers):
    return write_tables(
        folder,
        cuenta=[
            {"cuenta_id": account, "saldo_final": Decimal(balance)}
            for account, balance in balances.items()
        ],
        solicitud_transferencia=[
            {
                "solicitud_id": request_id,
                "recibida_en": START + timedelta(seconds=request_id // 3),
                "cuenta_origen": origin,
                "cuenta_destino": destination,
                "monto": Decimal(amount),
            }
            for request_id, (origin, destination, amount) in enumerate(transfers)
        ],
    )


def test_transfers(on_all_tables):
    on_all_tables(check_transfers)


def test_balances_are_exact_when_cents_exceed_int64(spark, tmp_path):
    max_amount = "99999999999999999.99"
    transfers = [
        (1, 2, max_amount),
        (2, 3, max_amount),
        (2, 3, max_amount),
        (2, 1, "0.01"),
        (3, 1, max_amount),
    ] * 4
    check_transfers(
        spark,
        write_transfer_backlog(
            tmp_path, {1: max_amount, 2: max_amount, 3: "-0.01"}, transfers
        ),
    )


def test_withdrawals(on_all_tables):
    def check(session, folder):
        balances = read_balances(folder)
        expected = [
            (r["operacion_id"], r["cuenta_id"], *settle_withdrawal(balances, r))
            for r in read_atm_requests(folder, "retiro")
        ]
        assert_rows(settle_withdrawals(session, folder), expected)

    on_all_tables(check)


def test_atm_job_is_idempotent(on_all_tables):
    def check(session, folder):
        area = work_area(session, None, "test")
        balances = read_balances(folder)
        expected = list(
            atm_journal(balances, read_atm_requests(folder, "saldo", "retiro"))
        )
        for _ in range(2):
            assert_rows(jobs.job_atm_operations(session, folder, area.path), expected)
            assert_balances(area, balances)

    on_all_tables(check)


def test_all_channels_settle_against_shared_balances(on_all_tables):
    def check(session, folder):
        opening = read_balances(folder)
        balances = read_balances(folder)
        flows = Counter()
        operations = [
            (r["recibida_en"], 0, r["solicitud_id"], r)
            for r in read_transfer_requests(folder)
        ]
        operations += [
            (r["ocurrido_en"], 1, r["operacion_id"], r)
            for r in read_atm_requests(folder, "retiro")
        ]
        for _, is_withdrawal, _, request in sorted(operations):
            if is_withdrawal and settle_withdrawal(balances, request)[0]:
                flows[request["cuenta_id"], "cash"] += request["monto"]
            elif not is_withdrawal and settle_transfer(balances, request)[0]:
                flows[request["cuenta_origen"], "out"] += request["monto"]
                flows[request["cuenta_destino"], "in"] += request["monto"]
        expected = [
            (
                a,
                opening[a],
                flows[a, "in"],
                flows[a, "out"],
                flows[a, "cash"],
                balances[a],
            )
            for a in opening
        ]
        area = work_area(session, None, "test")
        assert_rows(jobs.settle_all_channels(session, folder, area.path), expected)
        assert_balances(area, balances)

    on_all_tables(check)


def test_retry_returns_original_transfer_for_idempotency_key(on_all_tables):
    def check(session, folder):
        existing = sorted(
            read_rows(folder, "transferencia"), key=itemgetter("creada_en", "id")
        )
        service = ReferenceTransferService(existing)
        originals = {row["clave_idempotencia"]: row for row in reversed(existing)}
        expected = []
        get_payload = itemgetter("cuenta_destino", "monto")
        for request in read_transfer_requests(folder):
            key = f"{request['cuenta_origen']}:{request['clave']}"
            result = service.take(request)
            if result == "ACEPTADA":
                originals[key] = request | {"estado": "PENDIENTE"}
            elif result == "REPETIDA":
                expected.append(
                    (
                        request["solicitud_id"],
                        key,
                        originals[key]["estado"],
                        get_payload(request) == get_payload(originals[key]),
                    )
                )
        assert_rows(
            idempotent_request(session, folder).drop("transferencia_id"), expected
        )

    on_all_tables(check)


def test_bulk_submissions_share_the_quota(on_all_tables):
    def check(session, folder):
        service = ReferenceTransferService()
        amounts_by_batch = defaultdict(list)
        for request in read_transfer_requests(folder):
            if request["lote_id"] is not None:
                amounts_by_batch[request["lote_id"]].append(
                    request["monto"]
                    if service.take(request | {"clave": None}) == "ACEPTADA"
                    else 0
                )
        expected = [
            (batch_id, len(amounts) - amounts.count(0), amounts.count(0), sum(amounts))
            for batch_id, amounts in amounts_by_batch.items()
        ]
        assert_rows(jobs.job_bulk_transfers(session, folder), expected)

    on_all_tables(check)
