"""Test every report and stream against hand-computed results on synthetic rows with ties, nulls and boundary values."""

import json
from datetime import date, timedelta
from decimal import Decimal as D
from functools import partial

import pytest

from cuadre.plans import (
    accounts,
    atm,
    audit,
    calls,
    channels,
    ingest,
    ledger,
    messaging,
    quality,
    transfers,
)
from cuadre.session import run_concurrently
from cuadre.streaming import monitors
from tests.comparing import assert_rows
from tests.tables import START, make_line_rows, make_message, write_tables

EVE, MORNING = date(2024, 9, 7), date(2024, 9, 8)
NEW_YEAR = date(2024, 1, 1)
LEAP_DAY = date(2024, 2, 29)
YEAR_END = date(2024, 12, 31)
YEAR_BEFORE = date(2023, 12, 31)


def at(seconds):
    return START + timedelta(seconds=seconds)


def rows(columns, *values, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in values]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a function that writes ``tables`` and checks each ``(query, "col1, col2", *expected_rows)`` case."""

    def check_case(folder, query, columns, *expected_rows):
        try:
            assert_rows(
                query(spark, folder).selectExpr(columns.split(", ")), expected_rows
            )
        except AssertionError as error:
            error.add_note(f"query: {query}")
            raise

    def run_cases(*cases, **tables):
        folder = write_tables(tmp_path, **tables)
        run_concurrently(spark, *(partial(check_case, folder, *case) for case in cases))

    return run_cases


ACCOUNT_TABLES = {
    "cuenta": rows(
        "cuenta_id nombre edad tipo saldo_final",
        (1, "Ana", 29, "ahorro", D("4649.50")),
        (2, "Beto", 30, "prestamo", D("4649.50")),
        (3, None, None, "AHORRO", D("-1199.50")),
        (4, "Dora", 60, "desconocido", None),
    ),
    "movimiento_anual": rows(
        "id cuenta_id fecha tipo_transaccion monto",
        (1, 1, YEAR_END, "DEPOSITO", D(100)),
        (2, 1, NEW_YEAR, "retiro", D(-30)),
        (3, 1, NEW_YEAR, "compra", None),
        (4, 1, None, "deposito", D("0.03")),
        (5, 1, YEAR_BEFORE, "compra", D(-5)),
        (6, 1, LEAP_DAY, "depósito", D(7)),
        (7, 9, LEAP_DAY, "retiro", D(-2)),
        (8, None, LEAP_DAY, "retiro", D(-4)),
    ),
}


def test_account_and_movement_reports(expect):
    def project_two_periods(spark, folder):
        return accounts.interest_projection(spark, folder).filter("periodo <= 2")

    expect(
        (
            accounts.account_movement_history,
            "id, posicion, acumulado",
            (5, 1, -5),
            (2, 2, -35),
            (3, 3, -35),
            (6, 4, -28),
            (1, 5, 72),
            (4, 6, D("72.03")),
        ),
        (
            accounts.annual_totals,
            "nivel, cuenta_id, anio, saldo_neto, saldo_neto_web, cantidad_movimientos",
            ("CUENTA", 1, 2024, 70, 130, 3),
            ("CUENTA", 1, 2023, -5, 5, 1),
            ("CUENTA", 9, 2024, -2, 2, 1),
            ("ANIO", None, 2024, 68, 132, 4),
            ("ANIO", None, 2023, -5, 5, 1),
            ("TOTAL", None, None, 63, 137, 5),
        ),
        (
            project_two_periods,
            "cuenta_id, periodo, interes",
            (1, 1, D("23.25")),
            (1, 2, D("23.36")),
            (2, 1, D("69.74")),
            (2, 2, D("70.79")),
        ),
        (
            accounts.portfolio_by_segment,
            "*",
            ("ahorro", "joven", 1, D("4649.50"), D("23.25"), 6, D("72.03"), 0),
            ("prestamo", "adulto", 1, D("4649.50"), D("69.74"), 0, 0, 1),
            ("desconocido", "sin informacion", 1, D("-1199.50"), 0, 0, 0, 1),
            ("desconocido", "senior", 1, 0, 0, 0, 0, 1),
        ),
        (accounts.top_balance_account, "*", (1, "Ana", "ahorro", D("4649.50"))),
        (
            channels.web_portfolio,
            "cuenta_id, saldo_formateado, total_depositos, monto_promedio, observacion_calidad",
            (1, "$4.650", D("100.03"), D("12.01"), None),
            (2, "$4.650", 0, 0, None),
            (3, "$-1.200", 0, 0, "edad ausente o fuera de rango en el origen"),
            (4, "-", 0, 0, "tipo de cuenta no clasificado en el origen"),
        ),
        (
            channels.mobile_summary,
            "cuenta_id, ultimos.monto",
            (1, [100, 7, -30, None, -5]),
            (2, []),
            (3, []),
            (4, []),
        ),
        (
            channels.web_annual_statement,
            "cuenta_id, posicion, movimiento_id, saldo_neto",
            (1, 1, 2, 130),
            (1, 2, 3, 130),
            (1, 3, 6, 130),
            (1, 4, 1, 130),
            (2, 0, None, 0),
            (3, 0, None, 0),
            (4, 0, None, 0),
        ),
        **ACCOUNT_TABLES,
    )


def test_calls_and_requests_referencing_accounts(expect):
    owner_call = (1, "web", "detalle", "u", 1, None, 1)
    unknown_account_call = (4, "web", "estado_anual", "u", 1, [None, "EJECUTIVO"], 9)
    expect(
        (
            calls.access_decisions,
            "llamada_id, decision",
            (1, "TITULAR"),
            (2, "SIN_TOKEN"),
            (3, "DENEGADO"),
            (4, "EJECUTIVO"),
            (5, "EJECUTIVO"),
            (6, "DENEGADO"),
            (7, "DENEGADO"),
            (8, "DENEGADO"),
        ),
        (
            channels.web_account_detail,
            "llamada_id, estado, titular, recientes",
            (1, 200, "Ana", [1, 6, 2, 3, 5]),
            (2, 401, None, None),
            (3, 403, None, None),
            (8, 403, None, None),
        ),
        (
            channels.web_statement_requests,
            "*",
            (4, 9, 404, *[None] * 6),
            (5, 1, 200, "Ana", 100, -30, 0, 130, 4),
        ),
        (accounts.unknown_account_references, "*", (9, 1, 1, -2, 1, 1)),
        (
            transfers.transfer_account_check,
            "solicitud_id, estado, cubierta",
            (1, "OK", True),
            (2, "OK", False),
            (3, "ORIGEN_INEXISTENTE", False),
            (4, "DESTINO_INEXISTENTE", False),
            (5, "SIN_SALDO", False),
            (6, "OK", False),
        ),
        llamada=rows(
            "llamada_id canal recurso usuario cuenta_token roles_token cuenta_id",
            *(owner_call, owner_call, unknown_account_call, unknown_account_call),
            (2, "web", "detalle", None, 1, ["EJECUTIVO"], 1),
            (3, "web", "detalle", "u", None, ["ejecutivo"], 2),
            (5, "web", "estado_anual", "u", 2, ["EJECUTIVO"], 1),
            (6, "web", "transferir", "u", 2, ["EJECUTIVO"], 1),
            (7, "movil", "resumen", "u", 2, ["EJECUTIVO"], 1),
            (8, "web", "detalle", "u", None, ["EJECUTIVO"], None),
        ),
        solicitud_transferencia=rows(
            "solicitud_id cuenta_origen cuenta_destino monto",
            *((1, 1, 1, D("4649.50")), (2, 1, 2, D("4649.51")), (3, 9, 9, D(1))),
            *((4, 1, None, D(1)), (5, 1, 4, D(1)), (6, 2, 3, None)),
        ),
        **ACCOUNT_TABLES,
    )


def test_service_health(expect):
    expect(
        (
            calls.rolling_failure_rate,
            "llamada_id, ventana, fallidas, lentas, abrir",
            (1, 1, 0, 0, False),
            (2, 2, 1, 0, False),
            (3, 3, 2, 1, False),
            (5, 4, 2, 1, False),
            (6, 5, 2, 2, True),
        ),
        (
            calls.request_latency_summary,
            "codigo, llamadas, medidas, promedio_s, maximo_s",
            (200, 3, 2, 2.5, 4.0),
            (500, 1, 1, 1.0, 1.0),
            (None, 1, 1, 1.001, 1.001),
            (503, 1, 1, 3.0, 3.0),
        ),
        (
            partial(calls.peak_concurrent_calls, limit=3),
            "*",
            ("cajero", "cuentas", EVE, 4, 3, at(1), 3, 2),
        ),
        (
            monitors.stream_service_health,
            "inicio, llamadas, ocupadas, fallidas, lentas, maximo_ms",
            (at(-300), 6, 1, 2, 3, 4000),
            (START, 6, 1, 2, 3, 4000),
        ),
        llamada=rows(
            "llamada_id terminada_en codigo duracion_ms",
            *(
                (1, at(1), 200, 1000),
                (2, at(2), 500, 1000),
                (3, at(2), None, 1001),
                (4, at(3), 503, 3000),
            ),
            *((5, at(4), 200, None), (6, at(5), 200, 4000), (6, at(5), 200, 4000)),
            canal="cajero",
            servicio="cuentas",
        ),
    )


def test_atm_sessions(expect):
    expect(
        (
            atm.atm_session_audit,
            "*",
            (1, "ANTICIPADA", 1, -1_000_000),
            (3, "VIGENTE", 1, 0),
            (4, "VIGENTE", 1, 120_000_000),
            (5, "VENCIDA", 1, 120_000_001),
            (6, "OTRO_TERMINAL", 1, 5_000_000),
            (7, "SIN_SESION", None, None),
        ),
        (
            atm.atm_rule_breakdown,
            "*",
            ("A", EVE, "DISPENSABLE", 1, 200_000),
            ("A", EVE, "MONTO_NO_DISPENSABLE", 1, 205_000),
            ("B", EVE, "SOBRE_TOPE", 1, 210_000),
            ("A", MORNING, "MONTO_INVALIDO", 1, 0),
        ),
        (monitors.stream_atm_sessions, "*", ("s", 1, "A", START, 1, 1, 200_000, 3)),
        operacion_cajero=rows(
            "operacion_id ocurrido_en terminal tipo sesion cuenta_id monto",
            (1, at(-1), "A", "saldo", "s"),
            (2, at(1), "B", "apertura", "s", 2),
            (3, at(0), "A", "saldo", "s"),
            *[(4, at(120), "A", "retiro", "s", None, D(200_000))] * 2,
            (5, at(120.000001), "A", "retiro", "s", None, D(205_000)),
            (6, at(5), "B", "retiro", "s", None, D(210_000)),
            (7, at(7200), "A", "retiro"),
            (9, at(0), "A", "apertura", "s", 1),
        ),
    )


def test_ledger_reports(expect):
    daily_summaries = [
        (YEAR_END, 2500, D("2500.50"), 2, 0),
        (NEW_YEAR, 0, 0, 1, 1),
        (YEAR_BEFORE, 0, 7, 1, 0),
    ]
    expect(
        (ledger.daily_summary, "*", *daily_summaries),
        (monitors.stream_daily_summary, "*", *daily_summaries),
        (
            ledger.latest_transactions,
            "posicion, id",
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 5),
            (5, 4),
        ),
        (
            ledger.web_ledger_export,
            "id, pagina, posicion, monto_formateado, anomalia, tipo_desconocido",
            (1, 0, 1, "$2.500", False, False),
            (2, 0, 2, "$2.501", True, True),
            (3, 0, 3, "-", True, False),
        ),
        (
            partial(ledger.ledger_page, page=1, page_size=2),
            "id, total_paginas, hay_siguiente",
            (3, 2, False),
        ),
        (
            ledger.web_ledger_page_requests,
            "*",
            (1, 0, 25, 3, 1, False, [1, 2, 3]),
            (2, 1, 1, 3, 3, True, [2]),
            (3, -1, 200, 3, 1, False, []),
            (4, 0, 25, 0, 0, False, []),
        ),
        transaccion=rows(
            "id fecha monto tipo anomalia",
            *(
                (1, YEAR_END, D(2500), "debito", False),
                (2, YEAR_END, D("2500.50"), "desconocido", False),
            ),
            *((3, NEW_YEAR, None, None, True), (4, None, D(5), "debito", False)),
            *(
                (5, YEAR_BEFORE, D(7), "DEBITO", False),
                (6, None, D(1), "credito", False),
            ),
        ),
        llamada=rows(
            "llamada_id consulta",
            *(
                (1, None),
                (2, {"pagina": 1, "tamano": 0}),
                (3, {"pagina": -1, "tamano": 1000}),
            ),
            (4, {"desde": YEAR_END, "hasta": NEW_YEAR}),
            recurso="transacciones",
        ),
    )


def make_event(
    sequence, event_type, event_id, offset_seconds, deliveries=None, **fields
):
    """Build a transfer event message, using the first character of ``event_id`` as the transfer ID."""
    event_time = (
        None
        if offset_seconds is None
        else f"{at(offset_seconds):%Y-%m-%dT%H:%M:%S.%fZ}"
    )
    body = {
        "eventoId": event_id,
        "transferenciaId": event_id[0],
        "ocurridoEn": event_time,
        **fields,
    }
    return make_message(sequence, event_type, body, entregas=deliveries)


SAGA_TABLES = {
    "mensaje": [
        make_event(1, "Aplicada", "a2", 60, causaEventoId="a1", procesadoPor="x"),
        make_event(
            2, "Solicitada", "a1", 0, [("cuentas", "c1", None, False)], monto=10.005
        ),
        make_event(3, "Rechazada", "a3", 60, causaEventoId="a1"),
        make_event(4, "Aplicada", "a2", 1, causaEventoId="a1", procesadoPor="y"),
        make_message(
            5,
            "Solicitada",
            "{broken",
            entregas=[("cuentas", "c1", 3, None), None, ("auditoria", None, 3, True)],
        ),
        make_event(6, "Solicitada", "b1", None),
        make_event(7, "Cerrada", "b3", 2, cupoLiberado=19.50, monto=1),
        make_event(
            8, "Aplicada", "z2", 60.000001, causaEventoId="b1", procesadoPor="x"
        ),
        make_event(9, "Cerrada", "y3", 0),
        make_event(10, "Cerrada", "c3", 0) | {"topico": "banco.transferencia.aplicada"},
    ],
    "transferencia": rows(
        "id estado monto",
        *(
            ("a", "PENDIENTE", D(10)),
            ("b", "RECHAZADA", D(20)),
            ("c", "COMPLETADA", D(30)),
        ),
        cuenta_origen=1,
        fecha=EVE,
    ),
}


def test_transfer_saga_audit_reports(expect):
    request_step = "1. solicitada: cupo reservado"
    expect(
        (
            audit.saga_state_rebuild,
            "transferencia_id, monto, procesado_por, pasos",
            (
                "a",
                D("10.01"),
                None,
                [request_step, "2. aplicada por x", "2. rechazada por null: null"],
            ),
            (
                "b",
                0,
                None,
                [
                    request_step,
                    "3. cerrada PENDIENTE: COMPENSACION, cupo liberado 19.5",
                ],
            ),
            ("y", None, None, ["3. cerrada DESCONOCIDO"]),
            ("z", None, "x", ["2. aplicada por x"]),
        ),
        (
            audit.saga_history,
            "transferencia_id, eventos.secuencia",
            ("a", [2, 1, 3]),
            ("b", [6, 7]),
            ("y", [9]),
            ("z", [8]),
        ),
        (
            audit.saga_arrival_inversions,
            "evento_id, posicion_hecho, posicion_llegada, adelantados",
            ("a2", 2, 1, 1),
        ),
        (
            audit.saga_latency,
            "transferencia_id, respuesta_us, total_us",
            ("a", 60_000_000, None),
            ("b", None, 2_000_000),
            ("y", None, None),
            ("z", None, None),
        ),
        (
            audit.saga_state_reconcile,
            "transferencia_id, veredicto, diferencia_monto",
            ("a", "EN_CURSO", D("-0.01")),
            ("b", "DIFIERE", None),
            ("c", "SIN_EVENTOS", None),
            ("y", "SIN_REGISTRO", None),
            ("z", "SIN_REGISTRO", None),
        ),
        (
            audit.cause_effect_chain,
            "evento_id, enlace, demora_us",
            ("a2", "ENLAZADA", 60_000_000),
            ("a3", "ENLAZADA", 60_000_000),
            ("z2", "OTRA_TRANSFERENCIA", 60_000_001),
        ),
        (
            audit.compensation_audit,
            "*",
            ("b", "RECHAZADA", 20, D("19.50"), 1, "LIBERA_MENOS"),
            ("c", "COMPLETADA", 0, 0, 0, "SIN_CIERRE"),
        ),
        (
            audit.event_type_summary,
            "*",
            ("TransferenciaSolicitada", 2, 0, 2),
            ("TransferenciaAplicada", 2, 1, 2),
            ("TransferenciaRechazada", 1, 0, 1),
            ("TransferenciaCerrada", 2, 0, 2),
            ("TOTAL", 7, 1, 4),
        ),
        (
            audit.instance_stats,
            "*",
            ("x", 2, 0, 0, 2, 0.5),
            (None, 0, 1, 0, 1, 0.25),
            ("y", 0, 0, 1, 1, 0.25),
        ),
        (
            audit.result_message_triage,
            "secuencia, clase",
            (1, "CIERRA"),
            (3, "CONTRADICTORIA"),
            (4, "REPETIDA"),
            (8, "DESCONOCIDA"),
        ),
        **SAGA_TABLES,
    )


def test_outbox_and_broker_reports(expect):
    def make_payload(event_id):
        return json.dumps(
            {
                "eventoId": event_id,
                "transferenciaId": event_id[0],
                "cuentaOrigen": 1,
                "monto": 10,
            }
        )

    expect(
        (
            messaging.outbox_delivery_reconcile,
            "evento_id, estado, recibidos",
            ("a1", "ENTREGADO", 1),
            ("a2", "DUPLICADO", 2),
            ("b1", "SIN_MARCAR", 1),
            ("B0", "PENDIENTE", 0),
            ("c3", "PERDIDO", 0),
        ),
        (
            messaging.outbox_payload_audit,
            "evento_id, hallazgo",
            ("a1", "CORRECTO"),
            ("a2", "OTRO_ID"),
            ("b1", "OTROS_DATOS"),
            ("B0", "SIN_TRANSFERENCIA"),
            ("c3", "ILEGIBLE_JSON"),
        ),
        (messaging.outbox_next_batch, "posicion, evento_id", (1, "B0"), (2, "b1")),
        (
            messaging.dead_queue_browse,
            "secuencia, posicion, suscripcion, decodificable",
            (5, 1, "cuentas", False),
        ),
        (
            messaging.subscription_counters,
            "* EXCEPT (topico)",
            ("cuentas", 2, 0, 1, 1, 1, START),
            ("auditoria", 1, 1, 0, 0, 0, None),
        ),
        (transfers.transfer_status_summary, "*", (2, 3, START, 1, 1, 1)),
        (transfers.quota_usage, "*", ("1:2024-09-07", 1, EVE, 3, 60, 20, 40, 499_960)),
        evento_saliente=rows(
            "evento_id transferencia_id payload publicado_en",
            *(
                ("a1", "a", make_payload("a1"), START),
                ("a2", "a", make_payload("a1"), START),
                ("c3", "c", "{", START),
            ),
            *(
                ("b1", "b", make_payload("b1"), None),
                ("B0", "B", make_payload("B0"), None),
            ),
            topico="banco.transferencia.solicitada",
            tipo="TransferenciaSolicitada",
            creado_en=START,
        ),
        **SAGA_TABLES,
    )


EXPORT_TABLES = {
    "archivo_transacciones": make_line_rows(
        {
            "t": [
                "007,31/02/2024,2500.004,DEBITO",
                ' "8" ,2024/02/29,2.500004E3,debito',
                "7,2024-02-30,1,otro",
                "9,03-04-2024,-1,crédito",
                "9,,0,credito,extra",
                "9,03-04-2024,0,credito",
                "",
            ],
            "empty": [],
        }
    ),
    "archivo_cuentas": make_line_rows(
        {
            "c": [
                "1,Ana,0.004,80,ahorro",
                "2,Ana,0,80,AHORRO",
                "1,,-5,121,x",
                "3,ana,-0.001,-3,prestamo",
            ]
        }
    ),
    "archivo_movimientos": make_line_rows(
        {"m": ['1,2024-01-01,Retiro,-0.005,"a, b"', "1,2024-01-01,,x,"]}
    ),
}


def test_legacy_file_ingestion(expect):
    notes = (
        "saldo inicial en cero, interes 0 ; edad 80 alcanza el limite de revision (80)"
    )
    expect(
        (
            ingest.validate_transactions,
            "desenlace, campo, id, fecha, monto",
            ("ESCRITA", None, 7, LEAP_DAY, 2500),
            ("ESCRITA", None, 8, LEAP_DAY, 2500),
            ("FILTRADA", None, 9, date(2024, 4, 3), 0),
            *(
                ("DESCARTADA", field, None, None, None)
                for field in ("fecha", "tipo", "campos", "campos")
            ),
        ),
        (
            ingest.validate_accounts,
            "etapa, campo, cuenta_id, saldo, tipo",
            (None, None, 1, 0, "ahorro"),
            (None, None, 2, 0, "ahorro"),
            ("LECTURA", "nombre", None, None, None),
            ("PROCESO", "saldo", None, None, None),
        ),
        (
            ingest.validate_movements,
            "campo, tipo_transaccion, monto, descripcion",
            (None, "retiro", D("-0.01"), "a, b"),
            ("monto", None, None, None),
        ),
        (
            ingest.flag_transaction_anomalies,
            "id, duplicado_de, motivo_anomalia",
            (7, None, "monto 2500.004 supera el umbral 2500"),
            (
                8,
                7,
                "posible duplicado de (2024-02-29|2500.004|debito) y monto sobre el umbral 2500",
            ),
        ),
        (
            ingest.account_review_notes,
            "cuenta_id, observacion",
            (1, notes),
            (2, f"posible duplicado de la cuenta 1 (Ana|0.00|80|ahorro) ; {notes}"),
        ),
        (ingest.lenient_transactions, "*", (7, LEAP_DAY, 1, "desconocido", False)),
        (
            ingest.lenient_accounts,
            "*",
            (1, None, -5, None, "desconocido", -5),
            (2, "Ana", 0, 80, "ahorro", 0),
            (3, "ana", 0, None, "prestamo", 0),
        ),
        (
            ingest.lenient_movements,
            "tipo_transaccion, monto, descripcion",
            ("Retiro", D("-0.01"), '"a'),
        ),
        **EXPORT_TABLES,
    )


def test_legacy_file_quality_reports(expect):
    expect(
        (
            quality.quality_gate_by_file,
            "* EXCEPT (fuente)",
            ("t", 7, 3, 1, 1, 2, "CONTINUAR", None),
            ("empty", 0, 0, 0, 0, 0, "CONTINUAR", None),
        ),
        (
            quality.step_metrics,
            "*",
            ("archivo_transacciones", 7, 3, 1, 1, 2, "CONTINUAR"),
        ),
        (
            quality.error_reason_breakdown,
            "etapa, campo, lineas, primera_secuencia, proporcion",
            ("LECTURA", "fecha", 1, -11, 1 / 7),
            ("PROCESO", "tipo", 1, -8, 1 / 7),
            ("LECTURA", "campos", 2, -5, 2 / 7),
        ),
        (
            quality.date_format_report,
            "formato, lineas, validas, ajustadas, ambiguas, primera",
            ("dd/MM/yyyy", 1, 1, 1, 0, LEAP_DAY),
            ("yyyy/MM/dd", 1, 1, 0, 0, LEAP_DAY),
            ("yyyy-MM-dd", 1, 0, 0, 0, None),
            ("dd-MM-yyyy", 2, 2, 0, 2, date(2024, 4, 3)),
        ),
        (
            quality.loader_divergence,
            "* EXCEPT (fuente)",
            ("ESCRITA", "ninguno", "CONSERVADA", 1, 2500),
            ("ESCRITA", "ninguno", "DESCARTADA", 1, 0),
            ("DESCARTADA", "fecha", "CONSERVADA", 1, 1),
            ("DESCARTADA", "tipo", "DESCARTADA", 1, 0),
            ("DESCARTADA", "campos", "DESCARTADA", 1, 0),
            ("DESCARTADA", "campos", "IGNORADA", 1, 0),
            ("FILTRADA", "ninguno", "DESCARTADA", 1, 0),
        ),
        archivo_transacciones=EXPORT_TABLES["archivo_transacciones"],
    )
