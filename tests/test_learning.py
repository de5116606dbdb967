"""Evaluate models on held-out data against simple baselines."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from cuadre.learning.movements import learn_account_segments, learn_movement_type
from cuadre.learning.transfers import learn_rejection_risk, learn_unusual_transfers
from cuadre.learning.volume import learn_daily_volume
from tests.comparing import assert_rows, collect_rows
from tests.one_by_one import read_balances
from tests.tables import read_rows, write_tables

MOVEMENT_TYPES = ("compra", "deposito", "retiro")


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def get_movement_label(movement: dict) -> str | None:
    movement_type = (movement["tipo_transaccion"] or "").lower()
    return movement_type if movement_type in MOVEMENT_TYPES else None


def trains_on_movement(movement: dict) -> bool:
    return bool(
        get_movement_label(movement)
        and movement["fecha"]
        and movement["fecha"] < date(2024, 7, 1)
    )


def is_training_transfer(transfer: dict) -> bool:
    return transfer["estado"] in ("RECHAZADA", "COMPLETADA") and transfer[
        "fecha"
    ] < date(2024, 8, 28)


def test_rejection_risk_beats_base_rate_and_matches_balance_ratio_auc(
    spark, sample_dir
):
    transfers = {row["id"]: row for row in read_rows(sample_dir, "transferencia")}
    balances = read_balances(sample_dir)
    base_rate = np.mean(
        [
            row["estado"] == "RECHAZADA"
            for row in transfers.values()
            if is_training_transfer(row)
        ]
    )
    held_out = [
        transfers[row["transferencia_id"]] | row
        for row in collect_rows(learn_rejection_risk(spark, sample_dir).dropna())
    ]
    risk, rejected = (
        np.array([row[column] for row in held_out])
        for column in ("riesgo", "rechazada")
    )
    ratio = np.array(
        [
            float(row["monto"] / max(balances.get(row["cuenta_origen"]) or 1, 1))
            for row in held_out
        ]
    )
    assert np.mean((risk - rejected) ** 2) < np.mean((base_rate - rejected) ** 2)
    assert area_under_curve(risk, rejected) >= area_under_curve(ratio, rejected) - 0.02


def test_all_non_training_transfers_are_scored(on_all_tables):
    def check(session, folder):
        scored_df = learn_rejection_risk(session, folder).selectExpr(
            "transferencia_id", "riesgo BETWEEN 0 AND 1"
        )
        assert_rows(
            scored_df,
            [
                (row["id"], True)
                for row in read_rows(folder, "transferencia")
                if not is_training_transfer(row)
            ],
        )

    on_all_tables(check)


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    masked_dir = write_tables(
        tmp_path,
        cuenta=read_rows(odd_dir, "cuenta"),
        transferencia=[
            (
                row
                if is_training_transfer(row)
                else row | {"estado": "PENDIENTE", "motivo": None}
            )
            for row in read_rows(odd_dir, "transferencia")
        ],
        movimiento_anual=[
            row if trains_on_movement(row) else row | {"tipo_transaccion": None}
            for row in read_rows(odd_dir, "movimiento_anual")
        ],
    )
    for model, label_col in (
        (learn_rejection_risk, "rechazada"),
        (learn_movement_type, "tipo_real"),
    ):
        assert_rows(
            model(spark, masked_dir).drop(label_col),
            collect_rows(model(spark, odd_dir).drop(label_col)),
        )


def test_movement_type_accuracy_matches_sign_and_first_word_baseline(spark, sample_dir):
    def get_lookup_key(row):
        return (
            row["monto"] and row["monto"].compare(0),
            row["descripcion"] and row["descripcion"].lower().split(" ")[0],
        )

    movements = read_rows(sample_dir, "movimiento_anual")
    label_counts = defaultdict(Counter)
    for row in filter(trains_on_movement, movements):
        label_counts[get_lookup_key(row)][get_movement_label(row)] += 1
    held_out = [
        row
        for row in movements
        if get_movement_label(row) and not trains_on_movement(row)
    ]
    predicted = {
        row["id"]: row["tipo_predicho"]
        for row in collect_rows(learn_movement_type(spark, sample_dir))
    }
    baseline = np.mean(
        [
            max(MOVEMENT_TYPES, key=label_counts[get_lookup_key(row)].__getitem__)
            == get_movement_label(row)
            for row in held_out
        ]
    )
    assert (
        np.mean([predicted[row["id"]] == get_movement_label(row) for row in held_out])
        >= baseline - 0.02
    )


def test_all_non_training_movements_are_classified(on_all_tables):
    def check(session, folder):
        scored_df = learn_movement_type(session, folder)
        expected = [
            (row["id"], get_movement_label(row), True)
            for row in read_rows(folder, "movimiento_anual")
            if not trains_on_movement(row)
        ]
        assert_rows(
            scored_df.selectExpr(
                "id",
                "tipo_real",
                f"tipo_predicho IN {MOVEMENT_TYPES} AND confianza BETWEEN 0 AND 1",
            ),
            expected,
        )

    on_all_tables(check)


def test_segments_are_compact(spark, sample_dir):
    accounts_pdf = learn_account_segments(spark, sample_dir).toPandas()
    points, segments = (
        accounts_pdf.iloc[:, 1:5].to_numpy(),
        accounts_pdf["segmento"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segments) >= 0.95
    assert distances[segments, np.arange(len(points))].sum() <= (points**2).sum() / 2


def test_segment_features(on_all_tables):
    def check(session, folder):
        balances = read_balances(folder)
        movements_by_account = defaultdict(list)
        for row in read_rows(folder, "movimiento_anual"):
            if row["cuenta_id"] in balances:
                movements_by_account[row["cuenta_id"]].append(row)
        for row in collect_rows(learn_account_segments(session, folder)):
            account, *features, segment = row.values()
            movements = movements_by_account.pop(account)
            shares = [
                np.mean(
                    [get_movement_label(movement) == label for movement in movements]
                )
                for label in ("deposito", "retiro")
            ]
            log_mean_amount = np.log1p(
                np.mean([float(abs(movement["monto"] or 0)) for movement in movements])
            )
            assert features == pytest.approx(
                [np.log(len(movements)), log_mean_amount, *shares]
            ) and segment in range(5)
        assert not movements_by_account

    on_all_tables(check)


def test_volume_forecast_matches_least_squares_fit(on_all_tables):
    def check(session, folder):
        dated_rows = [row for row in read_rows(folder, "transaccion") if row["fecha"]]
        expected = {}
        for side in ("debito", "credito") if dated_rows else ():
            start_date, end_date = min(row["fecha"] for row in dated_rows), max(
                row["fecha"] for row in dated_rows
            )
            daily_totals = np.zeros((end_date - start_date).days + 1)
            for row in dated_rows:
                if (row["tipo"] == "debito") == (side == "debito"):
                    daily_totals[(row["fecha"] - start_date).days] += float(
                        row["monto"] or 0
                    )
            days = np.arange(len(daily_totals) + 28)
            design_matrix = np.column_stack([np.eye(7)[days % 7], days])
            fitted = (
                design_matrix @ np.linalg.lstsq(design_matrix[:-28], daily_totals)[0]
            )
            expected |= {
                (side, end_date + timedelta(horizon)): value
                for horizon, value in enumerate(fitted[-28:], 1)
            }
        forecast = {
            (row["lado"], row["fecha"]): row["monto_previsto"]
            for row in collect_rows(learn_daily_volume(session, folder))
        }
        assert forecast == pytest.approx(expected, rel=1e-9)

    on_all_tables(check)


@pytest.mark.parametrize(("last_day", "rows"), [(13, 0), (14, 56)])
def test_forecast_requires_two_weeks_of_history(spark, tmp_path, last_day, rows):
    ledger = [{"id": day, "fecha": date(2024, 1, day)} for day in (1, last_day)]
    assert (
        learn_daily_volume(spark, write_tables(tmp_path, transaccion=ledger)).count()
        == rows
    )


def test_anomaly_score_is_relative_to_payer_history(spark, tmp_path):
    def make_transfer(origin, destination, amount):
        return {
            "cuenta_origen": origin,
            "cuenta_destino": destination,
            "monto": Decimal(amount),
        }

    history = [
        make_transfer(payer, 9, base_amount + base_amount * step // 100)
        for payer, base_amount in ((1, 1_000), (2, 400_000))
        for step in range(60)
    ]
    requests = [
        make_transfer(1, 9, 1_200),
        make_transfer(2, 9, 450_000),
        make_transfer(1, 9, 450_000),
        make_transfer(1, 8, 1_200),
    ]
    folder = write_tables(
        tmp_path,
        transferencia=history,
        cuenta=[
            {"cuenta_id": payer, "saldo_final": Decimal(10**7)} for payer in (1, 2)
        ],
        solicitud_transferencia=[
            {"solicitud_id": request_id, **request}
            for request_id, request in enumerate(requests)
        ],
    )
    typical_small, typical_large, amount_outlier, new_payee = collect_rows(
        learn_unusual_transfers(spark, folder).orderBy("solicitud_id")
    )
    assert min(amount_outlier["puntaje"], new_payee["puntaje"]) > 10 * max(
        typical_small["puntaje"], typical_large["puntaje"]
    )
    assert (amount_outlier["motivo"], new_payee["motivo"]) == (
        "MONTO_ATIPICO",
        "DESTINO_NUEVO",
    )


def test_all_transfer_requests_get_anomaly_scores(on_all_tables):
    def check(session, folder):
        scored_df = learn_unusual_transfers(session, folder).selectExpr(
            "solicitud_id", "puntaje >= 0 AND NOT isnan(puntaje)"
        )
        assert_rows(
            scored_df,
            [
                (row["solicitud_id"], True)
                for row in read_rows(folder, "solicitud_transferencia")
            ],
        )

    on_all_tables(check)
