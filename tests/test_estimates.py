"""Test that sketch estimates match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from zoneinfo import ZoneInfo

from cuadre.plans import estimates
from tests.comparing import collect_rows
from tests.tables import read_rows, write_tables


def assert_quantile_within_error(estimate, values, quantile, rank_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def check_amount_quantiles(session, folder):
    groups = defaultdict(list)
    for row in read_rows(folder, "transaccion"):
        if row["fecha"] and row["monto"] is not None:
            groups[row["fecha"].replace(day=1), row["tipo"]].append(row["monto"])
    for row in collect_rows(estimates.approx_anomaly_thresholds(session, folder)):
        amounts = groups.pop((row["mes"], row["tipo"]))
        assert (row["transacciones"], row["sobre_umbral"]) == (
            len(amounts),
            sum(amount > 2500 for amount in amounts),
        )
        assert_quantile_within_error(row["p90"], amounts, 0.9, 0.001)
        assert_quantile_within_error(row["p99"], amounts, 0.99, 0.001)
    assert not groups


def check_active_accounts(session, folder):
    accounts_by_month = defaultdict(list)
    for row in read_rows(folder, "movimiento_anual"):
        if row["fecha"] and row["cuenta_id"] is not None:
            accounts_by_month[12 * row["fecha"].year + row["fecha"].month].append(
                row["cuenta_id"]
            )
    estimates_by_month = {
        12 * row["mes"].year + row["mes"].month: row
        for row in collect_rows(estimates.approx_active_accounts(session, folder))
    }
    assert estimates_by_month.keys() == accounts_by_month.keys()
    for month, row in estimates_by_month.items():
        assert row["movimientos"] == len(accounts_by_month[month])
        for column, window_months in (("activas_mes", 1), ("activas_12_meses", 12)):
            exact = len(
                {
                    account
                    for lag in range(window_months)
                    for account in accounts_by_month[month - lag]
                }
            )
            assert abs(row[column] - exact) <= max(2, 0.05 * exact)


def check_heavy_accounts(session, folder):
    counts = Counter(
        row["cuenta_id"]
        for row in read_rows(folder, "movimiento_anual")
        if row["cuenta_id"] is not None
    )
    total = counts.total()
    heavy_hitters = collect_rows(estimates.approx_heavy_accounts(session, folder))
    assert {row["cuenta_id"] for row in heavy_hitters} >= {
        account for account, count in counts.items() if count * 100 >= total
    }
    for row in heavy_hitters:
        assert row["total"] == total and counts[row["cuenta_id"]] >= 0.008 * total
        assert abs(row["movimientos"] - counts[row["cuenta_id"]]) <= 0.002 * total


def test_latency_percentiles(on_all_tables):
    def check(session, folder):
        groups = defaultdict(dict)
        for call in read_rows(folder, "llamada"):
            if call["duracion_ms"] is not None:
                day = (
                    call["terminada_en"].astimezone(ZoneInfo("America/Santiago")).date()
                )
                groups[call["canal"], call["recurso"], day][call["llamada_id"]] = call[
                    "duracion_ms"
                ]
        for row in collect_rows(estimates.approx_latency_percentiles(session, folder)):
            durations = list(
                groups.pop((row["canal"], row["recurso"], row["fecha"])).values()
            )
            assert row["llamadas"] == len(durations)
            for percentile in (50, 95, 99):
                assert_quantile_within_error(
                    row[f"p{percentile}_ms"], durations, percentile / 100, 0.005
                )
        assert not groups

    on_all_tables(check)


def test_amount_quantiles(on_all_tables):
    on_all_tables(check_amount_quantiles)


def test_active_accounts(on_all_tables):
    on_all_tables(check_active_accounts)


def test_heavy_hitter_accounts(on_all_tables):
    on_all_tables(check_heavy_accounts)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_account_id(index):
        return -1 if index % 100 == 0 else -2 if index % 130 == 1 else index

    rows = [
        {
            "id": index,
            "cuenta_id": make_account_id(index),
            "fecha": date(2024, 1, 1),
            "monto": Decimal(index * 7919 % 40_009) / 4,
        }
        for index in range(40_000)
    ]
    folder = write_tables(tmp_path, transaccion=rows, movimiento_anual=rows)
    for check in (check_amount_quantiles, check_active_accounts, check_heavy_accounts):
        check(spark, folder)


def test_quantiles_preserve_amounts_beyond_double_precision(spark, tmp_path):
    max_amount = Decimal("99999999999999999.99")
    amounts = {
        "a": [Decimal("999999999999999.99")],
        "b": [max_amount],
        None: [max_amount - Decimal(n) / 100 for n in range(100)],
    }
    ledger = [
        {"fecha": date(2024, 1, 1), "tipo": txn_type, "monto": amount}
        for txn_type, values in amounts.items()
        for amount in values
    ]
    thresholds_df = estimates.approx_anomaly_thresholds(
        spark, write_tables(tmp_path, transaccion=ledger)
    )
    assert {
        row["tipo"]: (row["p90"], row["p99"]) for row in collect_rows(thresholds_df)
    } == {
        "a": (amounts["a"][0],) * 2,
        "b": (max_amount, max_amount),
        None: (Decimal("99999999999999999.89"), Decimal("99999999999999999.98")),
    }
