"""Test account clustering and funds tracing against pure Python reference implementations."""

from collections import Counter, defaultdict
from operator import itemgetter

from cuadre.operators.components import connected_components
from cuadre.plans.ingest import validate_accounts
from cuadre.plans.network import (
    duplicate_account_clusters,
    funds_trace,
    transfer_network_groups,
)
from tests.comparing import assert_rows, collect_rows
from tests.one_by_one import read_balances
from tests.tables import read_rows


def find_connected_components(linked_sets) -> dict[int, set[int]]:
    """Map each node to its component, excluding singletons. Nodes in the same input set are connected."""
    components = {}
    for nodes in linked_sets:
        merged = set().union(*(components.get(node, {node}) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return {
        node: component for node, component in components.items() if len(component) > 1
    }


def read_completed_transfers(folder):
    return [
        row
        for row in read_rows(folder, "transferencia")
        if row["estado"] == "COMPLETADA"
    ]


def test_connected_components_on_long_path_star_and_isolated_pairs(strained):
    path = [i * 7919 % 1009 for i in range(700)]
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(2001, 2400)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    nodes_by_label = defaultdict(set)
    for row in collect_rows(
        connected_components(strained.createDataFrame(edges, "a long, b long"))
    ):
        nodes_by_label[row["label"]].add(row["node"])
    assert sorted(nodes_by_label.values(), key=min) == [
        {-1, -2},
        set(path),
        set(range(2000, 2400)),
    ]


def test_transfer_groups(on_all_tables):
    def check(session, folder):
        transfers = [
            row
            for row in read_completed_transfers(folder)
            if row["cuenta_origen"] != row["cuenta_destino"]
        ]
        groups = find_connected_components(
            map(itemgetter("cuenta_origen", "cuenta_destino"), transfers)
        )
        turnover = Counter()
        for row in transfers:
            turnover[min(groups[row["cuenta_origen"]])] += row["monto"]
        expected = [
            (account, min(group), len(group), turnover[min(group)])
            for account, group in groups.items()
        ]
        assert_rows(transfer_network_groups(session, folder), expected)

    on_all_tables(check)


def test_duplicate_clusters(on_all_tables):
    def check(session, folder):
        ids_by_key = defaultdict(set)
        for row in collect_rows(
            validate_accounts(session, folder).filter("desenlace = 'ESCRITA'")
        ):
            ids_by_key[row["nombre"], row["saldo"], row["edad"], row["tipo"]].add(
                row["cuenta_id"]
            )
        expected = [
            (account, min(cluster), len(cluster))
            for account, cluster in find_connected_components(
                ids_by_key.values()
            ).items()
        ]
        assert_rows(duplicate_account_clusters(session, folder), expected)

    on_all_tables(check)


def test_funds_trace_follows_transfers_in_chronological_order(on_all_tables):
    def check(session, folder):
        sources = {
            account
            for account, balance in read_balances(folder).items()
            if balance and balance < 0
        }
        first_arrivals = {}
        for row in sorted(
            read_completed_transfers(folder), key=itemgetter("creada_en", "id")
        ):
            origin = row["cuenta_origen"]
            created_at = row["creada_en"]
            if origin in sources or (
                origin in first_arrivals and first_arrivals[origin][0] < created_at
            ):
                first_arrivals.setdefault(
                    row["cuenta_destino"], (created_at, row["id"], origin)
                )
        assert_rows(
            funds_trace(session, folder),
            [
                (account, *arrival)
                for account, arrival in first_arrivals.items()
                if account not in sources
            ],
        )

    on_all_tables(check)
