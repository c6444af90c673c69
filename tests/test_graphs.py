"""Test payment cycles and critical links against brute-force searches on synthetic graphs."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

from tenderscreen.operators.affiliation.links import critical_links
from tenderscreen.operators.contracts.circles import (
    find_payment_cycles,
    trace_payment_cycles,
)
from tests.building import field, collect_by_key, make_df, collect_sorted_tuples
from tests.traffic import each_step, find_plan_nodes

DAY = date(2020, 1, 1)


def find_reachable_nodes(start, edges):
    visited = {start}
    while frontier := {dst for src, dst in edges if src in visited} - visited:
        visited |= frontier
    return visited


def reference_shortest_cycle(firm, transfers):
    """Return the minimum hop count and earliest end date over the firm's time-ordered cycles."""
    visited, frontier, cycles = set(), {(firm, -1)}, []
    for hops in count(1):
        next_states = {
            (dst, day)
            for node, arrival in frontier
            for src, dst, day in transfers
            if src == node and day >= arrival
        }
        cycles += [
            (hops, DAY + timedelta(day)) for node, day in next_states if node == firm
        ]
        frontier, visited = next_states - visited, visited | next_states
        if not frontier:
            return tuple(map(min, zip(*cycles))) or (None, None)


def make_transfers_df(spark, transfers):
    rows = [
        {
            "event_id": event_id,
            "event_type": "transfer" if event_id % 2 else "subcontract",
            "payer_inn": payer,
            "payee_inn": payee,
            "event_date": None if day is None else DAY + timedelta(day),
            "amount": Decimal(amount[0]) if amount else None,
        }
        for event_id, (payer, payee, day, *amount) in enumerate(transfers)
    ]
    payment = {
        "event_id": -1,
        "event_type": "payment",
        "payer_inn": "out",
        "payee_inn": "a",
    }
    return make_df(spark, "execution_events", [*rows, rows[0], payment])


def test_payment_cycles_match_reference_with_hub_and_long_cycles(spark):
    rng = random.Random(4)
    firms = [f"f{i:02}" for i in range(50)] + ["hub"] * 12
    transfers = [(*rng.choices(firms, k=2), rng.randrange(6)) for _ in range(110)]
    transfers += [(f"timed{i}", f"timed{(i + 1) % 12}", i // 2) for i in range(12)]
    transfers += [
        (f"long{i:03}", f"long{(i + 1) % 150:03}", 200 - i) for i in range(150)
    ]
    transfers += [("hub", "timed3", 0), ("timed5", "long007", 9)]
    transfers = [transfer for transfer in transfers if transfer[0] != transfer[1]]
    reachable = {
        a: find_reachable_nodes(a, [transfer[:2] for transfer in transfers])
        for a, _, _ in transfers
    }
    components = {
        a: [b for b in reachable[a] if a in reachable.get(b, ())] for a in reachable
    }
    expected = [
        (a, min(c), len(c), *reference_shortest_cycle(a, transfers))
        for a, c in components.items()
        if c[1:]
    ]
    assert ("timed0", "timed0", 12, 12, DAY + timedelta(5)) in expected

    cycles_df = find_payment_cycles(
        make_transfers_df(spark, transfers), make_df(spark, "participations", [])
    )
    columns = "inn", "circle_id", "circle_size", "return_hops", "returned_on"
    assert collect_sorted_tuples(cycles_df, *columns) == sorted(expected, key=str)


def test_earliest_cycle_can_differ_from_shortest_and_metrics_are_per_component(spark):
    transfers = [
        ("a", "b", 1, 10),
        ("b", "a", 9),
        ("b", "c", 1, 7),
        ("c", "a", 2, 5),
        ("a", "a", 0, 1),
    ]
    transfers += [("a", "out", 1, 99), ("x", "y", None, 3), ("y", "x", 4)]
    participations = (
        field("P1", ["a", "b", "x", "out"]) + field("P2", "ab") + field("P3", "ac")
    )
    assert collect_sorted_tuples(
        find_payment_cycles(
            make_transfers_df(spark, transfers),
            make_df(spark, "participations", participations),
        )
    ) == [
        ("a", "a", 3, 10, 5, 2, 2, DAY + timedelta(2)),
        ("b", "a", 3, 7, 10, 1, None, None),
        ("c", "a", 3, 5, 7, 1, None, None),
        ("x", "x", 2, 3, None, 0, None, None),
        ("y", "x", 2, None, 3, 0, None, None),
    ]


def test_traced_cycles_are_shortest_time_ordered_paths_of_input_payments(spark):
    rng = random.Random(7)
    firms = [f"f{i:02}" for i in range(25)] + ["hub"] * 8
    transfers = [
        (*rng.sample(firms, 2), rng.randrange(5), i * 37 % 101) for i in range(70)
    ]
    transfers = [transfer for transfer in transfers if transfer[0] != transfer[1]]
    transfers += [*transfers[:9], ("x", "y", 1, 5), ("y", "x", 1)]
    dated_edges = [transfer[:3] for transfer in transfers]
    min_hops = {
        firm: hops
        for firm, _, _ in dated_edges
        if (hops := reference_shortest_cycle(firm, dated_edges)[0])
    }
    assert max(min_hops.values()) > 3

    undated_transfers = [("p", "q", None, 1), ("q", "p", 2, 1)]
    actual = collect_by_key(
        trace_payment_cycles(make_transfers_df(spark, transfers + undated_transfers)),
        "inn",
        "step",
    )
    assert len(actual) == sum(min_hops.values())
    for firm, hops in min_hops.items():
        steps = [actual[firm, step] for step in range(1, hops + 1)]
        payers, payees, days = zip(*(dated_edges[row["event_id"]] for row in steps))
        assert (firm, *payees) == (*payers, firm) and list(days) == sorted(days)
        assert all(
            row["event_id"] == dated_edges.index(dated_edges[row["event_id"]])
            for row in steps
        )
        min_amount = (
            None
            if firm in "xy"
            else min(transfers[row["event_id"]][3] for row in steps)
        )
        assert {(row["return_hops"], row["returnable"]) for row in steps} == {
            (hops, min_amount)
        }


def test_critical_links_match_brute_force_edge_removal(splitting_spark):
    rng = random.Random(5)
    firms = [f"f{i:02}" for i in range(70)] + ["hub"] * 15
    edges = [rng.sample(firms, 2) for _ in range(75)] + [
        ("p", "q"),
        ("q", "p"),
        ("r", "s"),
    ]
    edges += [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(100)] + [
        ("chain020", "chain070")
    ]
    levels = rng.choices(["A", "B", "C", "D", "a", None], k=len(edges))
    rows = [
        {
            "link_id": link_id,
            "subject_a_inn": a,
            "subject_b_inn": b,
            "evidence_level": level,
        }
        for link_id, ((a, b), level) in enumerate(zip(edges, levels))
    ]
    parallel_link = {"subject_a_inn": "r", "subject_b_inn": "s"}
    inactive_links = [
        parallel_link | {"link_id": -1, "status": "опровергнуто"},
        parallel_link | {"link_id": -2, "valid_to": DAY},
    ]
    normalized_levels = [level if level != "a" else None for level in levels]
    sorted_ids = sorted(
        (i for i, (a, b) in enumerate(edges) if a != b),
        key=lambda i: normalized_levels[i] or "E",
    )

    def find_component(start, link_ids):
        return find_reachable_nodes(
            start, [edge for i in link_ids for edge in (edges[i], edges[i][::-1])]
        )

    expected = []
    for position, link_id in enumerate(sorted_ids):
        a, b = sorted(edges[link_id])
        component_a, component_b = (
            find_component(node, sorted_ids[:position] + sorted_ids[position + 1 :])
            for node in (a, b)
        )
        disconnected_count = (
            0 if b in component_a else min(len(component_a), len(component_b))
        )
        in_spanning_forest = b not in find_component(a, sorted_ids[:position])
        expected.append(
            (
                link_id,
                a,
                b,
                min(component_a | component_b),
                normalized_levels[link_id],
                in_spanning_forest,
                b not in component_a,
                disconnected_count,
            )
        )
    links_df = make_df(
        splitting_spark, "corporate_links", rows + rows[::2] + inactive_links
    )
    assert collect_sorted_tuples(critical_links(links_df, DAY)) == sorted(
        expected, key=str
    )


def test_cycle_detection_never_broadcasts_the_graph(spark):
    transfer = {"event_type": "transfer", "event_date": DAY}
    events = [
        {"event_id": event_id, "payer_inn": payer, "payee_inn": payee, **transfer}
        for event_id, (payer, payee) in enumerate(["ab", "ba"])
    ]
    participations_df = make_df(spark, "participations", field("P", "ab"))
    with each_step(
        lambda df, _: len(find_plan_nodes(df, "BroadcastExchange"))
    ) as broadcast_counts:
        cycles_df = find_payment_cycles(
            make_df(spark, "execution_events", events), participations_df
        )
    assert collect_sorted_tuples(cycles_df, "inn", "rivals", "return_hops") == [
        ("a", 1, 2),
        ("b", 1, 2),
    ]
    assert not any(broadcast_counts) and not find_plan_nodes(
        cycles_df, "BroadcastExchange"
    )
