"""Edge case tests for the descriptive screens, using synthetic data and hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import combinations
from statistics import correlation

import pytest

from tenderscreen.cli import get_jobs
from tests.awkward import REQUIRED_COLUMNS
from tests.building import (
    AUCTION_START,
    make_application,
    make_auction_bids,
    field,
    save_tables,
    collect_sorted_tuples,
)

DAY = date(2020, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, with all other tables empty."""

    def run_job(job_name, **tables):
        data_dir = save_tables(tmp_path, **dict.fromkeys(REQUIRED_COLUMNS, []) | tables)
        return collect_sorted_tuples(get_jobs()[job_name](spark, data_dir))

    return run_job


def make_procurement(procurement_id, nmck=None, **columns):
    return {"procurement_id": procurement_id, "nmck": nmck and Decimal(nmck), **columns}


def make_event(event_id, contract_id, event_type, amount=None, day=None):
    columns = {
        "event_type": event_type,
        "amount": amount and Decimal(amount),
        "event_date": day,
    }
    return {"event_id": event_id, "contract_id": contract_id, **columns}


def make_attribute(inn, attribute_type, value, **columns):
    return {"inn": inn, "attribute_type": attribute_type, "value": value, **columns}


def test_near_pairs_include_five_second_gaps_equal_timestamps_and_same_bidder(run):
    seconds = [5, 0, 0, 5.000001, None, 10, 30, 2.5]
    bids = make_auction_bids("P", "ABABABAA", seconds) + make_auction_bids(
        "Q", "B", [0]
    )
    timed_bids = sorted(
        (second, i) for i, second in enumerate(seconds) if second is not None
    )
    expected = []
    for (first_time, first), (second_time, second) in combinations(timed_bids, 2):
        ids, inns = (
            [bids[n][key] for n in (first, second)]
            for key in ("bid_id", "participant_inn")
        )
        if second_time - first_time <= 5:
            expected.append(
                (
                    *ids,
                    "P",
                    *inns,
                    round(second_time - first_time, 6),
                    inns[0] != inns[1],
                )
            )
    assert run("near_bid_pairs", bids=bids) == sorted(expected)
    assert len(expected) == 10


def test_violations_are_deduplicated_and_missing_values_are_not_also_invalid(run):
    valid_link = (
        1,
        "0000000001",
        "000000000002",
        "address",
        DAY,
        DAY,
        "doc",
        "A",
        None,
    )
    invalid_link = (
        2,
        "00000000001",
        " ",
        "address",
        DAY,
        DAY - timedelta(1),
        "doc",
        "a",
        "?",
    )
    indicator = {
        "indicator_id": 3,
        "indicator_type": "price",
        "value": 0.0,
        "threshold": None,
    }
    indicator |= {
        "method": "m",
        "source_document_id": "\t",
        "alternative_explanation": "",
        "status": "ok",
    }
    events = [
        make_event(n, c, "act", day=DAY) | {"evidence_level": "D"}
        for n, c in enumerate(["c", "x", " "])
    ]
    assert run(
        "constraint_violations",
        corporate_links=[valid_link, invalid_link, invalid_link],
        technical_indicators=[indicator],
        execution_events=events,
        contracts=[{"contract_id": "c"}],
        source_documents=[("d", "contract", "c", None, "url", None, "hash", "")],
    ) == [
        ("corporate_links", "2", "evidence_level", "invalid"),
        ("corporate_links", "2", "subject_a_inn", "invalid"),
        ("corporate_links", "2", "subject_b_inn", "missing"),
        ("corporate_links", "2", "valid_to", "invalid"),
        ("execution_events", "1", "contract_id", "orphan"),
        ("execution_events", "2", "contract_id", "missing"),
        ("source_documents", "d", "downloaded_at", "missing"),
        ("source_documents", "d", "evidence_level", "missing"),
        ("technical_indicators", "3", "alternative_explanation", "missing"),
        ("technical_indicators", "3", "status", "invalid"),
        ("technical_indicators", "3", "threshold", "missing"),
    ]


def test_activity_uses_latest_price_even_if_higher_and_ties_share_a_rank(run):
    bids = make_auction_bids(
        "P", "ABACAB", [-1.5, 2, 2, 4, 8.5, None], [95, 90, 70, 99, 90, 1]
    )
    bids += make_auction_bids("unstored", "A", [0], [5])
    assert run(
        "bidder_activity",
        bids=bids,
        procurements=[make_procurement("P", 100, opened_at=AUCTION_START)],
    ) == [
        ("P", "A", 3, -1.5, 5.0, 5, 90, 10.0, 1),
        ("P", "B", 1, 2.0, None, 2, 90, 10.0, 1),
        ("P", "C", 1, 4.0, None, 4, 99, 1.0, 3),
        ("unstored", "A", 1, None, None, 1, 5, None, 1),
    ]


def test_sequences_collapse_consecutive_bids_break_ties_by_id_and_require_two_timed_bidders(
    run,
):
    bids = make_auction_bids("P", "AABA", [1, 2, 3, 4]) + make_auction_bids(
        "Q", "ABA", [7, 7, 7]
    )
    bids += make_auction_bids("R", "BAC", [2, 1, None]) + make_auction_bids(
        "S", "AB", [1, None]
    )
    assert run("bid_sequences", bids=bids + make_auction_bids("T", "BA", [1, 2])) == [
        ("P", "A>B>A", 3, "A>B", 2, 3),
        ("Q", "A>B>A", 3, "A>B", 2, 3),
        ("R", "A>B", 2, "A>B", 1, 3),
        ("T", "B>A", 2, "B>A", 1, 1),
    ]


def test_price_ladder_does_not_fill_nulls_from_other_stages(run):
    participations = [
        ("P", "A", None, True, 1, Decimal(80)),
        ("P", "B", None, True, 1, Decimal(75)),
    ]
    contracts = [
        ("a", "P", None, "A", None, Decimal(50)),
        ("b", "P", None, "A"),
        ("c", "P", None, "B"),
    ]
    events = [make_event(1, "b", "amendment", -5)] * 2 + [
        make_event(2, "a", "act"),
        make_event(3, "c", "act", 9),
    ]
    assert run(
        "price_ladder",
        procurements=[make_procurement("P", 100)],
        participations=[*participations, ("unstored", "A")],
        bids=make_auction_bids("P", "AAAB", [5, 1, 5, None], [85, 90, 88, 75]),
        contracts=contracts,
        execution_events=[
            *events,
            make_event(4, "c", "amendment", 3),
            make_event(5, "a", "payment", 1),
        ],
    ) == [
        ("P", "A", 100, 90, 88, 80, 75, 50, 45, None),
        ("P", "B", 100, None, None, 75, 75, None, None, 9),
        ("unstored", "A", *[None] * 8),
    ]


def test_correlation_uses_price_deltas_across_gaps_and_mean_ranks_for_ties(run):
    seconds = [
        0,
        120,
        239.9,
        240,
        360,
        480,
        600,
        1,
        121,
        361,
        481,
        601,
        2,
        122,
        242,
        362,
    ]
    prices = [100, 99, 98, 97, 92, 90, 81, 100, 97, 90, 89, 85, 50, 49, 48, 47]
    deltas_a = [-2, -5, -2, -9]
    deltas_b = [-3, -7, -1, -4]
    coefficients = [
        correlation(deltas_a, deltas_b, method=method)
        for method in ("linear", "ranked")
    ]
    assert run(
        "trajectory_correlation",
        bids=make_auction_bids("P", "AAAAAAABBBBBCCCC", seconds, prices),
    ) == [
        pytest.approx(("P", "A", "B", 4, *coefficients)),
        ("P", "A", "C", 3, None, None),
        ("P", "B", "C", 2, None, None),
    ]


def test_distance_starts_once_both_have_bid_and_counts_coincident_grid_points(run):
    bids = make_auction_bids("P", "ABAB", [0, 50, 75.000001, 100], [200, 180, 150, 160])
    bids += make_auction_bids("Q", "AB", [3, 3], [10, 7]) + make_auction_bids(
        "free", "AB", [0, 1], [1, 1]
    )
    procurements = [
        make_procurement("P", 200),
        make_procurement("Q", 10),
        make_procurement("free", "0"),
    ]
    assert run("trajectory_distance", bids=bids, procurements=procurements) == [
        pytest.approx(
            ("P", "A", "B", 3, ((0.1**2 + 0.1**2 + 0.05**2) / 3) ** 0.5, 0.1)
        ),
        pytest.approx(("Q", "A", "B", 5, 0.3, 0.3)),
    ]


MARKETS = [
    make_procurement(
        "P", region="r", okpd2="1", customer_inn="K", published_at=AUCTION_START
    ),
    make_procurement("Q", region="r", okpd2="1"),
    make_procurement("R", region="R", okpd2="1", customer_inn="K"),
    make_procurement("S", okpd2="1", customer_inn="L"),
]


def test_pairs_are_counted_by_exact_market_regardless_of_admission(run):
    participations = (
        field("P", "BA", admitted=False) + field("Q", "A") + field("Q", "B")
    )
    participations += field("R", "AB") + field("S", "AB") + field("unstored", "AB")
    actual = run("pair_repeats", participations=participations, procurements=MARKETS)
    assert [
        (*row[:-2], *(ts and ts.astimezone(UTC) for ts in row[-2:])) for row in actual
    ] == [
        ("R", "1", "A", "B", 1, 1, 0, 1, None, None),
        ("r", "1", "A", "B", 2, 1, 2, 1, AUCTION_START, AUCTION_START),
    ]


def test_recurring_groups_match_full_bidder_set_and_count_unknown_procurements(run):
    bidders_by_auction = {
        "P": "AB",
        "Q": "AB",
        "unstored": "BA",
        "R": "ABC",
        "S": "C",
        "T": "C",
    }
    participations = [
        row
        for auction_id, firms in bidders_by_auction.items()
        for row in field(auction_id, firms)
    ]
    participations += [(auction_id, inn) for auction_id in "UV" for inn in "XY"]
    assert run(
        "recurring_groups", participations=participations, procurements=MARKETS
    ) == [
        ("A__B", 2, 3, 2, 1, 1),
        ("X__Y", 2, 2, 0, 0, 0),
    ]


def test_customer_supplier_matrix_groups_null_keys_separately_and_uses_utc_year(run):
    year_end = datetime(2020, 12, 31, 23, 59, tzinfo=UTC)
    procurements = [
        make_procurement(
            procurement_id, customer_inn="K", region="r", published_at=year_end
        )
        for procurement_id in "PQR"
    ]
    procurements += [make_procurement("S", customer_inn="K"), make_procurement("T")]
    participations = (
        field("P", "AB", final_price=Decimal(7)) + field("Q", "A") + field("R", "B")
    )
    participations += [("S", "A"), *field("T", "A")]
    assert run(
        "customer_supplier_matrix",
        participations=participations,
        procurements=procurements,
    ) == [
        ("A", "K", "r", 2020, 2, 2, 7, 2 / 3, 3, 2),
        ("A", "K", None, None, 1, 0, None, None, 3, 2),
        ("B", "K", "r", 2020, 2, 1, None, 1 / 3, 2, 1),
    ]


def test_passive_bidders_require_two_indicators_and_cheaper_rival_with_exact_thresholds(
    run,
):
    bids = make_auction_bids(
        "P", "ABCDD", [0, 5, 4.9, 9, 10], ["99", "98.99", "98", "97", "96"]
    )
    bids += make_auction_bids("Q", "AB", [0, 8], [100, 100]) + make_auction_bids(
        "alone", "AA", [0, 1], [100, 100]
    )
    procurements = [
        make_procurement(procurement_id, 100) for procurement_id in ("P", "Q", "alone")
    ]
    assert run("passive_bidders", bids=bids, procurements=procurements) == [
        ("A", 2, 2, 2, 2, 1, 1.0, 1.0, 1.0, 0.5),
        ("B", 2, 2, 1, 0, 0, 1.0, 0.5, 0.0, 0.0),
        ("C", 1, 1, 0, 1, 1, 1.0, 0.0, 1.0, 1.0),
        ("D", 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_reduction_at_iqr_fence_is_not_an_outlier_and_small_markets_are_not_assessed(
    run,
):
    reductions_by_region = {
        "on": [-20, 10, 20, 30, 60],
        "off": [-21, 10, 20, 30, 61],
        "small": [0, 0, 0, 90],
    }
    procurements = [make_procurement("unpriced", 100, region="on", okpd2="1")]
    participations = field("unpriced", "A")
    for region, reductions in reductions_by_region.items():
        for i, reduction in enumerate(reductions):
            procurements.append(
                make_procurement(f"{region}{i}", 100, region=region, okpd2="1")
            )
            for inn, price in (("A", 100 - reduction), ("B", 200)):
                participations += field(f"{region}{i}", inn, final_price=Decimal(price))
    actual = run(
        "price_outliers", participations=participations, procurements=procurements
    )
    assert [row[-1] for row in actual] == [
        "low",
        *["usual"] * 3,
        "high",
        *["usual"] * 5,
    ] + ["not_assessed"] * 4
    assert {row[4:7] for row in actual} == {(5, 10, 30), (4, 0, 22.5)}


def test_registry_case_is_active_if_any_period_is_active_and_participations_count_once(
    run,
):
    as_of_date = date(2025, 12, 31)
    auction_date = AUCTION_START.date()
    records = [
        make_attribute(
            "A", "debarment", "N  1", valid_from=auction_date, valid_to=date(2021, 1, 1)
        ),
        make_attribute("A", "debarment", " n 1", valid_from=as_of_date),
        make_attribute("A", "debarment", "N 2", valid_to=as_of_date),
        make_attribute("A", "debarment", "later", valid_from=date(2026, 1, 1)),
        make_attribute("B", "debarment", "N 3", valid_to=auction_date),
        make_attribute("B", "debarment", " "),
        make_attribute("B", "court_case", "N 3"),
    ]
    assert run(
        "registry_matches",
        firm_records=records,
        participants=[("A",), ("B",), ("C",)],
        participations=field("P", "AB") + field("Q", "AB"),
        procurements=MARKETS,
    ) == [("A", 1, 1, 0, 0, 1, 1), ("B", 0, 1, 1, 0, 0, 0), ("C", 0, 0, 0, 0, 0, 0)]


def test_facts_require_official_source_and_corroboration_requires_distinct_sources(run):
    records = [
        make_attribute(
            "A", "director", "X  Y", source="b", evidence_level="D", observed_on=DAY
        ),
        make_attribute("A", "director", " x y", source="B", evidence_level="C"),
        make_attribute("A", "phone", "1", source="a", evidence_level="B"),
        make_attribute("A", "phone", "1", source="a", evidence_level="E"),
        make_attribute("A", "phone", "2", evidence_level="a"),
        make_attribute("A", "name", "Z"),
        make_attribute(None, "phone", "1"),
    ]
    assert run("corroborated_facts", firm_records=records) == [
        ("A", "director", "x y", ["B", "b"], True, "C", "D", "indicator", DAY),
        ("A", "phone", "1", ["a"], False, "B", "B", "fact", None),
        ("A", "phone", "2", [], False, None, None, "indicator", None),
    ]


def test_documents_are_compared_by_distinct_lines_and_blank_properties_never_match(run):
    documents = [
        make_application("1", "P", "B", "a\nb  c\nd\ne\n\na", sha256="F ", author=" "),
        make_application("2", "P", "A", "E\r\nB\xa0C\nd\na\nf", sha256="f", author=" "),
        make_application("3", "P", "A", None),
        make_application("4", "Q", "C", "a\nb c\nd\ne\ng"),
    ]
    assert run("document_overlap", source_documents=documents) == [
        ("1", "2", "P", "B", "A", True, False, False, 4, 0.8),
        ("1", "3", "P", "B", "A", False, False, False, 0, None),
    ]
    assert run("similar_applications", source_documents=documents) == [
        ("1", "2", "B", "A", 0.8, True),
        ("1", "4", "B", "C", 0.8, False),
    ]


def test_lot_controls_exclude_same_procurement_and_partners_rank_by_shared_procurements(
    run,
):
    lots = [{"lot_number": n, "nmck": Decimal(100 * n)} for n in (1, 2, 3)]
    procurements = [
        make_procurement(procurement_id, region="r", okpd2="1", lots=lots)
        for procurement_id in "PQ"
    ]
    awards = [
        ("P", 1, "A", 90),
        ("P", 2, "B", 160),
        ("P", 3, "C", 300),
        ("Q", 1, "A", 50),
    ]
    awards += [("Q", 2, "C", None), ("Q", 3, "A", 100), ("Q", 3, "B", 110)]
    columns = (
        "contract_id",
        "procurement_id",
        "lot_number",
        "supplier_inn",
        "contract_price",
    )
    contracts = [dict(zip(columns, (str(i), *award))) for i, award in enumerate(awards)]
    assert run("lot_screening", procurements=procurements, contracts=contracts) == [
        ("P", 1, 10, "usual", 1, 50, "A", "C", 2),
        ("P", 2, 20, "usual", 2, 40, "B", "A", 1),
        ("P", 3, 0, "usual", 1, 30, "C", "A", 2),
        ("Q", 1, 50, "usual", 2, 15, "A", "C", 2),
        ("Q", 2, None, "not_assessed", 0, None, "C", "A", 2),
        ("Q", 3, 30, "usual", 2, 10, None, None, 0),
    ]


def test_link_confirmation_requires_official_records_with_overlapping_validity(run):
    links = [(n, "A", inn, "director", DAY) for n, inn in enumerate("BCDE")]
    records = [
        make_attribute("A", "director", "x", evidence_level="A"),
        make_attribute(
            "B", "director", "X", evidence_level="B", valid_from=DAY + timedelta(9)
        ),
        make_attribute(
            "C", "director", "x", valid_from=DAY, valid_to=DAY + timedelta(1)
        ),
        make_attribute("D", "director", "x", evidence_level="A", valid_to=DAY),
        *[
            make_attribute(inn, "email", f"{name}@a.example")
            for inn, name in ("Ax", "Ex", "By")
        ],
    ]
    assert run(
        "link_verification", corporate_links=links * 2, firm_records=records
    ) == [
        ("A", "B", "director", 1, True, "confirmed", 3),
        ("A", "C", "director", 1, False, "unofficial", None),
        ("A", "D", "director", 1, True, "other_period", None),
        ("A", "E", "contact", 0, False, "unrecorded", 3),
        ("A", "E", "director", 1, False, "unsupported", 3),
    ]


def test_withdrawal_is_not_rejection_and_sole_win_requires_all_rivals_eliminated(run):
    participations = [
        ("P", "A", None, None, 1),
        ("P", "B", None, False),
        ("S", "B", None, True, 1),
    ]
    participations += [
        ("R", "A", None, True, 1),
        ("R", "B", None, False, None, None, "Заявка ОТОЗВАНА"),
    ]
    participations += [("R", "C"), ("Q", "B", None, False)]
    assert run(
        "admission_screen", participations=participations, procurements=MARKETS
    ) == [
        ("K", "A", 2, 1, 0, 0, 0.0, None, 1.0, 1),
        ("K", "B", 2, 1, 1, 1, 1.0, 0.0, 0.0, 0),
        ("K", "C", 1, 0, 0, 0, None, None, 0.5, 0),
        ("L", "B", 1, 1, 0, 0, 0.0, 1.0, None, 0),
    ]


def test_reconciliation_uses_latest_count_per_source_and_breaks_ties_by_largest(run):
    reported_counts = [
        ("A", "s", 9, None),
        ("A", "s", 1, DAY),
        ("A", "s", 2, DAY),
        ("A", "t", 1, None),
    ]
    records = [
        make_attribute(
            inn, "contract_count", None, source=source, amount=amount, observed_on=day
        )
        for inn, source, amount, day in [
            *reported_counts,
            ("B", "s", 3, DAY),
            ("A", None, 5, DAY),
        ]
    ]
    contracts = [(contract_id, None, None, "A") for contract_id in "ab"]
    participations = field("P", "A") + field("Q", "CA")
    actual = run(
        "count_reconciliation",
        firm_records=records,
        contracts=contracts,
        participations=participations,
    )
    assert actual == [
        ("A", "s", 2, 2, 2, 1, 0, "match"),
        ("A", "t", 1, 2, 2, 1, -1, "extra_rows"),
        ("B", "s", 3, 0, 0, 0, 3, "missing_rows"),
    ]


def test_groups_connect_through_non_bidders_using_only_active_links(run):
    links = [
        (1, "B", "A", None, DAY),
        (2, "A", "C", None, None, date(2025, 12, 31)),
        (3, "A", "B"),
    ]
    links += [(4, "A", "D", None, DAY + timedelta(1)), (5, "E", "E")]
    links += [(6, "A", "E", *[None] * 5, "опровергнуто"), links[0]]
    participations = field("P", "DBCE") + field("Q", "BC")
    actual = run(
        "group_bidding",
        corporate_links=links,
        participations=participations,
        procurements=MARKETS,
    )
    assert actual == [("P", "A", 2020, 2, 4, False, False)]
    assert run("linked_groups", corporate_links=links) == [
        (inn, "A", 3, 3, degree) for inn, degree in zip("ABD", (2, 1, 1))
    ]


def test_pair_evidence_key_is_order_independent(run):
    links = [(1, "B", "A", None, None, None, "y"), (2, "A", "B"), (3, "A", None)]
    indicators = [
        (1, "P", "A", "B", *[None] * 4, "X"),
        (2, "P", "B", "A"),
        (3, None, "C", "A"),
    ]
    participations = field("P", "AB") + field("Q", "BC")
    evidence_tables = {"corporate_links": links * 2, "technical_indicators": indicators}
    assert run("pair_evidence", participations=participations, **evidence_tables) == [
        ("A__B", 2, 2, 1, 1, ["X", "y"]),
        ("A__C", 0, 1, 0, 0, []),
    ]


def test_top_five_peers_share_latest_activity_and_rank_by_cooccurrence_then_id(run):
    records = [make_attribute(inn, "activity", " 1 ") for inn in "ABCDEFGH"]
    records += [
        make_attribute("B", "activity", "2", observed_on=DAY),
        make_attribute("A", "activity", "3"),
    ]
    participations = field("P", "ABCDEFGHI") + field("Q", "AHB") + field("R", "H")
    actual = run("peer_suppliers", firm_records=records, participations=participations)
    tied_peers = [
        ("A", peer, "1", 1, 0.5, rank) for rank, peer in enumerate("CDEF", start=2)
    ]
    assert [row for row in actual if row[0] in "ABI"] == [
        *tied_peers,
        ("A", "H", "1", 2, 2 / 3, 1),
    ]


def test_fisher_counts_only_single_winner_procurements_and_tests_both_directions(run):
    bidder_lists = ["BA", "BA", "BA", "AC", "AC", "A"]
    participations = [
        row for i, firms in enumerate(bidder_lists) for row in field(f"P{i}", firms)
    ]
    participations += field("tie", "A") + field("tie", "B") + [("P3", "B", None, False)]
    assert run("rotation_fisher_test", participations=participations) == [
        pytest.approx(("A", "B", 0, 3, 2, 0, 0.1)),
        ("B", "A", 3, 0, 0, 0, 1),
    ]


def test_customer_ties_must_be_valid_at_signing_and_corroboration_requires_two_sources_each(
    run,
):
    records = [
        make_attribute(inn, "phone", "1", source=source)
        for inn in "SK"
        for source in "ab"
    ]
    records += [
        make_attribute("S", "email", "X", valid_from=DAY, source="a"),
        make_attribute("K", "email", "x "),
    ]
    records += [
        make_attribute("S", "address", "y", valid_to=DAY),
        make_attribute("K", "address", "y"),
    ]
    contracts = [
        ("c", None, "K", "S", DAY),
        ("undated", None, "K", "S"),
        ("own", None, "S", "S", DAY),
    ]
    assert run("supplier_customer_ties", contracts=contracts, firm_records=records) == [
        ("c", "email", "x", "S", "K", None, 1, 0, False),
        ("c", "phone", "1", "S", "K", None, 2, 2, True),
    ]


def test_shared_ip_also_matches_on_subnet_and_empty_identifiers_are_ignored(run):
    bid_ips = [
        ("P", "A", "192.0.2.1"),
        ("P", "B", "192.0.2.1"),
        ("P", "B", "192.0.2.2"),
    ]
    bid_ips += [
        ("Q", "A", "192.0.2.3"),
        ("Q", "B", "192.0.2.4"),
        ("R", "C", "192.0.2.5"),
    ]
    columns = "procurement_id", "participant_inn", "ip", "device"
    assert run(
        "technical_overlap", bids=[dict(zip(columns, (*row, ""))) for row in bid_ips]
    ) == [
        ("P", "A", "B", "ip", "192.0.2.1", 1, 2),
        ("P", "A", "B", "subnet", "192.0.2", 2, 3),
        ("Q", "A", "B", "subnet", "192.0.2", 2, 3),
    ]


def test_contract_foreign_keys_may_be_null_but_not_orphaned(run):
    assert run(
        "key_violations",
        procurements=[("P",), ("P",)],
        participants=[("0000000001",), ("1",)],
        contracts=[("free",), ("lost", "Q")],
        bids=[("b", "P", None)],
    ) == [
        ("bids", "b", "participant_inn", "missing"),
        ("contracts", "lost", "procurement_id", "orphan"),
        ("participants", "1", "participant_inn", "invalid"),
        ("procurements", "P", "procurement_id", "repeated"),
    ]
