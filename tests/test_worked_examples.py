"""Edge cases of the screening rules, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from tenderscreen.plans import affiliation, competition, prices
from tests.awkward import REQUIRED_COLUMNS
from tests.building import (
    AUCTION_START,
    make_auction_bids,
    collect_by_key,
    save_tables,
    make_df,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, with all other tables empty."""

    def run_job(job, *args, **tables):
        data_dir = save_tables(
            tmp_path / "tables", **dict.fromkeys(REQUIRED_COLUMNS, []) | tables
        )
        return job(spark, data_dir, *args)

    return run_job


def date_from_offset(day_offset):
    return None if day_offset is None else date(2020, 1, 1) + timedelta(days=day_offset)


def to_decimal(amount):
    return None if amount is None else Decimal(str(amount))


def make_procurement(key, nmck=None, **overrides):
    defaults = {
        "customer_inn": "K",
        "region": "R",
        "okpd2": "P",
        "published_at": AUCTION_START,
    }
    return {
        "procurement_id": str(key),
        "nmck": to_decimal(nmck),
        **defaults,
        **overrides,
    }


def make_participation(procurement_id, inn, rank=None, price=None, **overrides):
    ids = {"procurement_id": str(procurement_id), "participant_inn": inn}
    return {**ids, "rank": rank, "final_price": to_decimal(price), **overrides}


def fields(*bidder_groups):
    """Build participations: one procurement per group, numbered from 0 and won by its first firm."""
    return [
        make_participation(procurement_id, inn, rank)
        for procurement_id, bidders in enumerate(bidder_groups)
        for rank, inn in enumerate(bidders, start=1)
    ]


def make_contract(
    contract_id, procurement_id, supplier=None, signed_day=None, **overrides
):
    ids = {
        "contract_id": contract_id,
        "procurement_id": str(procurement_id),
        "supplier_inn": supplier,
    }
    return {
        **ids,
        "customer_inn": "K",
        "contract_date": date_from_offset(signed_day),
        **overrides,
    }


def make_events(*rows):
    """Build event rows from (contract ID, day offset, event type, payer, payee) tuples."""
    return [
        (
            event_id,
            contract_id,
            date_from_offset(day_offset),
            event_type,
            to_decimal(1),
            *parties,
        )
        for event_id, (contract_id, day_offset, event_type, *parties) in enumerate(rows)
    ]


def make_attribute(
    inn, attribute_type, value, start_day=None, end_day=None, **overrides
):
    period = {
        "valid_from": date_from_offset(start_day),
        "valid_to": date_from_offset(end_day),
    }
    return {
        "inn": inn,
        "attribute_type": attribute_type,
        "value": value,
        **period,
        **overrides,
    }


def test_shared_attributes_require_overlapping_validity_periods(run):
    address_periods = [
        ("A", None, 10),
        ("B", 10, 20),
        ("C", 9, None),
        ("D", 15, 15),
        ("E", None, 3),
    ]
    records = [
        make_attribute(inn, "address", " Дом  1", *period)
        for inn, *period in address_periods
    ]
    records.append(make_attribute("F", "address", "дом 1а"))
    result = run(affiliation.shared_attributes, firm_records=records)
    assert collect_sorted_tuples(
        result, "inn_a", "inn_b", "value", "shared_from", "shared_to", "holders"
    ) == [
        ("A", "C", "дом 1", date_from_offset(9), date_from_offset(10), 5),
        ("A", "E", "дом 1", None, date_from_offset(3), 5),
        ("B", "C", "дом 1", date_from_offset(10), date_from_offset(20), 5),
    ]


def test_officer_careers_track_one_person_across_four_firms(run):
    tenures = [("A", None, 4), ("A", 8, 10), ("B", 5, 10), ("C", 10, None)]
    tenures += [("D", 13, 20), ("E", 3, 3)]
    records = [
        make_attribute(inn, "director", "Иванов  И.", *period)
        for inn, *period in tenures
    ]
    records.append(make_attribute("D", "founder", "иванов и.", 14, 15))
    result = run(
        affiliation.officer_careers, firm_records=records, participations=fields("AD")
    )
    assert collect_sorted_tuples(result.drop("person")) == [
        ("A", ["director"], None, date_from_offset(10), 3, 1, 1, None, None),
        (
            "B",
            ["director"],
            date_from_offset(5),
            date_from_offset(10),
            3,
            1,
            0,
            None,
            None,
        ),
        ("C", ["director"], date_from_offset(10), None, 3, 1, 0, "A", 0),
        (
            "D",
            ["director", "founder"],
            date_from_offset(13),
            date_from_offset(20),
            3,
            1,
            1,
            "A",
            3,
        ),
    ]


def test_names_match_on_whole_words_ignoring_legal_forms(run):
    names = [
        'ООО "Ёлка-Строй"',
        "ёлка  СТРОЙ",
        "АО Строй",
        "Стройка",
        "Елка",
        "ООО",
        "ИП",
        None,
    ]
    result = run(affiliation.namesakes, participants=list(zip("ABCDEFGH", names)))
    assert collect_sorted_tuples(result, "inn_a", "inn_b", "relation") == [
        ("A", "B", "equal"),
        ("A", "C", "b_in_a"),
        ("B", "C", "b_in_a"),
    ]


def test_reorganisation_chains_handle_cycles(run):
    links = [
        (link_id, *firms, "successor")
        for link_id, firms in enumerate(["AB", "BA", "BC", "CC"])
    ]
    assert collect_sorted_tuples(
        run(affiliation.reorganisation_chains, corporate_links=links)
    ) == [
        ("A", "B", 1, False, True),
        ("A", "C", 2, True, False),
        ("B", "A", 1, False, True),
        ("B", "C", 1, True, False),
    ]


def test_evidence_level_overrides_majority_and_reverted_name_starts_new_period(run):
    observations = [("x", 0, "C"), ("x", 1, "C"), ("X ", 1, "D"), ("y", 1, "A")]
    observations += [("x", 2, None), ("x", 5, "B")]
    records = [
        make_attribute(
            "A",
            "name",
            value,
            observed_on=date_from_offset(day_offset),
            evidence_level=level,
        )
        for value, day_offset, level in observations
    ]
    conflicts_df = run(affiliation.source_conflicts, firm_records=records)
    assert collect_sorted_tuples(conflicts_df, "chosen_value", "rejected_values") == [
        ("y", ["x"])
    ]
    history_df = run(affiliation.firm_attribute_history, firm_records=records)
    assert collect_sorted_tuples(
        history_df, "valid_from", "valid_to", "value", "days_observed"
    ) == [
        (date_from_offset(0), date_from_offset(1), "x", 1),
        (date_from_offset(1), date_from_offset(2), "y", 1),
        (date_from_offset(2), None, "x", 2),
    ]


def test_revenue_growth_is_null_after_missing_year(run):
    records = [
        make_attribute(
            "A", "revenue", None, fiscal_year=year, amount=to_decimal(amount)
        )
        for year, amount in [(2018, 100), (2019, 200), (2021, 50)]
    ]
    result = run(affiliation.financial_trends, firm_records=records)
    assert collect_sorted_tuples(
        result, "fiscal_year", "revenue_growth_pct", "below_peak_pct"
    ) == [
        (2018, None, 0),
        (2019, 100, 0),
        (2021, None, 75),
    ]


def test_recurring_trios_allow_extra_bidders_but_require_all_three_together(run):
    bidder_groups = ["ABC", "BACD", "EABC", *["XY", "YZ", "XZ"] * 3]
    result = run(competition.recurring_trios, participations=fields(*bidder_groups))
    assert collect_sorted_tuples(result) == [("A", "B", "C", 3, 1, 2, 2)]


def test_winner_rotation_skips_uncontested_procurements(run):
    result = run(
        competition.winner_rotation,
        procurements=[make_procurement(key) for key in range(4)],
        participations=[
            *fields("AB", "B", "AB", "BA"),
            make_participation(1, "A", admitted=False),
        ],
    )
    assert collect_sorted_tuples(result.drop("customer_inn", "okpd2")) == [
        ("A", 3, 2, 1.5, 0, 1, 0.5),
        ("B", 3, 1, 1.5, 1, 0, 0.5),
    ]


def test_market_division_and_uncontested_share_by_region(run):
    active_participations = [
        make_participation(0, inn, price=1, admitted=True) for inn in "XY"
    ]
    tables = {
        "procurements": [
            make_procurement(key, region=region) for key, region in enumerate("NSSS")
        ],
        "participations": fields("A", "A", "B") + active_participations,
    }
    division_df = run(competition.market_division, **tables)
    share_columns = (
        "participant_inn",
        "region_concentration",
        "top_region",
        "top_region_dominance",
    )
    assert collect_sorted_tuples(division_df, *share_columns) == [
        ("A", 0.5, "N", 1),
        ("B", 1, "S", 0.5),
    ]
    uncontested_df = run(competition.uncontested_share, **tables)
    assert collect_sorted_tuples(
        uncontested_df, "region", "uncontested", "no_bidders"
    ) == [("N", 0, 0), ("S", 3, 1)]


def test_price_clusters_chain_at_exactly_half_a_percent(run):
    start_prices = enumerate([1000, 1000, 1005, 1010, 1015.06, 0, 0])
    result = run(
        prices.price_clusters,
        procurements=[make_procurement(*row) for row in start_prices],
    )
    assert collect_sorted_tuples(result) == [("start", "K", 1000, 1010, 4, 3)]


def test_lot_reductions_use_per_lot_start_price(run):
    lots = [
        {"lot_number": 1, "nmck": to_decimal(100)},
        None,
        {"lot_number": 2, "nmck": to_decimal(50)},
    ]
    contract_rows = [
        ("a", 0, 1, 30),
        ("b", 0, 1, 50),
        ("c", 0, 2, 9),
        ("d", 0, 2, None),
        ("e", 1, 7, 12),
    ]
    result = run(
        prices.lot_reductions,
        procurements=[
            make_procurement(0, 150, lots=lots),
            make_procurement(1, 10, lots=[]),
        ],
        contracts=[
            make_contract(
                contract_id,
                procurement_id,
                lot_number=lot,
                contract_price=to_decimal(price),
            )
            for contract_id, procurement_id, lot, price in contract_rows
        ],
    )
    assert collect_sorted_tuples(result) == [
        ("0", 1, 1, 100, 2, 80, 20),
        ("0", 3, 2, 50, 2, None, None),
        ("1", 0, None, 10, 1, 12, -20),
    ]


def test_price_bands_include_half_and_double_start_price(run):
    outcomes = [(100, 90), (200, 100), (400.01, 400.01)]
    result = run(
        competition.control_by_subject,
        procurements=[
            make_procurement(key, start_price)
            for key, (start_price, _) in enumerate(outcomes)
        ],
        participations=[
            make_participation(key, "A", 1, final_price)
            for key, (_, final_price) in enumerate(outcomes)
        ],
    )
    assert collect_sorted_tuples(result) == [
        ("0", 10, 1, 50, -40),
        ("1", 50, 1, 10, 40),
        ("2", 0, 0, None, None),
    ]


def test_platform_control_window_includes_thirty_day_boundary(run):
    publish_times = enumerate(
        AUCTION_START + timedelta(hours=hours) for hours in (0, 720, 1440.001)
    )
    result = run(
        competition.control_by_platform,
        procurements=[
            make_procurement(key, platform="E", published_at=timestamp)
            for key, timestamp in publish_times
        ],
        bids=[
            bid
            for key, gap in zip("012", (5, 6, 1))
            for bid in make_auction_bids(key, "AB", [0, gap])
        ],
    )
    assert collect_sorted_tuples(result.drop("platform")) == [
        ("0", 1, 1, 0, 0),
        ("1", 0, 1, 1, 1),
        ("2", 1, 0, None, 0),
    ]


def test_focal_firm_with_null_price_counts_as_present(run):
    rival_rows = [
        make_participation(0, "R", 2, 99),
        make_participation(1, "R", 1, 97),
        make_participation(2, "R", 1, 60),
    ]
    result = run(
        competition.control_by_participants,
        procurements=[make_procurement(key, 100) for key in range(3)],
        participations=[
            *rival_rows,
            make_participation(0, "F"),
            make_participation(1, "F"),
        ],
    )
    assert collect_sorted_tuples(result) == [("F", "R", 2, 1, 2, 1, 1, 40)]


def test_price_effect_is_unstable_when_normalisation_reverses_it(run):
    # Case prices drop by 10 roubles (1%); control prices by 0.995% (rounds to 1%) and by 5%.
    case_rows = [
        row
        for key in range(3)
        for row in (make_participation(key, "A", 1, 990), make_participation(key, "B"))
    ]
    result = run(
        competition.price_effect_sensitivity,
        procurements=[
            make_procurement(key, start_price)
            for key, start_price in enumerate([1000] * 4 + [100])
        ],
        participations=[
            *case_rows,
            make_participation(3, "C", 1, 990.05),
            make_participation(4, "B", 1, 95),
        ],
    )
    rows = collect_by_key(result, "control_group", "normalisation", "tie_rule")
    assert {(row["cases"], row["stable"]) for row in rows.values()} == {(3, False)}
    assert len(rows) == 12
    assert {
        key: row["smaller_share"]
        for key, row in rows.items()
        if row["comparisons"] == 3
    } == {
        ("subject", "absolute", "half"): 0,
        ("subject", "absolute", "drop"): 0,
        ("subject", "percent", "half"): 0.5,
        ("subject", "percent", "drop"): None,
        ("participants", "absolute", "half"): 0,
        ("participants", "absolute", "drop"): 0,
        ("participants", "percent", "half"): 1,
        ("participants", "percent", "drop"): 1,
    }
