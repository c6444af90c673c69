"""Assemble the results of all screening steps into a case file for each supplier.

A case file contains the data, control groups, tests, robustness checks and sources needed to
reproduce the analysis. Tests and controls always run on all procurements. The supplier filter is
applied afterwards, so the choice of supplier cannot bias its control group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    split,
    struct,
    when,
)

from tenderscreen.functions.columns import (
    ID_SEPARATOR,
    explode_parties,
    is_true,
    coalesce_zero,
)
from tenderscreen.functions.evidence import (
    NEEDS_REVIEW,
    NOT_ASSESSED,
    OBSERVED,
    is_official,
)
from tenderscreen.operators.affiliation.documents import document_overlap
from tenderscreen.operators.affiliation.firms import registry_matches
from tenderscreen.operators.affiliation.links import linked_rivals
from tenderscreen.operators.affiliation.passages import shared_passages
from tenderscreen.operators.affiliation.ties import (
    shared_attributes,
    supplier_customer_ties,
)
from tenderscreen.operators.affiliation.traces import technical_overlap
from tenderscreen.operators.bidding import (
    activity,
    scripts,
    synchrony,
    timing,
    trajectories,
)
from tenderscreen.operators.common.pairing import PAIR_KEY
from tenderscreen.operators.common.significance import Resampling, adjust_fdr
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.operators.competition import (
    controls,
    effects,
    lottery,
    matching,
    repeats,
    rings,
    rotation,
)
from tenderscreen.operators.competition.admission import admission_screen
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY, SERIES_KEY
from tenderscreen.operators.contracts import completeness, execution
from tenderscreen.operators.prices.reductions import price_ladder
from tenderscreen.operators.review.views import Tables
from tenderscreen.session import materialize


@dataclass(frozen=True)
class CaseSection:
    """Definition of one table in a case file.

    Rows are attributed to the firms in the ``firms`` columns or, if ``firms`` is empty, to every
    bidder in the procurement. ``flag_rule`` is a predefined SQL predicate that flags rows for review.
    """

    part: str
    name: str
    rows: Callable[[], DataFrame]
    firms: Sequence[str]
    flag_rule: str
    alternative_explanation: str


def _apply_fdr_correction(tests: DataFrame, family: str) -> DataFrame:
    valid_tests = tests.filter(isnotnull("p_value")).withColumn("family", lit(family))
    return adjust_fdr(materialize(valid_tests), "p_value", ["family"])


def _explode_members(
    df: DataFrame, members_col: str = "members", separator: str = ID_SEPARATOR
) -> DataFrame:
    return df.withColumn("participant_inn", explode(split(members_col, separator)))


def build_case_sections(
    tables: Tables, as_of: date, resampling: Resampling
) -> list[CaseSection]:
    """Return the case file sections in report order. Their rows are computed lazily."""
    core_tables = tables["participations"], tables["procurements"], tables["bids"]
    return [
        *_data_sections(*core_tables, tables["contracts"], tables["execution_events"]),
        *_control_sections(*core_tables),
        *_timing_test_sections(tables["bids"], resampling),
        *_price_test_sections(tables["bids"], tables["procurements"]),
        *_rotation_test_sections(
            tables["participations"], tables["procurements"], resampling
        ),
        *_pattern_sections(*core_tables, tables["source_documents"]),
        *_robustness_sections(*core_tables),
        *_affiliation_sections(tables, as_of),
        *_source_sections(tables["source_documents"], tables["contracts"]),
        CaseSection(
            "sources",
            "completeness",
            lambda: completeness.evidence_matrix(
                tables, completeness.bidder_evidence(tables)
            ),
            ("supplier_inn",),
            "size(missing) > 0",
            "A document that was not downloaded may well exist; request it.",
        ),
    ]


def _data_sections(
    participations: DataFrame,
    procurements: DataFrame,
    bids: DataFrame,
    contracts: DataFrame,
    events: DataFrame,
) -> list[CaseSection]:
    return [
        CaseSection(
            "data",
            "prices",
            lambda: price_ladder(participations, procurements, bids, contracts, events),
            ("participant_inn",),
            "final_price = winning_price AND final_price >= 0.99 * nmck",
            "The start price may have been set close to cost, or nobody else applied.",
        ),
        CaseSection(
            "data",
            "execution",
            lambda: execution.execution_profile(contracts, events),
            ("supplier_inn",),
            "terminations + refusals + penalties > 0",
            "Contracts are often ended by agreement when the need falls away.",
        ),
        CaseSection(
            "data",
            "bid_log",
            lambda: activity.bid_steps(bids, procurements),
            (),
            "step_drop = 0",
            "Sealed offers often equal the start price, and logs repeat some bids.",
        ),
    ]


def _control_sections(
    participations: DataFrame, procurements: DataFrame, bids: DataFrame
) -> list[CaseSection]:
    return [
        CaseSection(
            "controls",
            "same_subject",
            lambda: controls.control_by_subject(participations, procurements),
            (),
            "controls >= 5 AND difference <= -10",
            "The product code may hide differences in scope, urgency or terms of payment.",
        ),
        CaseSection(
            "controls",
            "same_platform",
            lambda: controls.control_by_platform(bids, procurements),
            (),
            "controls >= 5 AND near_fraction >= control_mean + 0.1",
            "With few bids, a single quick reply gives a large near fraction.",
        ),
        CaseSection(
            "controls",
            "same_rivals",
            lambda: controls.control_by_participants(participations, procurements),
            ("focal_inn",),
            "entries_without >= 5 AND mean_reduction_with <= mean_reduction_without - 10",
            "A rival may give up early against a firm that it knows to have lower costs.",
        ),
    ]


def _timing_test_sections(bids: DataFrame, resampling: Resampling) -> list[CaseSection]:
    def run_blocked_synchrony_test() -> DataFrame:
        strata = synchrony.stage_and_window()
        return synchrony.blocked_synchrony_test(bids, strata, resampling=resampling)

    return [
        CaseSection(
            "tests",
            "bid_timing",
            lambda: _apply_fdr_correction(
                synchrony.synchrony_test(bids, resampling=resampling), "timing"
            ),
            (),
            "significant",
            "Rivals answer each other's public bids, often through automatic bidding.",
        ),
        CaseSection(
            "tests",
            "timing_within_stages",
            lambda: _apply_fdr_correction(
                run_blocked_synchrony_test(), "blocked timing"
            ),
            (),
            "significant",
            "Even within one stage, each bid restarts the clock and so prompts a reply.",
        ),
        CaseSection(
            "tests",
            "pair_timing",
            lambda: synchrony.pair_synchrony_test(bids, resampling=resampling),
            PAIR_KEY,
            "q_value <= 0.05",
            "The last two firms in an auction naturally bid in reply to each other.",
        ),
        CaseSection(
            "tests",
            "pooled_pair_timing",
            lambda: synchrony.pooled_synchrony_test(bids, resampling=resampling),
            PAIR_KEY,
            "q_value <= 0.05",
            "One of the two may always bid through a program that replies at once.",
        ),
    ]


def _price_test_sections(bids: DataFrame, procurements: DataFrame) -> list[CaseSection]:
    return [
        CaseSection(
            "tests",
            "price_correlation",
            lambda: trajectories.trajectory_correlation(bids),
            PAIR_KEY,
            "shared_windows >= 5 AND least(pearson, spearman) >= 0.9",
            "The auction's fixed price step moves all bidders by similar amounts.",
        ),
        CaseSection(
            "tests",
            "price_paths",
            lambda: controls.trajectory_controls(bids, procurements),
            PAIR_KEY,
            "unusual",
            "Rivals with similar costs undercut each other by the smallest step and stay close.",
        ),
        CaseSection(
            "tests",
            "passivity",
            lambda: activity.passive_bidders(bids, procurements),
            ("participant_inn",),
            "entries >= 3 AND passive_rate >= 0.5",
            "A firm with high costs enters in case no rival turns up, and leaves if one does.",
        ),
    ]


def _rotation_test_sections(
    participations: DataFrame, procurements: DataFrame, resampling: Resampling
) -> list[CaseSection]:
    def run_group_rotation_test() -> DataFrame:
        return _explode_members(
            _apply_fdr_correction(
                rotation.rotation_chi_square(participations), "groups"
            )
        )

    def run_series_rotation_test() -> DataFrame:
        results = lottery.rotation_permutation_test(
            participations, procurements, resampling
        )
        two_sided_p = least(2 * least("p_concentrated", "p_even"), lit(1))
        adjusted = _apply_fdr_correction(
            results.withColumn("p_value", two_sided_p), "series"
        )
        firms = rotation.winner_rotation(participations, procurements).select(
            *SERIES_KEY, "participant_inn"
        )
        return lookup_join(firms, adjusted, SERIES_KEY, "inner")

    return [
        CaseSection(
            "tests",
            "pair_repeats",
            lambda: repeats.pair_repeats(participations, procurements),
            PAIR_KEY,
            "meetings >= 3 AND wins_a + wins_b >= meetings",
            "In a small market the same few firms meet, and one of them has to win.",
        ),
        CaseSection(
            "tests",
            "winner_rotation",
            lambda: rotation.winner_rotation(participations, procurements),
            ("participant_inn",),
            "entries >= 4 AND takeovers >= 2 AND change_rate >= 0.9",
            "A firm that has just won may lack the capacity to bid low again.",
        ),
        CaseSection(
            "tests",
            "wins_within_groups",
            run_group_rotation_test,
            ("participant_inn",),
            "enough_data AND significant",
            "One member of a stable field may simply have the lowest costs.",
        ),
        CaseSection(
            "tests",
            "wins_within_series",
            run_series_rotation_test,
            ("participant_inn",),
            "significant",
            "An incumbent's know-how concentrates wins, and limited capacity evens them out.",
        ),
        CaseSection(
            "tests",
            "wins_against_rivals",
            lambda: _apply_fdr_correction(
                rotation.rotation_fisher_test(participations), "rotation"
            ),
            ("participant_inn",),
            "significant",
            "A firm wins less often against a rival that is simply stronger.",
        ),
        CaseSection(
            "tests",
            "admission",
            lambda: admission_screen(participations, procurements),
            ("participant_inn",),
            "sole_wins >= 2",
            "Rivals may really have lacked a licence or a document that this firm had.",
        ),
    ]


def _pattern_sections(
    participations: DataFrame,
    procurements: DataFrame,
    bids: DataFrame,
    documents: DataFrame,
) -> list[CaseSection]:
    def run_matched_control_test() -> DataFrame:
        matched = materialize(matching.matched_controls(participations, procurements))
        return matching.matched_control_test(matched)

    return [
        CaseSection(
            "tests",
            "scripts",
            lambda: _explode_members(
                scripts.bid_scripts(bids), "script", activity.TURN_SEPARATOR
            ),
            ("participant_inn",),
            "member_count >= 3 AND followed >= 5 AND consistency >= 0.8",
            "Firms with different costs drop out in the same order without any agreement.",
        ),
        CaseSection(
            "tests",
            "cores",
            lambda: _explode_members(rings.bidder_cores(participations)),
            ("participant_inn",),
            "meetings >= 5 AND outsiders > 0 AND core_wins = meetings AND distinct_winners > 1",
            "The few strongest firms of a narrow market meet everywhere and beat newcomers.",
        ),
        CaseSection(
            "tests",
            "matched_prices",
            run_matched_control_test,
            ("participant_inn",),
            "q_value <= 0.05 AND case_median < control_median",
            "A firm may choose procurements whose start prices leave little room.",
        ),
        CaseSection(
            "tests",
            "passages",
            lambda: shared_passages(documents),
            PAIR_KEY,
            "same_procurement AND holders <= 5",
            "Both firms may quote the customer's specification or use one consultant.",
        ),
    ]


def _robustness_sections(
    participations: DataFrame, procurements: DataFrame, bids: DataFrame
) -> list[CaseSection]:
    return [
        CaseSection(
            "robustness",
            "price_effect",
            lambda: effects.price_effect_sensitivity(participations, procurements),
            PAIR_KEY,
            "stable AND smaller_share >= 0.75",
            "The two firms may specialise in work whose start prices leave little room.",
        ),
        CaseSection(
            "robustness",
            "time_thresholds",
            lambda: timing.sensitivity(bids),
            (),
            "near_fraction >= 0.1 AND NOT complete_log",
            "Closeness measured on an incomplete log may vanish with the missing bids.",
        ),
        CaseSection(
            "robustness",
            "leave_one_out",
            lambda: timing.leave_one_out(bids),
            PAIR_KEY,
            "near_fraction >= 0.1 AND NOT fragile",
            "Both firms may use the same bidding software in every auction.",
        ),
    ]


def _affiliation_sections(tables: Tables, as_of: date) -> list[CaseSection]:
    participations = tables["participations"]
    procurements = tables["procurements"]
    contracts = tables["contracts"]
    events = tables["execution_events"]
    participants = tables["participants"]
    firm_records = tables["firm_records"]
    return [
        CaseSection(
            "affiliation",
            "linked_rivals",
            lambda: linked_rivals(
                participations, procurements, tables["corporate_links"]
            ),
            PAIR_KEY,
            "one_won",
            "Affiliated firms may lawfully bid in the same procurement.",
        ),
        CaseSection(
            "affiliation",
            "shared_attributes",
            lambda: shared_attributes(firm_records),
            PAIR_KEY,
            "holders <= 5",
            "People share names, and one agent often registers and serves several firms.",
        ),
        CaseSection(
            "affiliation",
            "document_overlap",
            lambda: document_overlap(tables["source_documents"]),
            PAIR_KEY,
            "same_hash OR similarity >= 0.8",
            "Both applications may copy the customer's form or come from one tender agency.",
        ),
        CaseSection(
            "affiliation",
            "customer_ties",
            lambda: supplier_customer_ties(contracts, firm_records),
            ("supplier_inn",),
            "corroborated",
            "People share names, and unrelated organisations share buildings.",
        ),
        CaseSection(
            "affiliation",
            "payments_to_rivals",
            lambda: execution.post_award_ties(contracts, participations, events),
            ("supplier_inn", "rival_inn"),
            "reciprocal",
            "In a small market, rivals are also the only available subcontractors.",
        ),
        CaseSection(
            "affiliation",
            "technical_traces",
            lambda: technical_overlap(tables["bids"]),
            PAIR_KEY,
            "pair_procurements > 1 AND marker_users <= 5",
            "The firms may share an office building or a bidding agent.",
        ),
        CaseSection(
            "affiliation",
            "registries",
            lambda: registry_matches(
                participants, firm_records, participations, procurements, as_of
            ),
            ("participant_inn",),
            "current_debarments + entries_while_debarred > 0",
            "A debarment may have been lifted on appeal, and not every customer applies it.",
        ),
    ]


def _source_sections(documents: DataFrame, contracts: DataFrame) -> list[CaseSection]:
    def get_entity_documents(entity_type: str, key_col: str) -> DataFrame:
        provenance_cols = [
            "document_type",
            "url",
            "downloaded_at",
            "sha256",
            "evidence_level",
        ]
        return documents.filter(col("entity_type") == entity_type).select(
            "document_id",
            col("entity_id").alias(key_col),
            *provenance_cols,
            is_official().alias("is_official"),
        )

    suppliers = contracts.select("contract_id", "supplier_inn")
    contract_documents = lookup_join(
        get_entity_documents("contract", "contract_id"), suppliers, "contract_id"
    )
    return [
        CaseSection(
            "sources",
            name,
            lambda df=df: df,
            firm_cols,
            "NOT is_official OR url IS NULL OR sha256 IS NULL",
            "An unofficial or untraceable copy may still be accurate; fetch the original.",
        )
        for name, df, firm_cols in (
            (
                "procurement_documents",
                get_entity_documents("procurement", "procurement_id"),
                (),
            ),
            ("contract_documents", contract_documents, ("supplier_inn",)),
            (
                "firm_documents",
                get_entity_documents("participant", "participant_inn"),
                ("participant_inn",),
            ),
        )
    ]


def get_section_rows(
    section: CaseSection, participations: DataFrame, supplier_inn: str | None = None
) -> DataFrame:
    """Return a section's rows with ``flagged`` set by its rule, optionally filtered to one supplier."""
    section_df = section.rows().withColumn("flagged", is_true(expr(section.flag_rule)))
    if supplier_inn is None:
        return section_df
    if section.firms:
        return section_df.filter(array_contains(array(*section.firms), supplier_inn))
    supplier_entries = participations.filter(col("participant_inn") == supplier_inn)
    return lookup_join(
        section_df,
        supplier_entries.select(*PROCUREMENT_KEY),
        PROCUREMENT_KEY,
        "left_semi",
    )


def count_section_rows(
    section: CaseSection, section_df: DataFrame, participations: DataFrame
) -> DataFrame:
    """Count the examined and flagged rows for each supplier that has rows in the section."""
    totals = section_df.groupBy(*section.firms or PROCUREMENT_KEY).agg(
        count("*").alias("examined"), count_if("flagged").alias("flagged")
    )
    if section.firms:
        attributed_totals = totals.withColumn(
            "owner", explode_parties(section.firms[0], section.firms[-1])
        )
    else:
        supplier_entries = participations.select(
            *PROCUREMENT_KEY, col("participant_inn").alias("owner")
        )
        attributed_totals = lookup_join(
            supplier_entries, totals, PROCUREMENT_KEY, "inner"
        )
    counts = attributed_totals.groupBy(col("owner").alias("supplier_inn")).agg(
        F.sum("examined").alias("rows_examined"), F.sum("flagged").alias("rows_flagged")
    )
    return counts.withColumn("section", lit(section.name))


def build_case_contents(
    sections: Sequence[CaseSection], counts: DataFrame
) -> DataFrame:
    """Build each supplier's table of contents, marking its empty sections as not assessed."""
    section_structs = [
        struct(
            lit(section.part).alias("part"),
            lit(section.name).alias("section"),
            lit(section.flag_rule).alias("flag_rule"),
            lit(section.alternative_explanation).alias("alternative_explanation"),
        )
        for section in sections
    ]
    map_entries = collect_list(
        struct("section", struct("rows_examined", "rows_flagged"))
    )
    section_counts = col("found")[col("section")]
    status = when(section_counts.isNull(), NOT_ASSESSED).when(
        section_counts.rows_flagged > 0, NEEDS_REVIEW
    )
    return (
        counts.groupBy("supplier_inn")
        .agg(map_from_entries(map_entries).alias("found"))
        .select("*", inline(array(*section_structs)))
        .select(
            "supplier_inn",
            "part",
            "section",
            *[
                coalesce_zero(section_counts[name]).alias(name)
                for name in ("rows_examined", "rows_flagged")
            ],
            status.otherwise(OBSERVED).alias("status"),
            "flag_rule",
            "alternative_explanation",
        )
    )
