"""Jobs that analyse firms and their affiliations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderscreen.operators.affiliation import (
    careers,
    documents,
    firms,
    links,
    passages,
    ties,
    traces,
    verification,
)
from tenderscreen.plans import defaults
from tenderscreen.session import new_checkpoint_path, materialize
from tenderscreen.sources.reports import write_table
from tenderscreen.sources.warehouse import read_table, read_tables


def source_conflicts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resolve conflicting values by strength of evidence and write a log of each source's value."""
    records = read_table(spark, data_dir, "firm_records")
    conflicts = materialize(firms.source_conflicts(records))
    conflict_log = firms.conflict_log(records, conflicts)
    write_table(
        conflict_log, f"{out or new_checkpoint_path(spark, 'report')}/conflict_log"
    )
    return conflicts


def firm_attribute_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the history of each firm's names, directors and addresses as validity intervals."""
    history = firms.attribute_history(read_table(spark, data_dir, "firm_records"))
    return write_table(
        history, f"{out or new_checkpoint_path(spark, 'report')}/attribute_history"
    )


def corroborated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attributes confirmed by multiple sources and distinguish official facts from indicators."""
    return firms.corroborate(read_table(spark, data_dir, "firm_records"))


def financial_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue, profit and headcount trends for each firm."""
    return firms.financial_trends(read_table(spark, data_dir, "firm_records"))


def registry_matches(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Match bidders with current and past debarment and court records."""
    table_names = ("participants", "firm_records", "participations", "procurements")
    return firms.registry_matches(*read_tables(spark, data_dir, *table_names), as_of)


def shared_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link firms that shared a person, address, contact or account during overlapping periods."""
    return ties.shared_attributes(read_table(spark, data_dir, "firm_records"))


def supplier_customer_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose supplier and customer shared an attribute on the signing date."""
    return ties.supplier_customer_ties(
        *read_tables(spark, data_dir, "contracts", "firm_records")
    )


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find firms whose names match exactly or by containment but must remain distinct entities."""
    return ties.namesakes(read_table(spark, data_dir, "participants"))


def link_verification(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate corporate links against firm records and propose missing links.

    Writes the verdicts along with the supporting links and matched records. The
    ``corporate_links`` table is not modified.
    """
    out = out or new_checkpoint_path(spark, "report")
    corporate_links, records = read_tables(
        spark, data_dir, "corporate_links", "firm_records"
    )
    recorded_links = write_table(
        verification.get_recorded_links(corporate_links), f"{out}/links"
    )
    matches = write_table(verification.match_firm_records(records), f"{out}/records")
    write_table(
        matches.join(recorded_links, verification.LINK_KEYS, "left_anti"),
        f"{out}/proposed_links",
    )
    return write_table(
        verification.link_verdicts(recorded_links, matches, records), f"{out}/verdicts"
    )


def linked_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procurements in which two bidders had a corporate link on the publication date."""
    tables = read_tables(
        spark, data_dir, "participations", "procurements", "corporate_links"
    )
    return links.linked_rivals(*tables)


def pair_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links, indicators, shared procurements and sources by firm pair."""
    table_names = ("corporate_links", "technical_indicators", "participations")
    return links.pair_evidence(*read_tables(spark, data_dir, *table_names))


def linked_groups(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Group firms into connected components using the corporate links active on ``as_of``."""
    return links.linked_groups(read_table(spark, data_dir, "corporate_links"), as_of)


def critical_links(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Find the best-evidenced links spanning each group, and those whose removal would split it."""
    return links.critical_links(read_table(spark, data_dir, "corporate_links"), as_of)


def group_bidding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procurements in which multiple bidders belonged to the same linked group that year."""
    tables = read_tables(
        spark, data_dir, "corporate_links", "participations", "procurements"
    )
    return links.group_bidding(*tables)


def reorganisation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse reorganisation links to find each firm's direct and indirect successors."""
    return links.reorganisation_chains(read_table(spark, data_dir, "corporate_links"))


def technical_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitors that used the same IP address, subnet, session, device or certificate."""
    return traces.technical_overlap(read_table(spark, data_dir, "bids"))


def session_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure IPv4 and IPv6 address proximity and session overlap duration between competitors."""
    return traces.session_proximity(read_table(spark, data_dir, "bids"))


def document_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare competitors' applications within a procurement by file metadata and shared lines."""
    return documents.document_overlap(read_table(spark, data_dir, "source_documents"))


def similar_applications(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate applications from different bidders across all procurements."""
    source_documents = read_table(spark, data_dir, "source_documents")
    return documents.similar_applications(source_documents, threshold)


def shared_passages(
    spark: SparkSession, data_dir: str, min_words: int = passages.MIN_WORDS
) -> DataFrame:
    """Find passages that appear verbatim in different bidders' applications."""
    return passages.shared_passages(
        read_table(spark, data_dir, "source_documents"), min_words
    )


def officer_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each director's and founder's career history and identify which of the firms competed."""
    return careers.officer_careers(
        *read_tables(spark, data_dir, "firm_records", "participations")
    )
