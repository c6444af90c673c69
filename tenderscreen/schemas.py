"""Explicit schemas for every table that the library reads or stores.

IDs are strings to preserve leading zeros. *INN* is a tax ID, *nmck* is the starting price and
*okpd2* is a product code. Timestamps are instants, and ``valid_to`` is exclusive.
"""

MONEY_TYPE = "DECIMAL(18,2)"
MONEY_TOTAL_TYPE = "DECIMAL(28,2)"
PROVENANCE_SCHEMA = (
    "source_batch_id BIGINT, source_row_id BIGINT, source_document_id STRING"
)

# String fields of an export, by entity.
EXPORT_FIELDS = {
    "procurements": (
        "procurement_id ikz law procurement_method customer_inn customer_name subject okpd2 "
        "published_at nmck region"
    ).split(),
    "participants": (
        "procurement_id participant_inn participant_name ogrn legal_address role admitted rank "
        "final_price result"
    ).split(),
    "contracts": (
        "contract_id procurement_id customer_inn supplier_inn contract_date contract_price "
        "status execution_address"
    ).split(),
    "bids": "bid_id procurement_id participant_inn submitted_at price step_number stage".split(),
}
EXPORT_KEYS = {
    "procurements": "procurement_id",
    "participants": "participant_inn",
    "contracts": "contract_id",
    "bids": "bid_id",
}
STAGED_FIELDS = [
    *dict.fromkeys(field for fields in EXPORT_FIELDS.values() for field in fields),
    "source_document_id",
]

SCHEMAS = {
    "raw_files": "file_id BIGINT, path STRING, arrived_at TIMESTAMP, content STRING",
    "staged_rows": f"""
        row_id BIGINT, batch_id BIGINT, entity STRING, source_query STRING,
        {", ".join(f"{field} STRING" for field in STAGED_FIELDS)}, raw_payload STRING""",
    "procurements": f"""
        procurement_id STRING, ikz STRING, law STRING, procurement_method STRING,
        customer_inn STRING, customer_name STRING, subject STRING, okpd2 STRING,
        published_at TIMESTAMP, nmck {MONEY_TYPE}, region STRING, {PROVENANCE_SCHEMA}, updated_at TIMESTAMP,
        platform STRING, opened_at TIMESTAMP,
        lots ARRAY<STRUCT<lot_number INT, subject STRING, nmck {MONEY_TYPE}>>""",
    "participants": f"""
        participant_inn STRING, participant_name STRING, ogrn STRING, legal_address STRING,
        valid_from DATE, valid_to DATE, {PROVENANCE_SCHEMA}, updated_at TIMESTAMP""",
    "participations": f"""
        procurement_id STRING, participant_inn STRING, role STRING, admitted BOOLEAN, rank INT,
        final_price {MONEY_TYPE}, result STRING, {PROVENANCE_SCHEMA}""",
    "contracts": f"""
        contract_id STRING, procurement_id STRING, customer_inn STRING, supplier_inn STRING,
        contract_date DATE, contract_price {MONEY_TYPE}, status STRING, execution_address STRING,
        {PROVENANCE_SCHEMA}, updated_at TIMESTAMP, lot_number INT""",
    "bids": f"""
        bid_id STRING, procurement_id STRING, participant_inn STRING, submitted_at TIMESTAMP,
        price {MONEY_TYPE}, step_number INT, stage STRING, {PROVENANCE_SCHEMA},
        ip STRING, session_id STRING, device STRING, certificate STRING""",
    "source_documents": """
        document_id STRING, entity_type STRING, entity_id STRING, document_type STRING,
        url STRING, downloaded_at TIMESTAMP, sha256 STRING, evidence_level STRING,
        source_batch_id BIGINT, participant_inn STRING, author STRING, template STRING,
        body STRING""",
    "firm_records": f"""
        inn STRING, attribute_type STRING, value STRING, amount {MONEY_TYPE}, fiscal_year INT,
        valid_from DATE, valid_to DATE, observed_on DATE, source STRING, evidence_level STRING""",
    "corporate_links": """
        link_id BIGINT, subject_a_inn STRING, subject_b_inn STRING, link_type STRING,
        valid_from DATE, valid_to DATE, source_document_id STRING, evidence_level STRING,
        status STRING""",
    "technical_indicators": """
        indicator_id BIGINT, procurement_id STRING, subject_a_inn STRING, subject_b_inn STRING,
        indicator_type STRING, value DOUBLE, threshold DOUBLE, method STRING,
        source_document_id STRING, alternative_explanation STRING, status STRING""",
    "execution_events": f"""
        event_id BIGINT, contract_id STRING, event_date DATE, event_type STRING, amount {MONEY_TYPE},
        payer_inn STRING, payee_inn STRING, source_document_id STRING, evidence_level STRING""",
    "load_batches": """
        file_id BIGINT, batch_id BIGINT, source_file STRING, source_sha256 STRING,
        row_count BIGINT, status STRING, problem STRING, loaded_at TIMESTAMP""",
    "load_errors": """
        row_id BIGINT, field_name STRING, batch_id BIGINT, entity STRING, error_code STRING,
        problem_class STRING, raw_value STRING, error_message STRING, raw_key STRING,
        raw_payload STRING, created_at TIMESTAMP""",
    "load_metrics": """
        batch_id BIGINT, table_name STRING, rows_staged BIGINT, rows_rejected BIGINT,
        rows_clean BIGINT, keys_new BIGINT, keys_updated BIGINT, keys_stale BIGINT,
        run_at TIMESTAMP, job_version STRING""",
    "manifest": """
        path STRING, sha256 STRING, status STRING, row_count BIGINT, loads INT, last_poll INT,
        processed_at TIMESTAMP""",
    "near_bids": """
        procurement_id STRING, inn_a STRING, inn_b STRING, near_pairs BIGINT,
        min_gap_seconds DOUBLE, first_at TIMESTAMP, last_at TIMESTAMP""",
    "bids_seen": "procurement_id STRING, bid_id STRING, inn STRING, at BIGINT",
    "entries_paired": f"procurement_id STRING, inn STRING, won BOOLEAN, final_price {MONEY_TYPE}",
    "entries_held": f"""
        inn STRING, is_active BOOLEAN,
        held ARRAY<STRUCT<procurement_id STRING, won BOOLEAN, final_price {MONEY_TYPE}>>""",
    "alarming_events": f"""
        contract_id STRING, event_id BIGINT, event_date DATE, event_type STRING, amount {MONEY_TYPE}""",
    "recurring_pairs": """
        inn_a STRING, inn_b STRING, meetings BIGINT, wins_a BIGINT, wins_b BIGINT,
        equal_prices BIGINT""",
    "contract_alerts": f"""
        contract_id STRING, known_contract BOOLEAN, supplier_inn STRING, terminations BIGINT,
        refusals BIGINT, penalties BIGINT, penalty_amount {MONEY_TOTAL_TYPE}, latest_type STRING,
        latest_on DATE""",
}
SCHEMAS["staged_exports"] = SCHEMAS["staged_rows"]
SCHEMAS["waiting_rows"] = f"awaited STRING, {SCHEMAS['staged_rows']}"
SCHEMAS["pair_counts"] = SCHEMAS["recurring_pairs"]
