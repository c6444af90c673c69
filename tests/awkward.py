"""Generate a dirty copy of a dataset with hot keys, nulls, duplicates and edge-case values."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns. They also identify a row in every table except `firm_records`.
REQUIRED_COLUMNS = {
    "raw_files": ["file_id", "path", "arrived_at", "content"],
    "staged_rows": ["row_id", "batch_id", "entity"],
    "procurements": ["procurement_id", "updated_at"],
    "participants": ["participant_inn", "updated_at"],
    "participations": ["procurement_id", "participant_inn"],
    "contracts": ["contract_id", "updated_at"],
    "bids": ["bid_id", "procurement_id", "participant_inn"],
    "source_documents": ["document_id", "entity_id", "entity_type"],
    "firm_records": ["attribute_type"],
    "corporate_links": ["link_id"],
    "technical_indicators": ["indicator_id"],
    "execution_events": ["event_id"],
}
TABLES_ALLOWING_DUPLICATES = (
    "firm_records",
    "corporate_links",
    "technical_indicators",
    "execution_events",
)


def _corruption_rules(
    tables: dict[str, list[dict]],
) -> list[tuple[str, str, float, list]]:
    """Return (table, column, fraction of rows to overwrite, replacement values) tuples."""
    procurements = [row["procurement_id"] for row in tables["procurements"][:3]]
    firms = [row["participant_inn"] for row in tables["participants"][:6]]
    contract = tables["contracts"][0]["contract_id"]
    lot = {"lot_number": 1, "subject": "лот", "nmck": Decimal(500)}
    lines = [f"строка {number}" for number in range(10)]
    texts = ["\n".join(lines[start:]) for start in range(4)] + [" \r\n\xa0\n"]
    return [
        ("staged_rows", "procurement_id", 0.2, [*procurements, " ", "unknown"]),
        ("staged_rows", "supplier_inn", 0.2, ["", "нет", *firms]),
        ("staged_rows", "entity", 0.03, ["lots"]),
        ("procurements", "customer_inn", 0.4, firms[:1]),
        ("procurements", "okpd2", 0.5, ["00.00"]),
        (
            "procurements",
            "nmck",
            0.15,
            [Decimal(0), Decimal(-5), Decimal(10**5), Decimal(2 * 10**5)],
        ),
        (
            "procurements",
            "lots",
            0.3,
            [[], [None], [lot, None, lot], [{"lot_number": None}]],
        ),
        (
            "participants",
            "participant_name",
            0.5,
            ["ООО Дом", "дом-дом", " АО  «Наш ДОМ»", "ИП"],
        ),
        ("participations", "procurement_id", 0.25, [*procurements, "unknown"]),
        ("participations", "final_price", 0.15, [Decimal(0), Decimal(50_000)]),
        ("contracts", "procurement_id", 0.3, procurements[:1]),
        ("contracts", "supplier_inn", 0.3, firms[:2]),
        ("contracts", "customer_inn", 0.3, firms),
        ("contracts", "lot_number", 0.3, [1]),
        ("bids", "procurement_id", 0.3, [*procurements[:1] * 5, "unknown"]),
        (
            "bids",
            "submitted_at",
            0.05,
            [row["submitted_at"] for row in tables["bids"][:3]],
        ),
        ("bids", "price", 0.03, [Decimal(0)]),
        ("bids", "ip", 0.2, ["10.0.0.1", "10.0.0.2", "10.0.0", ""]),
        ("source_documents", "entity_id", 0.2, procurements[:1]),
        ("source_documents", "body", 0.3, texts),
        ("firm_records", "value", 0.3, ["Общий  адрес ", "общий адрес", " "]),
        ("firm_records", "inn", 0.2, firms[:1]),
        ("corporate_links", "subject_a_inn", 0.4, firms),
        ("corporate_links", "subject_b_inn", 0.4, firms),
        ("corporate_links", "link_type", 0.4, ["successor"]),
        ("technical_indicators", "value", 0.4, [float("nan"), 0.0, 0.01, 1.0]),
        ("technical_indicators", "method", 0.7, ["permutation"]),
        ("technical_indicators", "indicator_type", 0.5, ["timing"]),
        ("execution_events", "contract_id", 0.3, [contract]),
        ("execution_events", "event_type", 0.4, ["subcontract", "transfer"]),
        ("execution_events", "payer_inn", 0.4, firms),
        ("execution_events", "payee_inn", 0.4, firms),
    ]


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Write a dirty copy of the dataset in which only key and not-null constraints still hold."""
    rng = random.Random(7)
    originals = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in REQUIRED_COLUMNS
    }
    tables = {name: original.to_pylist() for name, original in originals.items()}
    for name, column, fraction, values in _corruption_rules(tables):
        for row in rng.sample(tables[name], round(fraction * len(tables[name]))):
            row[column] = rng.choice(values)
    colliding_id = tables["procurements"][0]["procurement_id"]
    tables["contracts"][-1].update(
        contract_id=colliding_id, procurement_id=colliding_id
    )

    for name, rows in tables.items():
        if name != "firm_records":
            rows = list(
                {
                    tuple(row[column] for column in REQUIRED_COLUMNS[name]): row
                    for row in rows
                }.values()
            )
        for row in rows:
            nullable_columns = [
                column for column in row if column not in REQUIRED_COLUMNS[name]
            ]
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.04}
            )
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, originals[name].schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
