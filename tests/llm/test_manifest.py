"""Test the manifest against reference Merkle trees built level by level. All texts are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tenderscreen.llm.manifest import MerkleLayout, Manifest, write_manifest
from tests.building import collect_by_key, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
    with_conflicting_columns,
)

LANGUAGES = [None, "", "de", "en", "en", "en", "ru", "￿", "😀"]
ROWS = [(n, random_text(n, 5), LANGUAGES[n % 9], "web", n) for n in range(100, 170)] + [
    (9, "x", "zz")
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row[name] for name in MerkleLayout.fields]
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(digests, fanout):
    """Return the Merkle root and the inclusion proof for each leaf."""
    nodes = [(leaf, [[]]) for leaf in digests]
    while len(nodes) > 1:
        parents = []
        for siblings in batched(nodes, fanout):
            hashes = [node_hash for node_hash, _ in siblings]
            proofs = [
                [*proof, ("".join(hashes[:index]), "".join(hashes[index + 1 :]))]
                for index, (_, child_proofs) in enumerate(siblings)
                for proof in child_proofs
            ]
            parents.append((digest(*hashes), proofs))
        nodes = parents
    return nodes[0]


def reference_manifest(rows, fanout=2):
    """Return a (row, subroot, root, proof) tuple for each row."""

    def sort_key(row):
        language_key = row["lang"] is not None, (row["lang"] or "").encode()
        return language_key, row["doc_id"] is None, row["doc_id"], leaf_of(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    trees = [reference_merkle_tree(map(leaf_of, group), fanout) for group in groups]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


@pytest.mark.parametrize(
    "layout", [MerkleLayout(page_levels=2), MerkleLayout(fanout=3, page_levels=2)]
)
def test_proofs_match_reference_merkle_tree(spark, tmp_path, layout):
    docs_df = make_edge_case_documents_df(spark, *ROWS, *[ROWS[3]] * 9)
    write_manifest(docs_df, str(tmp_path), layout)
    manifest = Manifest.open(spark, str(tmp_path))
    actual = [
        (
            row["leaf"],
            row["subroot"],
            row["root"],
            [tuple(step.values()) for step in row["proof"]],
        )
        for row in collect_dicts(manifest.prove(manifest.entries()))
    ]
    expected = reference_manifest(collect_dicts(docs_df), layout.fanout)
    assert sorted(actual) == sorted((leaf_of(row), *rest) for row, *rest in expected)
    assert [row["verified"] for row in collect_dicts(manifest.verify(docs_df))] == [
        True
    ] * len(expected)


def test_verify_rejects_only_modified_and_unknown_rows(spark, tmp_path):
    manifest = write_manifest(make_documents_df(spark, ROWS), str(tmp_path))
    changed_lang_row = (103, ROWS[3][1], "ru", *ROWS[3][3:])
    new_rows = [
        ROWS[0],
        (101, "other", *ROWS[1][2:]),
        (*ROWS[2][:4], None),
        changed_lang_row,
        (5, "x"),
        (None,),
    ]
    rows_by_id = collect_by_key(
        manifest.verify(with_conflicting_columns(make_documents_df(spark, new_rows))),
        "doc_id",
    )
    assert [doc_id for doc_id, row in rows_by_id.items() if row["verified"]] == [100]
    assert rows_by_id[101]["folded_root"] not in (None, manifest.root)
    assert [rows_by_id[5][name] for name in ("leaf", "proof", "folded_root")] == [
        None
    ] * 3
    assert rows_by_id[None]["verified"] is False


def test_audit_and_manifest_diff_detect_added_removed_altered_and_duplicated_rows(
    spark, tmp_path
):
    changed_lang_row = (103, ROWS[3][1], "ru", *ROWS[3][3:])
    old_df = make_edge_case_documents_df(spark, *ROWS[:8])
    new_df = make_edge_case_documents_df(
        spark,
        ROWS[1],
        ROWS[2],
        ROWS[2],
        changed_lang_row,
        *ROWS[4:9],
        (None, "one more"),
    )
    old_manifest = write_manifest(old_df, str(tmp_path / "earlier"))
    changes = collect_sorted_tuples(
        old_manifest.audit(with_conflicting_columns(new_df))
    )
    assert changes == [
        (100, "removed", 1, 0),
        (102, "altered", 1, 2),
        (103, "altered", 1, 1),
        (108, "added", 0, 1),
        (None, "altered", 2, 3),
    ]
    new_manifest = write_manifest(new_df, str(tmp_path / "later"))
    assert collect_sorted_tuples(new_manifest.changes_since(old_manifest)) == changes
    assert not collect_sorted_tuples(
        old_manifest.audit(old_df)
    ) and not collect_sorted_tuples(new_manifest.changes_since(new_manifest))
    assert set(
        collect_sorted_tuples(
            old_manifest.audit(make_documents_df(spark, [])), "change"
        )
    ) == {("removed",)}
    with pytest.raises(ValueError, match="different fields"):
        new_manifest.changes_since(
            replace(old_manifest, layout=MerkleLayout(fields=["text"]))
        )


def test_identical_subtrees_are_deduplicated(spark, tmp_path):
    manifest = write_manifest(
        make_documents_df(spark, ROWS[:1] * 64),
        str(tmp_path),
        MerkleLayout(page_levels=3),
    )
    pages_df = spark.read.parquet(f"{manifest.path}/pages")
    assert pages_df.agg(F.sum(size("records"))).first()[0] == 6


def test_single_leaf_is_root_and_manifest_cannot_be_overwritten(spark, tmp_path):
    docs_df = make_documents_df(spark, [(7, "é", None, "", 1)])
    manifest = write_manifest(docs_df, str(tmp_path))
    [row] = collect_dicts(manifest.verify(docs_df))
    assert manifest.root == digest("1:7", "0:", "-", "1:1", "2:é")
    assert (row["leaf"], row["proof"], row["folded_root"]) == (
        manifest.root,
        [],
        manifest.root,
    )
    with pytest.raises(AnalysisException):
        write_manifest(docs_df, str(tmp_path))


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    manifest = write_manifest(make_documents_df(spark, []), str(tmp_path))
    assert manifest.root is None
    assert not collect_dicts(manifest.verify(make_documents_df(spark, [])))
    assert not collect_dicts(manifest.verify(make_documents_df(spark, ROWS[:1])))[0][
        "verified"
    ]
