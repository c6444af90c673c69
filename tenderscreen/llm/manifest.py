"""Merkle manifest for a dataset: a single root digest plus a short inclusion proof per row.

Rows are hashed into leaves. Each group's leaves form a tree ordered by ID, and the group subroots
form a top-level tree. An internal node's digest is the SHA-256 of its children's concatenated hex
digests.

Internal nodes are content-addressed (digest -> children), so identical subtrees are deduplicated.
Proofs are built top-down: starting at the root, each digit of the leaf's rank selects a child and
its siblings are appended to the path, which is reversed at the end.

Several tree levels are packed into one row, a *page*, so a billion leaves need five joins instead
of thirty. Requests that share a rank prefix are traversed together to avoid skew near the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    reverse,
    sequence,
    sha2,
    size,
    some,
    struct,
    transform,
    try_element_at,
    when,
)

from tenderscreen.functions.columns import indices, let
from tenderscreen.functions.times import floor_div
from tenderscreen.llm.rows import with_tie_breaker
from tenderscreen.operators.common.ordering import (
    collect_sorted,
    running_row_number,
    with_sliced_window_measures,
)
from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.session import materialize, temporary_steps
from tenderscreen.sources import storage
from tenderscreen.sources.reports import write_table

HEAD_FILE = "manifest.json"

_RECORDS = "array<struct<digest: string, children: array<string>>>"
_PATH = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Leaf columns and tree shape. ``page_levels`` does not affect any digest."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 2
    page_levels: int = 6

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.page_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a page for one level"
            )

    def leaf(self) -> Column:
        """Hash a row, encoding each field as ``<UTF-8 length>:<value>``, or ``-`` if null."""
        values = [col(f"`{name}`").cast("string") for name in self.fields]
        encoded = [
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        ]
        return _digest(*[coalesce(field, lit("-")) for field in encoded])

    @property
    def span(self) -> int:
        """The number of child nodes directly below a full page."""
        return self.fanout**self.page_levels

    def tiers(self, num_leaves: int) -> int:
        """Return the depth in pages (at least one) of a tree with ``num_leaves`` leaves."""
        return next(
            num_tiers for num_tiers in count(1) if self.span**num_tiers >= num_leaves
        )

    def levels(self, tier: int) -> Column:
        """Return the number of levels per page at ``tier`` for a tree with ``size`` leaves."""
        widths = [
            self.span**tier * self.fanout**level for level in range(self.page_levels)
        ]
        return sum((col("size") > width).cast("int") for width in widths)


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. ``root`` is the digest to publish, or None for an empty table."""

    spark: SparkSession
    path: str
    layout: MerkleLayout
    root: str | None
    groups: int
    largest_group: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the manifest written to ``path`` by :func:`write_manifest`."""
        metadata = storage.read_json(spark, f"{path}/{HEAD_FILE}")
        return cls(spark, path, MerkleLayout(**metadata.pop("layout")), **metadata)

    def entries(self) -> DataFrame:
        """Return each entry's ``doc_id``, ``leaf``, ``group`` and 0-based ``rank`` in the group."""
        return self._table("entries")

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` columns to any subset of :meth:`entries`.

        A proof has one step per level from leaf to root, holding the concatenated sibling digests
        to the ``left`` and ``right`` of the path. The proof is null if the request's rank is null.
        """
        root_node = self._table("top").withColumn("path", array().cast(_PATH))
        groups = self._table("groups").withColumnsRenamed(
            {"group": "name", "size": "leaves"}
        )
        subroots = self._descend(
            groups.withColumn("group", lit(0)), root_node, self.groups
        ).select(
            col("name").alias("group"),
            col("leaves").alias("size"),
            "subroot",
            "digest",
            "path",
        )
        return self._descend(requests, subroots, self.largest_group).select(
            *requests.columns,
            "subroot",
            lit(self.root).cast("string").alias("root"),
            reverse("path").alias("proof"),
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row's current contents against the Merkle root.

        Returns one row per input row with ``doc_id``, the stored ``leaf`` for that ID, the columns
        added by :meth:`prove`, ``folded_root`` (recomputed from the row's digest and proof), and
        ``verified`` (whether it matches the root). For duplicate IDs, the first entry with a
        matching digest is used, falling back to the first entry for that ID. Unknown IDs have a
        null leaf and proof and fail verification. Other columns are ignored. Inclusion proofs
        cannot detect missing or duplicated rows; use :meth:`audit` for that.
        """
        first_entry = F.min(struct("group", "rank", "leaf"))
        by_id = self.entries().groupBy("doc_id").agg(first_entry.alias("first"))
        by_content = self.entries().groupBy("doc_id", col("leaf").alias("found"))
        rows = docs.select("doc_id", self.layout.leaf().alias("found"))
        for lookup in (by_content.agg(first_entry.alias("equal")), by_id):
            rows = lookup_join(rows, lookup, lookup.columns[:-1], match_nulls=True)
        requests = rows.withColumn("entry", coalesce("equal", "first"))
        return (
            self.prove(requests.select("doc_id", "found", "entry.*"))
            .withColumn(
                "folded_root", compute_root_from_proof(col("found"), col("proof"))
            )
            .withColumn(
                "verified", (col("folded_root") == col("root")).eqNullSafe(True)
            )
            .drop("found", "group", "rank")
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` whose rows differ from the manifest (empty if all match).

        ``change`` is ``added``, ``removed`` or ``altered``; ``rows_before`` and ``rows_now`` are
        the row counts for the ID. A change in the number of duplicates counts as altered. All null
        IDs are treated as a single ID.
        """
        return _diff_leaves(
            self.entries(), docs.select("doc_id", self.layout.leaf().alias("leaf"))
        )

    def changes_since(self, baseline: Manifest) -> DataFrame:
        """Diff against ``baseline`` like :meth:`audit`, without reading the source rows.

        Groups with the same subroot in both manifests are skipped.
        """
        if list(self.layout.fields) != list(baseline.layout.fields):
            raise ValueError("The leaves of the two manifests cover different fields")

        def get_changed_group_entries(source: Manifest, other: Manifest) -> DataFrame:
            groups, other_groups = (
                manifest._table("groups").drop("rank") for manifest in (source, other)
            )
            changed_groups = groups.subtract(other_groups)
            return lookup_join(
                source.entries(), changed_groups, "group", "left_semi", match_nulls=True
            )

        return _diff_leaves(
            get_changed_group_entries(baseline, self),
            get_changed_group_entries(self, baseline),
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _descend(
        self, requests: DataFrame, roots: DataFrame, max_leaves: int
    ) -> DataFrame:
        """Traverse from the root ``digest`` to the leaf for each request (``group``, ``rank``),
        appending sibling digests to the root's ``path`` at each level.
        """
        span = self.layout.span
        pages = self._table("pages")
        frontier = roots.withColumn("rank", lit(0))
        for tier in reversed(range(self.layout.tiers(max_leaves))):
            prefixes = requests.select(
                "group", floor_div("rank", span**tier).alias("rank")
            )
            targets = prefixes.distinct() if tier else requests
            parents = frontier.withColumn("levels", self.layout.levels(tier))
            parent_pages = lookup_join(
                parents, pages, ["digest", "levels"]
            ).withColumnRenamed("rank", "page")
            keyed_targets = targets.withColumn("page", floor_div("rank", span))
            frontier = (
                lookup_join(
                    keyed_targets, parent_pages, ["group", "page"], match_nulls=True
                )
                .withColumn("at", _traverse_page(self.layout))
                .drop("digest", "path", "page", "levels", "records")
                .select("*", "at.*")
                .drop("at")
            )
        return frontier


def write_manifest(
    docs: DataFrame, path: str, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Write a manifest of all rows in ``docs`` to a new ``path``. ``HEAD_FILE`` is written last.

    Groups are sorted by value (nulls first). Rows within a group are sorted by ``doc_id`` (nulls
    last), then by digest. Each duplicate row gets its own leaf. Null, empty and very long values
    are hashed like any other value, and columns not in the layout are ignored.
    """
    spark = docs.sparkSession
    with temporary_steps(spark):
        leaves = docs.select(
            "doc_id",
            layout.leaf().alias("digest"),
            col(f"`{layout.group_by}`").alias("group"),
            isnull("doc_id").alias("has_no_id"),
        )
        ranked = _rank_nodes(
            with_tie_breaker(leaves), ["has_no_id", "doc_id", "digest", "tie"]
        )
        ranked = ranked.select("doc_id", col("digest").alias("leaf"), "group", "rank")
        entries = write_table(ranked, f"{path}/entries")
        subroots, group_pages, max_group_size = _build_merkle_trees(
            entries.withColumnRenamed("leaf", "digest"), layout
        )

        group_nodes = subroots.withColumnsRenamed({"group": "name", "size": "leaves"})
        groups = materialize(
            _rank_nodes(group_nodes.withColumn("group", lit(0)), ["name"])
        )
        root_node, top_level_pages, group_count = _build_merkle_trees(groups, layout)
        group_index = groups.select("name", "rank", "leaves", "digest")
        write_table(
            group_index.toDF("group", "rank", "size", "subroot"), f"{path}/groups"
        )
        pages = group_pages.union(top_level_pages).dropDuplicates(["digest", "levels"])
        write_table(pages, f"{path}/pages")
        root = write_table(root_node, f"{path}/top").agg(F.max("digest")).first()[0]
    metadata = {
        "layout": asdict(layout),
        "root": root,
        "groups": group_count,
        "largest_group": max_group_size,
    }
    storage.create_json(spark, f"{path}/{HEAD_FILE}", metadata)
    return Manifest.open(spark, path)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof, without reading the manifest."""
    return aggregate(
        proof, leaf, lambda digest, step: _digest(step.left, digest, step.right)
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and left to right."""
    siblings = transform(proof, lambda step: concat(step.left, step.right))
    return _digest(array_join(siblings, ""))


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _diff_leaves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables by row count per (``doc_id``, ``leaf``) to avoid fan-out on duplicates."""
    combined = union_all(
        [before.withColumn("now", lit(False)), after.withColumn("now", lit(True))]
    )
    leaf_counts = combined.groupBy("doc_id", "leaf").agg(
        count_if(~col("now")).alias("old"), count_if("now").alias("new")
    )
    id_counts = leaf_counts.groupBy("doc_id").agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_now"),
        some(col("old") != col("new")).alias("differs"),
    )
    change = when(col("rows_before") == 0, "added").when(
        col("rows_now") == 0, "removed"
    )
    return id_counts.filter("differs").select(
        "doc_id", change.otherwise("altered").alias("change"), "rows_before", "rows_now"
    )


def _rank_nodes(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    ranked = with_sliced_window_measures(
        nodes, ["group"], order_by, rank=running_row_number()
    )
    return ranked.withColumn("rank", col("rank") - 1)


def _build_merkle_trees(
    leaves: DataFrame, layout: MerkleLayout
) -> tuple[DataFrame, DataFrame, int]:
    """Build a tree per group from ranked digests; return (roots with ``size``, pages, max size)."""
    sizes = materialize(leaves.groupBy("group").agg(F.count("*").alias("size")))
    max_group_size = sizes.agg(F.max("size")).first()[0] or 0
    nodes, pages_by_tier = leaves, []
    for tier in range(layout.tiers(max_group_size)):
        page_inputs = nodes.groupBy(
            "group", floor_div("rank", layout.span).alias("rank")
        )
        page_inputs = page_inputs.agg(collect_sorted("digest", "rank").alias("digests"))
        nodes = materialize(
            lookup_join(page_inputs, sizes, "group", match_nulls=True)
            .withColumn("levels", layout.levels(tier))
            .withColumn("page", _build_page(layout.fanout))
            .select("group", "size", "rank", "levels", "page.*")
        )
        pages_by_tier.append(
            nodes.filter("levels > 0").select("digest", "levels", "records")
        )
    return (
        nodes.select("group", "size", "digest"),
        union_all(pages_by_tier),
        max_group_size,
    )


def _build_page(fanout: int) -> Column:
    """Hash ``digests`` bottom-up for ``levels`` levels; return the page's root and ``records``."""

    def make_record(children: Column) -> Column:
        digest = _digest(array_join(children, ""))
        return struct(digest.alias("digest"), children.alias("children"))

    def make_state(digests: Column, records: Column) -> Column:
        return struct(digests.alias("digests"), records.alias("records"))

    def build_parent_level(acc: Column, _: Column) -> Column:
        starts = sequence(lit(1), size(acc.digests), lit(fanout))
        parents = transform(
            starts, lambda start: make_record(F.slice(acc.digests, start, fanout))
        )
        return let(
            parents, lambda nodes: make_state(nodes.digest, concat(acc.records, nodes))
        )

    def finalize_page(acc: Column) -> Column:
        records = map_from_entries(array_distinct(acc.records))
        return struct(acc.digests[0].alias("digest"), records.alias("records"))

    initial_state = make_state(col("digests"), array().cast(_RECORDS))
    return aggregate(
        indices(col("levels")), initial_state, build_parent_level, finalize_page
    )


def _traverse_page(layout: MerkleLayout) -> Column:
    """Traverse a page's ``records`` using the last ``levels`` base-fanout digits of ``rank``."""

    def make_state(digest: Column, path: Column) -> Column:
        return struct(digest.alias("digest"), path.alias("path"))

    def descend_level(acc: Column, place_value: Column) -> Column:
        child_index = (
            call_function("div", col("rank"), place_value) % layout.fanout
        ).cast("int")

        def select_child(children: Column) -> Column:
            left = array_join(F.slice(children, 1, child_index), "").alias("left")
            right = array_join(
                F.slice(children, child_index + 2, layout.fanout), ""
            ).alias("right")
            return make_state(
                get(children, child_index), concat(acc.path, array(struct(left, right)))
            )

        return let(try_element_at("records", acc.digest), select_child)

    place_values = lit([layout.fanout**level for level in range(layout.page_levels)])
    place_values_desc = reverse(F.slice(place_values, 1, col("levels")))
    return aggregate(
        place_values_desc, make_state(col("digest"), col("path")), descend_level
    )
