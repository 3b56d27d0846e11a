"""Exact Jaccard self-join on word shingles, based on PPJoin+ (Xiao, Wang, Lin and Yu, 2008).

Each set is sorted rarest first. Two similar sets must share a gram in their short prefixes, so only
the prefixes are joined. At a pair's first common gram, three filters bound its overlap:

- length: by the size of the smaller set;
- position: by the remaining size of each set from that gram on;
- suffix: by splitting both remainders at the same pivots and summing the smaller side of each part.

Each candidate pair that passes is verified once against the full sets.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
shingle width has a single shingle of all its words, and a text without words matches nothing.
Exact duplicates are treated as one text.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.sql import listed, aliased_columns
from staylake.llm.corpus import text_id, unwrap_row_struct, wrap_row_struct
from staylake.llm.shingle_sets import build_shingle_sets
from staylake.operators.components import connected_components
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch, stored

_SUFFIX_PARTS = 16
# A gram's postings are joined in tiles of roughly this many rows per side.
_TILE = 1000


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the smallest id in its connected component.

    This ``component_id`` is null only if no row in the component has an id. Pairs already known to
    be connected are not compared, so a large group of near duplicates takes linear work.
    """
    with Scratch(documents.sparkSession) as scratch:
        members = _assign_components(documents, width, threshold, scratch)
        min_ids = members.groupBy("label").agg(*aliased_columns(smallest="min(doc_id)"))
        columns = aliased_columns(
            n_shingles="size", component_id="IF(size = 0, doc_id, smallest)"
        )
        return stored(lookup(members, min_ids, "label").select("doc_id", *columns))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Texts without words belong to no group and are kept. Rows with the same id and text are
    deduplicated.
    """
    with Scratch(documents.sparkSession) as scratch:
        min_key_expr = "min(struct(doc_id IS NULL, doc_id, text_id))"
        canonical_keys = stored(
            _assign_components(documents, width, threshold, scratch)
            .groupBy("label", F.expr("IF(size = 0, doc_id, NULL)"))
            .agg(*aliased_columns(chosen=min_key_expr))
            .selectExpr("struct(chosen.doc_id, chosen.text_id) AS key")
        )
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_id()).alias("key")
    row_number_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY xxhash64(string(row))) AS turn"
    )
    deduplicated = (
        wrap_row_struct(documents, key)
        .selectExpr("*", row_number_expr)
        .filter("turn = 1")
    )
    return unwrap_row_struct(deduplicated.join(canonical_keys, "key", "left_semi"))


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    Pairs have the text ids ``a`` and ``b`` and their ``similarity``; their count can grow
    quadratically with group size. The mapping has each row's ``doc_id`` and ``text_id``.
    """
    with Scratch(documents.sparkSession) as scratch:
        join = _PrefixJoin(
            build_shingle_sets(documents, width, scratch)[1], threshold, scratch
        )
        candidates = join.pairs_across(
            join.postings.withColumn("label", F.col("text_id"))
        )
        edges = stored(
            join.verified(candidates).filter("is_link").select("a", "b", "similarity")
        )
    return edges, documents.select("doc_id", text_id())


def _assign_components(
    documents: DataFrame, width: int, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_id``, ``size`` and component ``label``."""
    sizes, grams = build_shingle_sets(documents, width, scratch)
    texts = _with_component_label(
        sizes, _PrefixJoin(grams, threshold, scratch).components()
    )
    rows = documents.select(F.col("doc_id").cast("long"), text_id())
    return scratch.keep(lookup(rows, texts, "text_id"))


def _with_component_label(
    rows: DataFrame, labels: DataFrame, node: str = "text_id"
) -> DataFrame:
    """Add the component ``label`` for the ``node`` column, defaulting to the node's own id."""
    joined = lookup(rows, labels.withColumnRenamed("node", node), node)
    return joined.withColumn("label", F.coalesce("label", node))


class _PrefixJoin:
    """Generates and verifies candidate pairs from a table of grams using prefix filtering."""

    def __init__(self, grams: DataFrame, threshold: float, scratch: Scratch):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._share = Fraction(threshold).limit_denominator(10_000)
        self._scratch = scratch
        self._entries = scratch.keep(self._in_rare_first_order(grams))
        self.postings = self._entries.filter("suffix IS NOT NULL").drop("weight")

    def components(self) -> DataFrame:
        """Return a connected component ``label`` for each ``node`` that has an edge.

        The first pass compares each posting only with its gram's leader: the set in which the gram
        appears earliest, and so the one with the least unique content. This connects most of each
        component. The second pass compares all pairs that are still in different components.
        """
        materialize = self._scratch.keep
        leader_expr = "min_by(struct(text_id, size, rest, suffix), struct(size - rest, -size, text_id))"
        leaders = self.postings.groupBy("gram").agg(*aliased_columns(x=leader_expr))
        followers = self.postings.selectExpr(
            "gram", "struct(text_id, size, rest, suffix) AS y"
        )
        leader_pairs = lookup(
            followers, leaders, "gram", "inner", "x.text_id != y.text_id"
        )
        first_pass = materialize(self.verified(self._filtered(leader_pairs)))
        edges = first_pass.filter("is_link")
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "hub")
        labels = self._merged(
            materialize(
                endpoints.groupBy("node").agg(*aliased_columns(label="min(hub)"))
            ),
            edges,
        )
        candidates = self.pairs_across(
            materialize(_with_component_label(self.postings, labels))
        )
        new_edges = materialize(
            self.verified(candidates.join(first_pass, ["a", "b"], "left_anti")).filter(
                "is_link"
            )
        )
        return labels if new_edges.isEmpty() else self._merged(labels, new_edges)

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs from postings with different labels.

        At least one side of such a pair is outside its gram's most common label, so postings with
        that label are never joined to each other. Postings that cannot match even the gram's
        smallest set are pruned.
        """
        aggregations = aliased_columns(
            commonest="max(struct(members, label)).label",
            smallest="min(smallest)",
            x_tiles=f"int(ceil((sum(members) - max(members)) / {_TILE}))",
            y_tiles=f"int(ceil(sum(members) / {_TILE}))",
        )
        multi_label_grams = (
            postings.groupBy("gram", "label")
            .agg(*aliased_columns(members="count(*)", smallest="min(size)"))
            .groupBy("gram")
            .agg(*aggregations)
            .filter("x_tiles > 0")
        )
        can_match = self._suffices("rest", "size", "smallest")
        eligible = self._scratch.keep(
            lookup(postings, multi_label_grams, "gram", "inner", can_match)
        )

        def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
            return rows.selectExpr(
                "gram",
                f"pmod(hash(text_id), {side}_tiles) AS {side}_tile",
                f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
                f"struct(text_id, size, rest, suffix, label, label = commonest AS common) AS {side}",
            )

        minority_postings = assign_tiles(
            eligible.filter("label != commonest"), "x", "y"
        )
        joined = minority_postings.join(
            assign_tiles(eligible, "y", "x"), ["gram", "x_tile", "y_tile"]
        )
        return self._filtered(joined.filter("y.common OR x.label < y.label"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Add the exact ``similarity`` and ``is_link`` to distinct pairs ``a`` and ``b``."""
        set_expr = "struct(max(size) AS size, map_from_entries(collect_list((gram, weight))) AS grams)"
        sets = self._entries.groupBy("text_id").agg(F.expr(set_expr))
        joined = lookup(
            lookup(pairs, sets.toDF("a", "x"), "a"), sets.toDF("b", "y"), "b"
        )
        intersection = "map_zip_with(x.grams, y.grams, (gram, one, other) -> IF(one = other, one, 0))"
        overlap = f"aggregate(map_values({intersection}), 0L, (total, weight) -> total + weight)"
        similarity_columns = aliased_columns(
            similarity="overlap / (x.size + y.size - overlap)",
            is_link=self._suffices("overlap", "x.size", "y.size"),
        )
        return joined.withColumn("overlap", F.expr(overlap)).select(
            *pairs.columns, *similarity_columns
        )

    def _in_rare_first_order(self, grams: DataFrame) -> DataFrame:
        """Add ``rest``, the weight from each gram on, and its parts as ``suffix`` for prefix grams.

        A set's unshared shingles sort before its grams. If they fill its prefix, it is dropped.
        """
        frequency_window = "PARTITION BY text_id ORDER BY frequency DESC, gram"
        over_remaining = f"OVER ({frequency_window} ROWS UNBOUNDED PRECEDING)"
        part_weights = listed(
            f"sum(IF(pmod(gram, {_SUFFIX_PARTS}) = {part}, weight, 0)) {over_remaining}"
            for part in range(_SUFFIX_PARTS)
        )
        suffix = f"IF({self._reaches('rest', 'size')}, parts, NULL) AS suffix"
        return (
            grams.selectExpr("*", "sum(weight) OVER (PARTITION BY text_id) AS shared")
            .filter(self._reaches("shared", "size"))
            .selectExpr(
                "*",
                f"sum(weight) {over_remaining} AS rest",
                f"array({part_weights}) AS parts",
            )
            .selectExpr("text_id", "size", "gram", "weight", "rest", suffix)
        )

    def _filtered(self, pairs: DataFrame) -> DataFrame:
        """Filter and deduplicate posting pairs ``x`` and ``y``; ``hub`` is the text id of an x."""
        part_bounds = (
            f"least(x.suffix[{part}], y.suffix[{part}])"
            for part in range(_SUFFIX_PARTS)
        )
        return (
            pairs.filter(
                self._reaches("least(x.size, y.size)", "greatest(x.size, y.size)")
            )
            .filter(self._suffices("least(x.rest, y.rest)", "x.size", "y.size"))
            .filter(self._suffices(" + ".join(part_bounds), "x.size", "y.size"))
            .groupBy(
                *aliased_columns(
                    a="least(x.text_id, y.text_id)", b="greatest(x.text_id, y.text_id)"
                )
            )
            .agg(*aliased_columns(hub="min(x.text_id)"))
        )

    def _merged(self, labels: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the components connected by ``edges`` and return the updated labels."""
        left_labelled = _with_component_label(edges, labels, "a").selectExpr(
            "label AS a", "b"
        )
        cross_edges = (
            _with_component_label(left_labelled, labels, "b")
            .selectExpr("a", "label AS b")
            .filter("a != b")
        )
        cross_edges = self._scratch.keep(cross_edges)
        if cross_edges.isEmpty():
            return labels
        # Each component is labelled with one of its own node ids, so labels cannot collide.
        merged = connected_components(cross_edges, self._scratch).toDF("node", "label")
        relabelled = _with_component_label(
            labels.toDF("member", "old"), merged, "old"
        ).select("member", "label")
        return self._scratch.keep(
            merged.join(labels, "node", "left_anti").union(relabelled)
        )

    def _reaches(self, part: str, total: str) -> str:
        """Build a SQL predicate for ``part / total >= threshold`` using integer arithmetic."""
        return f"{self._share.denominator} * ({part}) >= {self._share.numerator} * ({total})"

    def _suffices(self, overlap: str, size_a: str, size_b: str) -> str:
        """Build a SQL predicate for whether ``overlap`` meets the threshold for two set sizes."""
        numerator = self._share.numerator
        denominator = self._share.denominator
        return f"{numerator + denominator} * ({overlap}) >= {numerator} * ({size_a} + {size_b})"
