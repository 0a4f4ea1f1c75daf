"""How the sources of each language differ in the words they use.

The counts of terms by source form a sparse matrix for each language: most terms
occur in few sources. Blocks of its columns become quadtrees, whose all-zero
quadrants are not stored. Two sources are compared by walking both rows of the
tree at once: where both quadrants are zero, all terms there have the same two
shares, so one difference is computed and multiplied by their number; only where
either has a count are terms compared one by one. All arithmetic is in integers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.llm.terms import LETTERS, term_frequencies
from storelytics.runtime import materialize

#: Matrix entries of a block of terms, about, and sources of a tile of pairs.
_BLOCK_ENTRIES = 100_000
_TILE = 1024
#: Quadrant pairs looked at together; memory is about two hundred bytes for each.
_FRONTIER = 1 << 18


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts of the terms of ``docs`` (lang, source, text): lang, source,
    term, n occurrences in so many docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table([batch.column(0), batch.column(1), pa.array(np.arange(len(batch)))],
                              names=["lang", "source", "row"])
            keys = groups.group_by(["lang", "source"]).aggregate([("row", "list")])
            rows_of = keys["row_list"].combine_chunks()
            group = np.zeros(len(batch), np.int64)
            group[rows_of.flatten().to_numpy()] = rows_of.value_parent_indices().to_numpy()
            for rows, terms, codes, counts in term_frequencies(batch.column(2), LETTERS):
                if not len(rows):
                    continue
                pairs = group[rows] * len(terms) + codes
                order = np.argsort(pairs, kind="stable")
                pairs = pairs[order]
                first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
                g, t = np.divmod(pairs[first], len(terms))
                yield pa.record_batch([
                    keys["lang"].combine_chunks().take(pa.array(g)), keys["source"].combine_chunks().take(pa.array(g)),
                    terms.take(pa.array(t)).cast(pa.string()), pa.array(np.add.reduceat(counts[order], first)),
                    pa.array(np.diff(np.append(first, len(pairs))))],
                    names=["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of every language of ``docs`` (lang, source, text).

    Terms are runs of letters (A-Z in lower case) and characters beyond ASCII. A
    language keeps the V terms that at least ``min_docs`` of its documents hold.
    The share of a term that occurs ``count`` times among the N kept terms of a
    source, or of the language, is 1 + floor(10**9 * (count + 2) / (N + 2 * V)),
    and shares p and q differ by floor((p - q)**2 / (p + q)).

    Returns lang, source, part, item, value and rank (by value, then by item's
    bytes). Part ``pair`` has every other source of the language as item, with
    the differences of all kept terms summed (0 without kept terms). Part
    ``term`` has the ``top`` terms that the source uses more than its language
    does, with their differences. NULL in any column counts as an empty text; a
    source without any terms is compared like the others. Repeated rows count
    as often as they occur, and other columns are ignored."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    same_term = Window.partitionBy("lang", "term")
    counts = materialize(
        term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("holders", F.sum("docs").over(same_term)).where(F.col("holders") >= min_docs)
        .select("lang", "term", "source", "n", F.sum("n").over(same_term).alias("lang_n"),
                (F.min("source").over(same_term) == F.col("source")).alias("leads")), "term-counts")
    groups = materialize(_groups(docs, counts), "term-groups")
    pairs, terms = _pairs(counts, groups), _terms(counts, groups, top)
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                         F.row_number().over(ranks).alias("rank"))
            .unionByName(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")))


def _groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Every lang and source that occurs: its number within the language, N + 2 * V
    of the source and of the language, and the language's number of tiles."""
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count_if("leads").alias("kept"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    return (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
            .select("lang", "source",
                    (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
                    F.expr("coalesce(n, 0) + 2 * coalesce(kept, 0)").alias("whole"),
                    F.expr("coalesce(lang_n, 0) + 2 * coalesce(kept, 0)").alias("lang_whole"),
                    F.ceil(F.count("*").over(Window.partitionBy("lang")) / _TILE).alias("tiles")))


def _terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses more than its language, by difference."""

    def share(count: str, whole: str) -> Column:
        return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * ({count} + 2) DIV {whole}")

    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (counts.join(groups, ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), share("n", "whole").alias("p"),
                    share("lang_n", "lang_whole").alias("q"))
            .where("p > q").withColumn("value", F.expr("(p - q) * (p - q) DIV (p + q)"))
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top))


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value for all pairs of sources."""
    blocks = 1 + counts.count() // _BLOCK_ENTRIES
    tile = F.floor(F.col("number") / _TILE)
    place = groups.select("lang", "source", "number", "whole", tile.alias("tile"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    place = place.select("lang", "source", "number", "whole", F.least("tile", "other").alias("x"),
                         F.greatest("tile", "other").alias("y"))
    entries = (counts.select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
               .join(place.select("lang", "source", "number", "x", "y"), ["lang", "source"])
               .select("lang", "block", "x", "y", "number", "term", "n"))
    rows = materialize(place.withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))), "term-blocks")
    keys = ["lang", "block", "x", "y"]
    return (entries.groupBy(*keys).cogroup(rows.groupBy(*keys))
            .applyInArrow(_compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 2) / whole), by long division so that nothing overflows."""
    rest, share = counts + 2, 0
    for _ in range(3):
        share = share * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return share + 1


def _compare(entries: pa.Table, groups: pa.Table) -> pa.Table:
    """The differences of all pairs of sources of two tiles over a block of terms."""
    groups = groups.sort_by("number")
    numbers, whole = groups["number"].to_numpy(), groups["whole"].to_numpy()
    names = groups["source"].combine_chunks()
    x, y = groups["x"][0].as_py(), groups["y"][0].as_py()
    terms = entries["term"].combine_chunks().dictionary_encode()
    columns, width = terms.indices.to_numpy(), len(terms.dictionary)
    row = np.searchsorted(numbers, entries["number"].to_numpy())
    # Terms of few sources stand side by side, so that zeros form large quadrants.
    order = np.lexsort((np.bincount(columns, row, width), np.bincount(columns, minlength=width)))
    place = np.empty(width, np.int64)
    place[order] = np.arange(width)
    found = shares(entries["n"].to_numpy(), whole[row])
    sides = []
    for tile in (x, y):
        mine = np.flatnonzero(numbers // _TILE == tile)
        own = np.isin(row, mine)
        sides.append((mine, Quadtree(row[own] - mine[0], place[columns[own]], found[own], len(mine), width)))
    (left, a), (right, b) = sides
    if width:
        empty = shares(np.zeros(len(whole), np.int64), whole)
        value = compare_rows(a, b, empty[left], empty[right], x == y)
    else:
        value = np.zeros((len(left), len(right)), np.int64)
    i, j = np.triu_indices(len(left), 1) if x == y else np.indices(value.shape).reshape(2, -1)
    one, two = names.take(pa.array(left[i])), names.take(pa.array(right[j]))
    return pa.table([pa.array([groups["lang"][0].as_py()] * (2 * len(i)), pa.string()),
                     pa.concat_arrays([one, two]), pa.concat_arrays([two, one]), pa.array(np.tile(value[i, j], 2))],
                    names=["lang", "source", "item", "value"])


class Quadtree:
    """A sparse matrix, halved in both directions down to its single entries.

    ``children[level][4 * node + 2 * lower + right]`` is the number of a node's
    quadrant on the next level, or -1 if it holds zeros only. The nodes of the
    last level are the entries, with their ``values``."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int):
        self.height, self.width = height, width
        self.levels = max(1, height - 1, width - 1).bit_length()
        paths = np.zeros(len(rows), np.int64)
        for shift in reversed(range(self.levels)):
            paths = paths * 4 + 2 * (rows >> shift & 1) + (columns >> shift & 1)
        order = np.argsort(paths)
        self.values, nodes = values[order], paths[order]
        self.children: list[np.ndarray] = []
        while len(self.children) < self.levels:
            parents, parent = np.unique(nodes >> 2, return_inverse=True)
            slots = np.full(4 * max(1, len(parents)), -1, np.int64)
            slots[4 * parent + (nodes & 3)] = np.arange(len(nodes))
            self.children.insert(0, slots)
            nodes = parents


def compare_rows(left: Quadtree, right: Quadtree, left_empty: np.ndarray, right_empty: np.ndarray,
                 same: bool) -> np.ndarray:
    """For each row of ``left`` and of ``right``: the differences of all their columns, summed.

    The trees hold shares and are of equal width; ``left_empty`` and
    ``right_empty`` are the rows' shares where the trees hold nothing. If
    ``same``, both trees are one and only rows above the diagonal count."""
    levels = max(left.levels, right.levels)
    total = np.zeros((left.height, right.height), np.int64)
    zeros = np.zeros_like(total)  # columns in quadrants that are zero for both
    start = [np.zeros(1, np.int64)] * 5  # node and row prefix of both sides, column prefix
    waiting = [(levels, start)]
    while waiting:
        level, frontier = waiting.pop()
        if len(frontier[0]) > _FRONTIER:
            half = len(frontier[0]) // 2
            waiting += [(level, [f[:half] for f in frontier]), (level, [f[half:] for f in frontier])]
            continue
        level -= 1
        found = []
        for lower_a, lower_b, side in product((0, 1), repeat=3):
            node_a, node_b, row_a, row_b, column = frontier
            row_a, row_b, column = 2 * row_a + lower_a, 2 * row_b + lower_b, 2 * column + side
            inside = ((row_a << level < left.height) & (row_b << level < right.height)
                      & (column << level < left.width))
            if same:
                inside &= row_a <= row_b if level else row_a < row_b
            node_a, node_b, row_a, row_b, column = (
                f[inside] for f in (node_a, node_b, row_a, row_b, column))
            node_a = _child(left, levels, level, node_a, lower_a, side)
            node_b = _child(right, levels, level, node_b, lower_b, side)
            zero = (node_a < 0) & (node_b < 0)
            if zero.any():
                widths = np.minimum(left.width, column[zero] + 1 << level) - (column[zero] << level)
                _add_block(zeros, row_a[zero], row_b[zero], widths, level)
            found.append([f[~zero] for f in (node_a, node_b, row_a, row_b, column)])
        frontier = [np.concatenate(f) for f in zip(*found, strict=True)]
        if level and len(frontier[0]):
            waiting.append((level, frontier))
        elif len(frontier[0]):
            node_a, node_b, row_a, row_b, _ = frontier
            p = np.where(node_a < 0, left_empty[row_a], left.values[node_a] if len(left.values) else 0)
            q = np.where(node_b < 0, right_empty[row_b], right.values[node_b] if len(right.values) else 0)
            _add_block(total, row_a, row_b, _difference(p, q), 0)
    return total + zeros * _difference(left_empty[:, None], right_empty[None, :])


def _child(tree: Quadtree, levels: int, level: int, nodes: np.ndarray, lower: int, side: int) -> np.ndarray:
    """The quadrants of ``nodes``; a lower tree hangs below the first quadrants of a higher one."""
    if level >= tree.levels:
        return nodes if not lower and not side else np.full(len(nodes), -1)
    return np.where(nodes < 0, -1, tree.children[tree.levels - 1 - level][4 * nodes + 2 * lower + side])


def _add_block(matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, level: int) -> None:
    """Add each value to a block of 2**level rows and columns. Sums stay below 2**53."""
    height, width = (-(-n >> level) for n in matrix.shape)
    sums = np.bincount(rows * width + columns, values, height * width).astype(np.int64).reshape(height, width)
    for axis, n in enumerate(matrix.shape):
        sums = np.repeat(sums, min(1 << level, n), axis)
    matrix += sums[:matrix.shape[0], :matrix.shape[1]]


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
