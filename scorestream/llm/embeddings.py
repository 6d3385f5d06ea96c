"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine of ``c`` or more is a distance of ``sqrt(2 - 2c)`` or less.
Pivots drawn from the vectors split each label's vectors into cells; by the triangle
inequality only vectors close to a cell's border can have partners across it, and they
are copied to that cell.  Cells are then joined independently, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import connected_components, packed, staged, unpacked

_SLACK = 1e-6  # added to distances before cells are ruled out, far above rounding errors


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.array(vectors.tolist(), dtype=np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _cells(vectors: DataFrame, reach: float, cell_rows: int, max_pivots: int, block_rows: int) -> DataFrame:
    """Each vector once in its own cell (``home``) and once in every cell it may have partners in."""
    rows = {k: n for k, n in vectors.groupBy("space").count().where(F.col("count") > cell_rows).collect()} if vectors.count() > cell_rows else {}
    drawn = []
    for space, n in rows.items():
        wanted = min(max_pivots, math.ceil(n / cell_rows))
        drawn += [(r.space, r.embedding) for r in vectors.where(F.col("space") == space).orderBy(F.xxhash64("id")).limit(wanted).collect()]
    pivots = {space: _unit(pd.Series([v for s, v in drawn if s == space])) for space in rows}

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, part in batch.groupby("space"):
                if space not in pivots:
                    yield part.assign(cell=0, home=True)
                    continue
                for at in range(0, len(part), 1000):
                    some = part.iloc[at : at + 1000]
                    far = np.sqrt(np.maximum(0, 2 - 2 * _unit(some["embedding"]) @ pivots[space].T))
                    own = far.argmin(axis=1)
                    # A partner x of y has d(y, p) <= d(y, x) + d(x, p) <= d(y, own) + 2 reach in x's cell p.
                    near = far <= far.min(axis=1, keepdims=True) + 2 * reach + _SLACK
                    row, cell = np.nonzero(near)
                    yield some.iloc[row].assign(cell=cell, home=own[row] == cell)

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInPandas(spread, f"id long, space string, embedding {kind}, copies long, cell long, home boolean")


def _links(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between a block's two sides: counts for the home side, and each row's least partner.

    The least partner is found through any chain of links within the block.
    """
    homes, others = block[block["left"]], block[~block["left"]]
    if not len(homes) or not len(others):
        return pd.DataFrame({"id": [], "links": [], "least": []})
    a, b = _unit(homes["embedding"]), _unit(others["embedding"])
    linked = np.concatenate([a[at : at + 500] @ b.T >= threshold for at in range(0, len(a), 500)])
    ids, partners = homes["id"].to_numpy(), others["id"].to_numpy()
    linked &= ids[:, None] != partners
    links = linked @ others["copies"].to_numpy()
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(rows, columns)]
    least, least_b = ids[rows], partners[columns]
    while len(rows):
        top = np.iinfo(np.int64).max
        new = np.minimum(least, np.where(linked, least_b, top).min(axis=1))
        new_b = np.minimum(least_b, np.where(linked, new[:, None], top).min(axis=0))
        if (new == least).all() and (new_b == least_b).all():
            break
        least, least_b = new, new_b
    return pd.DataFrame(
        {"id": np.concatenate((ids[rows], partners[columns])), "links": np.concatenate((links[rows], np.zeros(len(columns), dtype=np.int64))), "least": np.concatenate((least, least_b))}
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_rows: int = 4000,
    max_pivots: int = 256,
    block_rows: int = 2000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Vectors of one label and one length are linked when their cosine, in double precision,
    is ``threshold`` or more; ``component_id`` is the smallest id that links reach.  Vectors
    without a label, null or zero ones, and ones with null or non-finite components have no
    links.  Equal vectors are joined as one and counted as many.  Ids must be distinct.

    Up to ``max_pivots`` pivots per label reach the driver; cells beyond ``block_rows`` are
    split in blocks, each pair of which is a task's work, so a cell may be of any size.
    """
    single_precision = vectors.select(vector_col).schema[0].dataType.simpleString() == "array<float>"
    embedding = F.col(vector_col).cast("array<float>" if single_precision else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), embedding.alias("embedding"))
    fit = "label is not null and embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    space = F.concat_ws("/", F.size("embedding").cast("string"), "label")
    usable = staged(rows.where(f"coalesce({fit}, false)").select("id", space.alias("space"), "embedding", F.xxhash64("embedding").alias("key")), "vectors")
    distinct = staged(usable.groupBy("space", "key", "embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors-distinct")
    single = distinct.select(F.col("first").alias("id"), "space", "embedding", "copies")
    cells = staged(_cells(single, math.sqrt(2 - 2 * threshold), cell_rows, max_pivots, block_rows), "vector-cells")

    sizes = cells.groupBy("space", "cell").agg(F.ceil(F.sum(F.col("home").cast("int")) / block_rows).alias("homes"), F.ceil(F.count("*") / block_rows).alias("others"))
    dealt = cells.join(sizes, ["space", "cell"])
    side = dealt.where("home").select("*", F.expr("pmod(hash(id), homes)").alias("i"), F.explode(F.expr("sequence(0L, others - 1)")).alias("j"), F.lit(True).alias("left"))
    other = dealt.select("*", F.explode(F.expr("sequence(0L, homes - 1)")).alias("i"), F.expr("pmod(hash(id), others)").alias("j"), F.lit(False).alias("left"))
    columns = ["space", "cell", "i", "j", "id", "embedding", "copies", "left"]
    found = staged(
        side.select(columns).union(other.where("homes > 0").select(columns))
        .groupBy("space", "cell", "i", "j")
        .applyInPandas(lambda block: _links(block, threshold), "id long, links long, least long"),
        "vector-links",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.selectExpr("id as a", "least as b"))
    named = staged(
        distinct.join(counts, F.col("first") == F.col("id"), "left").drop("id").join(groups, F.col("first") == F.col("id"), "left")
        .select("space", "key", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")),
        "vectors-named",
    )
    grouped = usable.join(named, ["space", "key", "embedding"]).select(F.col("id").alias("_id"), "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(grouped, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", **settings) -> DataFrame:
    """``vectors`` with the vector of the smallest id of each group of near-duplicates."""
    kept = near_duplicate_vectors(vectors, id_col=id_col, **settings).where("kept").select(F.col(id_col).alias("_id"))
    return unpacked(packed(vectors, id=F.col(id_col).cast("long")).join(kept, F.col("id").eqNullSafe(F.col("_id")), "left_semi"))
