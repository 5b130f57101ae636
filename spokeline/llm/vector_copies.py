"""Groups of near-copies among embeddings: vectors of one label whose cosine reaches a threshold.

1. Equal vectors of a label become one, with the number of its copies.
2. Vectors are dealt into tiles of bounded size, those that point the same way into the same ones.
3. Each tile is quantised to whole numbers from -127 to 127. Pairs of tiles are multiplied in these; a
   vector's distance from its quantised form bounds the error of every product with it. Most tile
   pairs end here, having read one byte per component.
4. Of the other tile pairs, only products within their error of the threshold are recomputed in
   double precision. A pair of tiles returns one row per linked vector: how many it is linked with, and
   the first vector that it reaches. So each pair is compared, and no list of pairs ever exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, mixed, numbered, runs
from spokeline.operators.components import connected_components
from spokeline.operators.stored import store

DIRECTIONS = 64
ROUNDING = 1e-9  # more than double precision loses in a product


def unit_vectors(docs: DataFrame) -> DataFrame:
    """Adds ``unit``, the vector scaled to length 1 as bytes of doubles, and ``facing``, the nearest of fixed directions.

    Both are null for null, empty and zero vectors and those with null or non-finite components.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa

        directions = {}
        for batch in batches:
            units, facing = [], []
            for values in batch.column("vector"):
                v = np.array(values.as_py() or [0.0], float)  # a null component becomes NaN
                largest = np.abs(v).max()
                unit = None
                if np.isfinite(largest) and largest > 0:
                    v = v / largest  # so that no square is too large or small
                    unit = v / np.sqrt(v @ v)
                    if len(v) not in directions:
                        signs = mixed(np.arange(1, DIRECTIONS * len(v) + 1, dtype=np.uint64)) >> np.uint64(63)
                        directions[len(v)] = signs.reshape(DIRECTIONS, -1) * 2.0 - 1
                units.append(unit if unit is None else (unit + 0.0).tobytes())
                facing.append(None if unit is None else int(np.argmax(directions[len(v)] @ unit)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "id", "label")), pa.array(units, pa.binary()), pa.array(facing, pa.int32())],
                names=["row", "id", "label", "unit", "facing"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.mapInArrow(run, f"row bigint, id {kinds['id']}, label {kinds['label']}, unit binary, facing int")


def dealt_into_tiles(classes: DataFrame, tile_rows: int) -> DataFrame:
    """Adds ``space``, what must agree for two vectors to be compared, and ``tile``, a number within it.

    Vectors fill tiles in the order of the direction they face; a direction with more than
    ``tile_rows`` has several.
    """
    spaces = classes.withColumn("space", F.xxhash64("label", F.octet_length("unit")))
    sizes = spaces.groupBy("space", "facing").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.alias("a").join(sizes.alias("b"), F.expr("a.space = b.space and b.facing < a.facing"), "left")
    before = before.groupBy("a.space", "a.facing", "a.n").agg(F.coalesce(F.sum("b.n"), F.lit(0)).alias("before"))
    sizes = store(
        before.select(
            "space", "facing", F.expr(f"before div {tile_rows}").alias("first"), F.expr(f"greatest(1, n div {tile_rows})").alias("tiles")
        ),
        "tile-sizes",
    ).rows
    return spaces.join(sizes, ["space", "facing"]).withColumn("tile", F.expr("first + pmod(xxhash64(row), tiles)"))


def packed_tiles(dealt: DataFrame) -> DataFrame:
    """One row per tile: its vectors' rows, copies and units, and their quantised form with scales and errors."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for rows in runs(batches, ["space", "tile"]):
            units = np.frombuffer(b"".join(rows.column("unit").to_pylist()), float).reshape(rows.num_rows, -1)
            scales = np.abs(units).max(axis=1) / 127
            codes = np.rint(units / scales[:, None]).astype(np.int8)
            errors = np.sqrt(((units - codes * scales[:, None]) ** 2).sum(axis=1)) + ROUNDING
            packed = (rows.column("row").to_numpy(), rows.column("copies").to_numpy(), units, codes, scales, errors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows.column(c)[0].as_py()]) for c in ("space", "tile")]
                + [pa.array([np.ascontiguousarray(p).tobytes()], pa.large_binary()).cast(pa.binary()) for p in packed],
                names=["space", "tile", "row", "copies", "units", "codes", "scales", "errors"],
            )

    dealt = dealt.select("space", "tile", "row", "copies", "unit").repartition("space", "tile").sortWithinPartitions("space", "tile")
    return dealt.mapInArrow(
        run, "space bigint, tile bigint, row binary, copies binary, units binary, codes binary, scales binary, errors binary"
    )


def quantised_products(a: dict, b: dict):
    """Products of the quantised vectors of two tiles, and how far each may be from the true cosine."""
    import numpy as np

    def read(tile):
        scales, errors = np.frombuffer(tile["scales"]), np.frombuffer(tile["errors"])
        codes = np.frombuffer(tile["codes"], np.int8).reshape(len(scales), -1)
        # Sums below 2^24 are exact in single precision.
        return codes.astype(np.float32 if codes.shape[1] <= 1040 else float), scales, errors

    (x, xs, xe), (y, ys, ye) = read(a), read(b)
    products = (x @ y.T) * xs[:, None] * ys
    return products, xe[:, None] + ye + xe[:, None] * ye


def tile_links(a: dict, b: dict, least: float):
    """``(rows, counts, firsts)`` of the vectors linked between two tiles, or within one given twice."""
    import numpy as np

    products, errors = quantised_products(a, b)
    possible = products + errors >= least
    same = a["tile"] == b["tile"]
    if same:
        possible = np.triu(possible, 1)
    i, j = np.nonzero(possible)
    rows = [np.frombuffer(t["row"], np.int64) for t in (a, b)]
    copies = [np.frombuffer(t["copies"], np.int64) for t in (a, b)]
    unsure = np.flatnonzero(products[i, j] - errors[i, j] < least)
    x, y = (np.frombuffer(t["units"]).reshape(len(r), -1) for t, r in zip((a, b), rows))
    linked = np.ones(len(i), bool)
    for k in range(0, len(unsure), 1 << 16):
        some = unsure[k : k + (1 << 16)]
        linked[some] = np.einsum("ij,ij->i", x[i[some]], y[j[some]]) >= least
    i, j = i[linked], j[linked]
    if not same:
        j = j + len(rows[0])
    rows, copies = (rows[0], copies[0]) if same else (np.concatenate(rows), np.concatenate(copies))
    counts = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    first = np.arange(len(rows))
    while True:  # the smallest place that each vector reaches
        least_of = first.copy()
        np.minimum.at(least_of, i, first[j])
        np.minimum.at(least_of, j, first[i])
        least_of = least_of[least_of]
        if (least_of == first).all():
            break
        first = least_of
    found = np.flatnonzero(counts)
    return rows[found], counts[found].astype(np.int64), rows[first[found]]


def _paired(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """The tiles of each pair side by side as structs ``a`` and ``b``."""
    for side in ("a", "b"):
        packed = tiles.select("space", F.col("tile").alias(f"tile_{side}"), F.struct(*tiles.columns[1:]).alias(side))
        pairs = pairs.join(packed, ["space", f"tile_{side}"])
    return pairs


def _links(tiles: DataFrame, least: float) -> DataFrame:
    """``(row, n, first)`` for the linked vectors of every pair of tiles."""

    def possible(batches):
        import pyarrow as pa

        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                products, errors = quantised_products(*(batch.column(c)[k].as_py() for c in ("a", "b")))
                keep.append(bool((products + errors >= least).any()))
            yield batch.select(["space", "tile_a", "tile_b"]).filter(pa.array(keep, pa.bool_()))

    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            for k in range(batch.num_rows):
                found = tile_links(*(batch.column(c)[k].as_py() for c in ("a", "b")), least)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["row", "n", "first"])

    names = tiles.select("space", F.col("tile").alias("x"))
    pairs = names.join(names.withColumnRenamed("x", "y"), "space").where("x <= y")
    # Which tile of a pair comes first alternates, so that each tile is as often the one as the other.
    turned = F.col("x") % 2 == F.col("y") % 2
    pairs = pairs.select("space", F.when(turned, F.col("x")).otherwise(F.col("y")).alias("tile_a"), F.when(turned, F.col("y")).otherwise(F.col("x")).alias("tile_b"))
    quantised = _paired(pairs, tiles.select("space", "tile", "codes", "scales", "errors"))
    near = store(quantised.mapInArrow(possible, "space bigint, tile_a bigint, tile_b bigint"), "tile-pairs").rows
    return _paired(near, tiles).mapInArrow(compare, "row bigint, n bigint, first bigint")


def vector_copies(
    docs: DataFrame,
    least: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    tile_rows: int = 1024,
) -> DataFrame:
    """One row per row of ``docs``: ``row, id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors of the same label and dimension with a cosine of ``least``
    or more, ``component_id`` is the smallest id that links lead to, and ``kept`` marks the one row
    that stays of each group: that with the smallest id, null ids last. Null labels and null, empty or zero vectors and
    those with null or non-finite components are linked with nothing. Repeated rows are copies
    of each other. ``docs`` must come straight from files. An empty table gives no rows.
    """
    chosen = numbered(docs.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")))
    units = store(unit_vectors(chosen.withColumnRenamed(ROW, "row")), "unit-vectors").rows
    usable = F.col("label").isNotNull() & F.col("unit").isNotNull()
    valid = units.where(usable)
    key = F.unhex(F.sha2("unit", 256)).alias("key")
    classes = valid.groupBy("label", key).agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    classes = store(classes, "equal-vectors").rows
    tiles = dealt_into_tiles(valid.join(classes.select("row", "copies"), "row"), tile_rows)
    found = store(_links(store(packed_tiles(tiles), "vector-tiles").rows, least), "vector-links").rows
    groups = connected_components(found.select("row", "first"))
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    placed = classes.join(counts, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
    placed = placed.select(
        "label", "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("component")
    )
    members = valid.select("row", "id", "label", key).join(store(placed, "placed-vectors").rows, ["label", "key"])
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    firsts = store(members.groupBy("component").agg(first), "first-vectors").rows
    named = members.join(firsts, "component").select(
        "row", "id", "n_links", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )
    alone = units.where(~usable).select("row", "id", F.lit(0).cast("bigint"), "id", F.lit(True))
    return named.union(alone)
