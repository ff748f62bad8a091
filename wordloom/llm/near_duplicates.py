"""Near-duplicate documents by SetSketch banding and exact verification."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.graph import connected_components
from wordloom.llm.lineage import cut, stored
from wordloom.llm.setsketch import SetSketch, may_reach
from wordloom.llm.shingles import shingle_sets

#: 32 bands of 5 registers: two sets with similarity 0.8 share no band with probability 3e-6.
BANDS, BAND_REGISTERS = 32, 5
#: A task compares sets of at most about this many shingles together.
BLOCK_SHINGLES = 1_000_000


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, threshold: float = 0.8,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are alike.

    Two documents are linked when the Jaccard similarity of their sets is at least
    ``threshold`` (counted in whole per cent).  Returns one row per input row:
    ``(id, n_shingles, component_id, kept)`` where ``component_id`` is the smallest
    id reachable over links and ``kept`` marks the document that has it.

    Steps: equal sets collapse into one representative; representatives that agree
    on a band of registers form clusters; the clusters' texts are read again and
    compared in blocks of bounded size, first by the likelihood of their registers,
    then by the full sets.  Only links that join two components leave a block, so a
    group of copies yields as many rows as it has members, however similar they are.

    A text that is null, empty or blank has no shingles and is linked with nothing.
    Rows with a null id get a null component and are kept.  Rows that repeat an id
    stay separate rows of one document: links of any of them count for all.
    """
    per_cent = round(threshold * 100)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = cut(texts.mapInArrow(_sketcher(width), "id long, n_shingles long, print binary, bands array<long>"))
    sets = (sketched.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0)).groupBy("print")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"),
                 F.first("bands").alias("bands")))
    clusters = connected_components(_band_edges(sets), "node", "pivot")
    links = texts.join(_blocks(clusters, sets, block_shingles), texts["id"] == F.col("node")).groupBy(
        "cluster", "first_block", "second_block").applyInArrow(_verifier(width, per_cent), "low long, high long")
    linked = connected_components(links, "low", "high")
    component = stored(sets.join(linked, "node", "left").where("copies > 1 OR component != node")
                       .select("print", F.coalesce("component", "node").alias("component")))
    return (sketched.select("id", "n_shingles", "print").join(component, "print", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _sketcher(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = SetSketch(BANDS * BAND_REGISTERS)
        for batch in batches:
            sizes, prints, bands = [], [], []
            for found in shingle_sets(_as_bytes(batch.column(1)), width):
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                rows = maker.registers(found).reshape(BANDS, BAND_REGISTERS) if len(found) else ()
                bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=k) - 2**63 for k, row in enumerate(rows)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "print", "bands"])
    return sketch


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _band_edges(sets: DataFrame) -> DataFrame:
    """An edge from every set to the smallest one that shares a band with it.

    The smallest sets are stored first, as are other tables here that many rows of one
    key are joined with: Spark then ships them or can split the rows of that key.
    """
    banded = sets.select("node", F.explode("bands").alias("band"))
    pivots = stored(banded.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1"))
    return banded.join(pivots, "band").where("node != pivot").select("node", "pivot")


def _blocks(clusters: DataFrame, sets: DataFrame, block_shingles: int) -> DataFrame:
    """The pairs of blocks in which each member of a cluster is compared.

    A cluster is dealt into as many blocks as its shingles need, and every block
    meets every other one, so no task holds more than two blocks.
    """
    members = clusters.join(sets.groupBy("node").agg(F.max("size").alias("size")), "node")
    totals = members.groupBy("component").agg(F.ceil(F.sum("size") / F.lit(block_shingles)).alias("blocks"))
    several = stored(totals.where("blocks > 1"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (members.join(several, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
            .select("node", F.col("component").alias("cluster"), own.alias("block"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            .select("node", "cluster", "block", F.least("block", "other").alias("first_block"),
                    F.greatest("block", "other").alias("second_block")))


def _verifier(width: int, per_cent: int) -> Callable[[pa.Table], pa.Table]:
    def verify(table: pa.Table) -> pa.Table:
        nodes = table.column("id").to_numpy()
        blocks = table.column("block").to_numpy()
        sets = list(shingle_sets(_as_bytes(table.column("text").combine_chunks()), width))
        pairs = spanning_links(sets, nodes, blocks, per_cent)
        return pa.table({"low": pa.array([nodes[i] for i, _ in pairs], pa.int64()),
                         "high": pa.array([nodes[j] for _, j in pairs], pa.int64())})
    return verify


def spanning_links(sets: list[np.ndarray], nodes: np.ndarray, blocks: np.ndarray,
                   per_cent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which exact similarity connects.

    Sets of one block are compared with each other only when no second block is
    there; otherwise only across blocks, as each block also comes alone.
    """
    alone = len(np.unique(blocks)) == 1
    sizes = np.array([len(s) for s in sets])
    maker = SetSketch(BANDS * BAND_REGISTERS)
    registers = np.array([maker.registers(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(numbers) + 1, bool)
    group = np.unique(nodes, return_inverse=True)[1]
    links = []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(group[rest] != group[i]) & (alone | (blocks[rest] != blocks[i]))]
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= per_cent * np.maximum(sizes[rest], sizes[i])]
        rest = rest[sizes[rest] > 0]
        if not len(rest):
            continue
        larger = (registers[i] > registers[rest]).sum(axis=1)
        smaller = (registers[i] < registers[rest]).sum(axis=1)
        equal = registers.shape[1] - larger - smaller
        rest = rest[may_reach(per_cent / 100, (sizes[i], sizes[rest]), (larger, smaller, equal))]
        own = numbers[starts[i]:starts[i + 1]]
        marked[own] = True
        for j in rest:
            if group[j] != group[i]:
                shared = int(np.count_nonzero(marked[numbers[starts[j]:starts[j + 1]]]))
                if 100 * shared >= per_cent * (sizes[i] + sizes[j] - shared):
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
        marked[own] = False
    return links
