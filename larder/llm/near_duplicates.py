"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each hash function ranks the set
once and gives two signature values, the least and the greatest, so a signature
costs half the hashing. Values are joined in bands; documents that share a band
are candidates, and every link is confirmed on the full sets.

Groups of copies may be huge, so candidates are never all pairs of a group:

1. documents with equal sets are one node;
2. in each band, every node is compared with one only, the band's hub: the node
   that shares its bands with most others;
3. nodes of a band that are still in different components are described by how
   they differ from the hub. At least one of two such nodes is not similar to the
   hub, so they can be similar only if they differ from it alike in many shingles.
   Those that do are found by joining on a few of the differences, and compared.

With similarity 0.8, a pair shares none of the 48 bands once in two million times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import Steps, hinted
from larder.llm.textblock import SPACE_WORD, TextBlock, grams, map_blocks, mix

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
BANDS = 48
HASHES_PER_BAND = 3  # each gives two values

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (BANDS, HASHES_PER_BAND), dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


def shingles(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each text's distinct shingles; a shorter text is one shingle."""
    low = block.lowered()
    start, end, owner = low.words(SPACE_WORD)
    hashes, size = low.hashes(start, end), low.count(owner)
    found = []
    for n in range(1, words + 1):
        codes, first = grams(hashes, owner, n)
        own = owner[first]
        fits = np.ones(len(own), bool) if n == words else size[own] == n
        found.append((own[fits], codes[fits]))
    own, codes = (np.concatenate(x) for x in zip(*found))
    in_order = np.argsort(own, kind="stable")
    own, codes = own[in_order], codes[in_order]
    marked = codes ^ (own.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    once = np.sort(np.unique(marked, return_index=True)[1])
    return own[once], codes[once]


def signatures(block: TextBlock, words: int) -> dict:
    """Size, hash and band values of every text's shingle set."""
    own, codes = shingles(block, words)
    size = block.count(own)
    filled = np.flatnonzero(size)
    starts = (np.cumsum(size) - size)[filled]
    sums, bands = np.zeros((2, block.n), np.uint64), np.zeros((len(filled), BANDS), np.uint64)
    if len(filled):
        sums[0, filled] = np.add.reduceat(codes, starts)
        sums[1, filled] = np.add.reduceat(mix(codes + np.uint64(1)), starts)
        for band, factors in enumerate(_FACTORS):
            value = np.full(len(filled), band, np.uint64)
            for factor in factors:
                ranks = codes * factor
                for end in (np.minimum, np.maximum):
                    value = mix(value * np.uint64(0x9FB21C651E98DF25) + end.reduceat(ranks, starts))
            bands[:, band] = value
    ends = np.concatenate(([0], np.cumsum(np.where(size, BANDS, 0)))).astype(np.int32)
    return {"n_shingles": size, "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
            "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))}


def connected_components(links: DataFrame, steps: Steps) -> DataFrame:
    """``id`` and ``root`` of every node in ``links`` (columns ``a`` and ``b``); one root per component.

    Every round each node joins the one of the least hash within two links, and the
    graph shrinks to the nodes joined: a hub and its neighbours to one node at once,
    others by a constant share on average. Hashes differ by round, so no order of
    ids makes it slow.
    """
    edges = steps.keep(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels, n = edges.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct(), 0
    while not edges.isEmpty():
        n += 1
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(n)).alias("h"), F.col(c).alias("id"))
        near = (edges.groupBy("a").agg(F.min(rank("b")).alias("near"))
                .select(F.col("a").alias("b"), F.least("near", rank("a")).alias("near")))
        joins = steps.keep(edges.join(near, "b").groupBy("a").agg(F.min("near")["id"].alias("to")))
        labels = steps.keep(labels.join(joins, labels["root"] == joins["a"], "left")
                            .select("id", F.coalesce("to", "root").alias("root")))
        other = joins.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = steps.keep(edges.join(joins, "a").join(other, "b").where("to != to_b")
                           .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct())
    return labels


def _with_sets(pairs: DataFrame, documents: DataFrame, words: int, steps: Steps) -> DataFrame:
    """The pairs (columns ``a``, ``b`` and any others) with the full shingle sets of both."""
    def sets(block: TextBlock) -> dict:
        own, codes = shingles(block, words)
        ends = np.concatenate(([0], np.cumsum(block.count(own)))).astype(np.int32)
        return {"set": pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.view(np.int64)))}

    ids = steps.keep(pairs.select("a").union(pairs.select("b")).distinct())
    texts = documents.join(hinted(ids), documents["id"] == ids["a"], "left_semi")
    known = steps.keep(map_blocks(texts, "text", ["id"], "set array<long>", sets))
    return (pairs.join(known.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(known.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"))


def _confirm(pairs: DataFrame, documents: DataFrame, words: int, percent: int, steps: Steps) -> DataFrame:
    """The pairs (columns ``a``, ``b``) whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (_with_sets(pairs, documents, words, steps)
            .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The component of every row under links between similar documents.

    Documents are linked if their sets of lower-cased word shingles share at least
    ``percent`` of their union. Columns: ``doc_id``, ``n_shingles``, ``component_id``
    (the least id that links lead to, its own included) and ``kept`` (whether that is
    its own). Texts without words, null included, are linked with nothing. Rows that
    repeat an id count as one document, linked if any of its texts is. Rows without
    an id have a component only if a row with an id has the same shingles, and are
    kept otherwise.
    """
    steps = Steps(documents, "near-duplicates")
    source = documents.select(documents[doc_id].alias("id"), documents[text].alias("text"))
    hashed = steps.keep(map_blocks(source, "text", ["id"],
                                   "n_shingles long, set_a long, set_b long, bands array<long>",
                                   lambda block: signatures(block, shingle_words)))
    nodes = steps.keep(hashed.where("n_shingles > 0").groupBy("set_a", "set_b")
                       .agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"),
                            F.first("bands").alias("bands")))
    entries = nodes.where("node IS NOT NULL").select("node", "size", F.explode("bands").alias("band"))
    entries = _with_hubs(entries, steps)

    # Most nodes of a group are similar to its best hub, whichever band shows it.
    first = (entries.where("node != hub.node").groupBy("node").agg(F.max("hub").alias("hub"))
             .select(F.col("node").alias("a"), F.col("hub.node").alias("b")))
    links = steps.keep(_confirm(steps.keep(first), source, shingle_words, percent, steps))
    rest = steps.keep(_hub_pairs(_rooted(entries, steps.keep(connected_components(links, steps))), percent))
    links = steps.keep(links.union(_confirm(rest, source, shingle_words, percent, steps)))
    apart = steps.keep(_apart(_rooted(entries, steps.keep(connected_components(links, steps)))))
    alike = steps.keep(_alike_beside_hub(_with_sets(apart, source, shingle_words, steps), percent, steps))
    links = steps.keep(links.union(_confirm(alike, source, shingle_words, percent, steps)))
    roots = connected_components(links, steps)
    least = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    components = roots.join(least, "root").select(F.col("id").alias("node"), "component_id")
    classes = steps.keep(nodes.select("set_a", "set_b", "node").join(components, "node", "left")
                         .select("set_a", "set_b", F.coalesce("component_id", "node").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (hashed.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id"))))


def _with_hubs(entries: DataFrame, steps: Steps) -> DataFrame:
    """The entries of bands with several nodes, each with its band's ``hub``."""
    crowds = entries.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = steps.keep(entries.join(crowds, "band"))
    company = shared.groupBy("node").agg(F.sum("crowd").alias("company"))
    hubs = (shared.join(company, "node").groupBy("band")
            .agg(F.max(F.struct("company", "node", "size")).alias("hub")))
    return steps.keep(shared.drop("crowd").join(hubs, "band"))


def _rooted(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries with the roots of node and hub, without the hubs' own."""
    rooted = (entries.join(roots, entries["node"] == roots["id"], "left")
              .select("band", "node", "size", "hub", F.coalesce("root", "node").alias("root")))
    hubs = rooted.where("node = hub.node").select("band", F.col("root").alias("hub_root"))
    return rooted.where("node != hub.node").join(hubs, "band")


def _hub_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each node with the hubs of its bands that are in other components, if their sizes allow a link."""
    fits = 100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size")
    return (entries.where((F.col("root") != F.col("hub_root")) & fits)
            .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct())


def _apart(entries: DataFrame) -> DataFrame:
    """Nodes (``a``) and hubs (``b``) of bands whose nodes, the hub aside, are in several components."""
    mixed = (entries.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("band"))
    return (entries.join(mixed, "band")
            .select(F.col("node").alias("a"), F.col("hub.node").alias("b"), "root", "hub_root").distinct())


def _alike_beside_hub(nodes: DataFrame, percent: int, steps: Steps) -> DataFrame:
    """Pairs of nodes in different components that may be similar, by their differences from a common hub.

    A node lacks m of the hub's h shingles and has x others; let w = 100 m + percent x.
    Two nodes with c differences in common are similar exactly if
    ``w1 + w2 <= (100 - percent) h + (100 + percent) c``, and a node is similar to the
    hub exactly if ``w <= (100 - percent) h``. Of two nodes in different components
    one, the far one, is not. So c exceeds w / (100 + percent) of the other node, and
    (w - (100 - percent) h) / 100 of the far one. With all differences in one order,
    the first common one then stands among the first of both, and enough must follow it.

    If the hub itself has an edit, all others differ from it alike there. Such usual
    differences come last in the order, so that they alone make no pairs.
    """
    spare = (100 - percent) * F.size("set_b")
    found = steps.keep(nodes.select(
        "a", "b", "root", (F.col("root") != F.col("hub_root")).alias("far"), spare.alias("spare"),
        F.array_sort(F.array_except("set_a", "set_b")).alias("more"), F.array_sort(F.array_except("set_b", "set_a")).alias("less")))

    # More than a hundredth of a hub's nodes have a usual difference, so a hub has a hundred times as many as one node at most.
    sizes = found.groupBy("b").agg(F.count("*").alias("size"))
    usual = (found.select("b", F.explode(F.concat("more", "less")).alias("shingle")).groupBy("b", "shingle").agg(F.count("*").alias("n"))
             .join(sizes, "b").where((F.col("n") > 1) & (100 * F.col("n") > F.col("size")))
             .groupBy("b").agg(F.array_sort(F.collect_list(F.struct("n", "shingle")))["shingle"].alias("usual")))
    rare_first = lambda kind: F.concat(F.array_except(kind, "usual"), F.array_intersect("usual", kind))
    differences = steps.keep(
        found.join(usual, "b", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
        .select("a", "b", "root", "far", "spare", F.size("more").alias("more"), F.size("less").alias("less"),
                (100 * F.size("less") + percent * F.size("more")).alias("weight"),
                F.concat(rare_first("more"), rare_first("less")).alias("shingles")))

    def spread(rows: DataFrame, common: Column) -> DataFrame:
        """A row for each of the first differences, if more than ``common`` of them are shared."""
        first = F.slice("shingles", F.lit(1), (F.size("shingles") - F.floor(common)).cast("int"))
        return (rows.select("*", F.posexplode(first).alias("at", "shingle"))
                .select("a", "b", "root", "weight", "spare", "shingle",
                        F.greatest(F.col("more") - F.col("at"), F.lit(0)).alias("more"),
                        F.least("less", F.col("more") + F.col("less") - F.col("at")).alias("less")))

    far = spread(differences.where("far"), (F.col("weight") - F.col("spare") - 1) / 100).alias("far")
    other = spread(differences, F.col("weight") / (100 + percent)).alias("other")
    common = F.least("far.more", "other.more") + F.least("far.less", "other.less")
    return (far.join(other, (F.col("far.b") == F.col("other.b")) & (F.col("far.shingle") == F.col("other.shingle"))
                     & (F.col("far.root") != F.col("other.root"))
                     & (F.col("far.weight") + F.col("other.weight") <= F.col("far.spare") + (100 + percent) * common))
            .select(F.least("far.a", "other.a").alias("a"), F.greatest("far.a", "other.a").alias("b")).distinct())


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row of each component, the one with its least id; columns unchanged.

    Of rows that repeat an id one stays, that of the least text hash. Texts without an
    id count as documents of their own, after those with one.
    """
    steps, own = Steps(documents, "dropped"), documents[doc_id]
    if not documents.where(own.isNull()).isEmpty():
        own = F.struct(own.isNull().alias("missing"), own.alias("id"),
                       F.when(own.isNull(), F.xxhash64(documents[text])).alias("code"))
    source = documents.withColumn("__own", own)
    found = near_duplicates(source, "__own", text, shingle_words, percent)
    counted = steps.keep(found.groupBy("__own").agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
                         .where("n > 1 OR NOT kept"))
    rest = source.join(hinted(counted.select("__own")), "__own", "left_anti").select(documents.columns)
    again = source.join(hinted(counted.where("kept").select("__own")), "__own", "left_semi")
    one = again.groupBy("__own").agg(F.min_by(F.struct(*[again[c] for c in documents.columns]),
                                              F.xxhash64(again[text])).alias("one"))
    return rest.union(one.select("one.*"))
