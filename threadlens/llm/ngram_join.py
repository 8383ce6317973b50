"""Set-similarity join of documents on word shingles, by token-combination prefixes.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``num / den``.  Tokens (shingle hashes) are put in one
global order, rarest first.  A set of ``n`` tokens can lack at most
``n - ceil(t * n)`` of them in a partner, so a prefix of its ordered tokens must
leave some signature intact.  Two documents meet on a signature that at least one
of them has as the smaller of a pair, whose prefix is shorter.  Rare tokens are signatures by themselves.
Frequent ones count only in pairs within a token class: the prefix is extended
until enough pairs exist, and documents that share one popular passage do not
meet.  Documents that meet are verified on their whole sets.

Only a link's effect on the classes is needed, so each signature's documents are
first compared with one of them, the hub, and later only across classes that are
still apart.  Of many variants of one text, those that may link are then told by
their differences from the hub: two sets that are not both like it link only if
they differ from it in much the same tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.storage import stored
from threadlens.llm.text_batches import mix, shingle_sets, text_slices

NUM, DEN = 3, 4  # similarity of 0.75
# A token held by this share of all tokens, or more, is dealt out by document, not by token.
HOT_SHARE = 1e-6
# Document frequency from which tokens form signatures only in pairs.
FREQUENT = 64
FEW = 8  # documents of a signature that are compared with each other directly
TOKENS_PER_BUCKET = 2_000_000
# A token is one number: the length of its frequency in bits, then 56 bits of its hash.
# Numeric order is thus the global order, rarest first.
CLASS = np.uint64(56)
HOTTEST = np.uint64(127) << CLASS
FIRST_FREQUENT = np.uint64(FREQUENT.bit_length()) << CLASS

PROFILE = "doc_id long, n_shingles long, mark1 long, mark2 long, repeated array<long>, times array<int>"
BLOBS = "bucket int, docs binary, sizes binary, low binary, high binary"


def _lists(flat: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and two checksums of each document's set; tokens that repeat within a run of rows ride on its first row."""
    for batch in batches:
        for start, stop, data, offsets in text_slices(batch.column(1)):
            rows, tokens = shingle_sets(data, offsets)
            n = np.bincount(rows, minlength=stop - start)
            total = np.concatenate(([0], np.cumsum(n)))
            marks = []
            for values in (tokens, mix(tokens ^ np.uint64(0x5BD1E995))):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
                marks.append((sums[total[1:]] - sums[total[:-1]]).view(np.int64))
            distinct, times = np.unique(tokens, return_counts=True)
            again = times > 1
            first = np.zeros(stop - start, np.int64)
            first[0] = again.sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, stop - start), pa.array(n), *map(pa.array, marks),
                 _lists(distinct[again].view(np.int64), first, pa.int64()),
                 _lists(times[again].astype(np.int32), first, pa.int32())],
                ["doc_id", "n_shingles", "mark1", "mark2", "repeated", "times"])


def _packed(bucket: np.ndarray, docs: np.ndarray, quotient: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: its documents, the number of tokens of each, and the tokens in six bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket, docs, quotient = bucket[order], docs[order], quotient[order]
    edge = np.flatnonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (docs[1:] != docs[:-1]), [True])))
    sizes, owners, homes = np.diff(edge).astype(np.int32), docs[edge[:-1]], bucket[edge[:-1]]
    low, high = quotient.astype(np.uint32), (quotient >> np.uint64(32)).astype(np.uint16)
    cut = np.flatnonzero(np.concatenate(([True], homes[1:] != homes[:-1], [True]))) if len(homes) else [0]
    rows = [(int(homes[a]), owners[a:b].tobytes(), sizes[a:b].tobytes(), low[edge[a]:edge[b]].tobytes(),
             high[edge[a]:edge[b]].tobytes()) for a, b in zip(cut[:-1], cut[1:])]
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                      ["bucket", "docs", "sizes", "low", "high"])


def _dealer(hot, buckets: int):
    """Deal tokens to buckets by token; hot ones, known to be frequent, by document."""
    width = np.uint64(buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hot.value
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(0), np.int64)
            for start, stop, data, offsets in text_slices(batch.column(1)):
                rows, tokens = shingle_sets(data, offsets)
                docs = ids[start:stop][rows]
                place = np.searchsorted(known, tokens)
                is_hot = known[np.minimum(place, len(known) - 1)] == tokens if len(known) else np.zeros(len(rows), bool)
                short = tokens >> np.uint64(8)
                bucket = np.where(is_hot, width + mix(docs.view(np.uint64)) % width, short % width)
                yield _packed(bucket.astype(np.int32), docs, np.where(is_hot, place.astype(np.uint64), short // width))

    return deal


def _shared_tokens(hot, buckets: int):
    """Per document the tokens of a bucket that other documents hold too, with their frequency."""
    width = np.uint64(buckets)

    def count(key, table):
        docs = [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.int32))
                for d, n in zip(table["docs"].to_pylist(), table["sizes"].to_pylist())]
        tokens = [np.frombuffer(high, np.uint16).astype(np.uint64) << np.uint64(32) | np.frombuffer(low, np.uint32)
                  for high, low in zip(table["high"].to_pylist(), table["low"].to_pylist())]
        docs, tokens, bucket = np.concatenate(docs), np.concatenate(tokens), key[0].as_py()
        if bucket >= buckets:
            tokens = hot.value[tokens.astype(np.int64)] >> np.uint64(8) | HOTTEST
        else:
            _, where, times = np.unique(tokens, return_inverse=True, return_counts=True)
            bits = np.frexp(times)[1].astype(np.uint64)
            tokens = tokens * width + np.uint64(bucket) | bits[where] << CLASS
            docs, tokens = docs[times[where] > 1], tokens[times[where] > 1]
        order = np.argsort(docs, kind="stable")
        docs, tokens = docs[order], tokens[order]
        edge = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1], [True]))) if len(docs) else np.zeros(1, int)
        return pa.Table.from_arrays(
            [pa.array(docs[edge[:-1]]), _lists(tokens.view(np.int64), np.diff(edge), pa.int64())], ["doc", "tokens"])

    return count


def _prefix_signatures(tokens: np.ndarray, alone: int, need: int, band: int) -> np.ndarray:
    """Signatures of the shortest prefix that keeps one when ``need - 1`` of a document's tokens are taken away.

    ``alone`` tokens that no other document holds come before ``tokens``.
    """
    rare = int(np.searchsorted(tokens, FIRST_FREQUENT))
    left = need - alone
    single = mix(tokens[:min(rare, max(left, 0))] + np.uint64(band))
    if left <= rare:
        return single
    often = tokens[rare:]
    # A band fixes the number of classes, few enough that whole sets always suffice.
    kind = (mix(often) % np.uint64(max(1, int((DEN / NUM) ** (band - 1) / 4)))).astype(np.int64)
    by_class = np.argsort(kind, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(kind[by_class]) > 0)))
    seen = np.empty(len(often), np.int64)  # earlier tokens of the same class
    seen[by_class] = np.arange(len(often)) - np.repeat(starts, np.diff(np.append(starts, len(often))))
    enough = int(np.searchsorted(np.cumsum(seen > 0), left - rare)) + 1
    by_class = by_class[by_class < enough]
    signs = [single]
    for gap in range(1, int(seen[:enough].max(initial=0)) + 1):
        a, b = by_class[:-gap], by_class[gap:]
        same = kind[a] == kind[b]
        signs.append(mix(mix(often[a[same]] + np.uint64(band)) + often[b[same]]))
    return np.concatenate(signs)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of each document, and which of them it also has as the smaller one of a pair.

    The smaller document of a linked pair lacks at most a seventh of its tokens in
    the other, the larger one a quarter.  Sizes differ by a factor of 4/3 at most,
    so they lie in the same or in neighbouring size bands; each document signs for
    its own band and the next.
    """
    for batch in batches:
        docs, signs, small, alone = [], [], [], []
        ids, sizes, token_lists = batch.columns
        ends, everything = np.asarray(token_lists.offsets), np.asarray(token_lists.values).view(np.uint64)
        for doc, n, start, end in zip(ids.to_pylist(), sizes.to_pylist(), ends[:-1], ends[1:]):
            tokens = np.sort(everything[start:end])
            own = int(np.floor(np.log(n) / np.log(DEN / NUM)))
            for band in (own, own + 1):
                some = _prefix_signatures(tokens, n - len(tokens), n - -(-NUM * n // DEN) + 1, band)
                few = _prefix_signatures(tokens, n - len(tokens), n - -(-2 * NUM * n // (NUM + DEN)) + 1, band)
                signs.append(some)
                small.append(np.isin(some, few))
                docs.append(np.full(len(some), doc))
                alone.append(np.full(len(some), n - len(tokens)))
        if docs:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(signs).view(np.int64)), pa.array(np.concatenate(docs).astype(np.int64)),
                 pa.array(np.concatenate(small)), pa.array(np.concatenate(alone).astype(np.int64))], ["sign", "doc", "small", "alone"])


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per set a bitmap that tells for each slot whether an odd number of its tokens falls there.

    Bits in which two outlines differ each need a token that only one of the sets
    has.  An outline has four to eight bits for each token, in a power of two.
    """
    for batch in batches:
        ids, sizes, token_lists = batch.columns
        ends, slots = np.asarray(token_lists.offsets), mix(np.asarray(token_lists.values).view(np.uint64))
        bits = []
        for n, start, end in zip(sizes.to_pylist(), ends[:-1], ends[1:]):
            width = max(64, 1 << (4 * n - 1).bit_length())
            odd = np.bincount((slots[start:end] & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
            bits.append(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64))
        if bits:
            yield pa.RecordBatch.from_arrays(
                [ids, sizes, pa.array(np.diff(ends), pa.int64()), _lists(np.concatenate(bits), np.array([len(b) for b in bits]), pa.int64())],
                ["doc", "n", "shared", "bits"])


def _folded(bits: str, other: str) -> Column:
    """An outline brought to the width of another one that is as wide or half as wide."""
    half = F.size(other)
    return F.when(F.size(bits) > half, F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))) \
        .otherwise(F.col(bits))


def _links(pairs: DataFrame, sets: DataFrame, outlines: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole sets are similar enough.

    Sizes and outlines bound the similarity from above, so that only pairs
    which may link have their sets joined.
    """
    side = lambda name: outlines.select(*[F.col(c).alias(c + name) for c in ("n", "shared", "bits")], F.col("doc").alias(name))
    apart = F.aggregate(F.zip_with(_folded("bitsa", "bitsb"), _folded("bitsb", "bitsa"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, x: total + x)
    near = pairs.join(side("a"), "a").join(side("b"), "b") \
        .where(f"least(na, nb) * {DEN} >= greatest(na, nb) * {NUM}") \
        .where((F.col("shareda") + F.col("sharedb") - apart) * (NUM + DEN) >= (F.col("na") + F.col("nb")) * 2 * NUM) \
        .select("a", "b", "na", "nb")
    tokens = lambda name: sets.select(F.col("doc").alias(name), F.col("tokens").alias("t" + name))
    both = F.size(F.array_intersect("ta", "tb"))
    return near.join(tokens("a"), "a").join(tokens("b"), "b") \
        .where(both * DEN >= (F.col("na") + F.col("nb") - both) * NUM).select(F.col("a").alias("u"), F.col("b").alias("v"))


def _unlike_their_hub(open_: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` across classes that may link, of the documents that meet on a signature.

    Documents of a signature are told apart by how each differs from the tokens
    that the signature's hub shares with others.  With ``d`` the size of such a
    difference, sets ``A`` and ``B`` link only if their differences have at least
    ``(d(A) + d(B) - (|A| + |B|) / 7) / 2`` tokens in common.  One of the two, ``A``,
    does not link with the hub, so ``d(A) > (|A| + |hub|) / 7 - e`` if ``e`` tokens are
    the hub's alone.  That bounds what the difference of ``B`` may lack in that of
    ``A``, and so the length of the prefix in which a common token must lie; tokens
    of one document come first.  A ``B`` so near the hub that this bound says nothing
    can link only with an ``A`` that nearly links with the hub; they meet on token 0.
    """
    placed = open_.select("hub", "doc", "class", (F.col("class") != F.col("hub_class")).alias("away")).distinct()
    own = sets.select("doc", "n", "tokens")
    of_hub = sets.select(F.col("doc").alias("hub"), F.col("n").alias("hub_n"), F.col("tokens").alias("hub_tokens"))
    more = F.array_except("tokens", "hub_tokens")
    apart = F.col("n") + F.size("hub_tokens") - 2 * (F.size("tokens") - F.size(more))
    told = stored(placed.join(own, "doc").join(of_hub, "hub").select(
        "hub", "doc", "class", "away", "n", (7 * F.size("hub_tokens") - 6 * F.col("hub_n")).alias("hub_size"), apart.alias("d"),
        F.concat(more, F.array_except("hub_tokens", "tokens")).alias("differ")), "differences")
    tokens = told.select("hub", "doc", F.explode("differ").alias("token"))
    often = tokens.groupBy("hub", "token").agg(F.count("*").alias("times")).where("times > 1")
    shared = tokens.join(often, ["hub", "token"]).groupBy("hub", "doc").agg(F.array_sort(F.collect_list(F.struct("times", "token"))).alias("shared"))
    listed = F.coalesce(F.col("shared")["token"], F.array().cast("array<bigint>"))
    # ``hub_size`` is |hub| - 7 e.
    told = stored(told.drop("differ").join(shared, ["hub", "doc"], "left").withColumn("shared", listed), "shared-differences")
    least = F.floor((7 * F.col("d") + F.col("hub_size") - F.col("n")) / 14) + 1
    reach = (F.size("shared") - least + 1).cast("int")
    meets = F.array(F.lit(0).cast("long"))
    prefix = F.when(least <= 0, meets).when(reach > 0, F.slice("shared", 1, F.greatest(reach, F.lit(0))))
    # From its place in a list on, a token and those after it bound what two differences have in common.  That holds
    # for the first common token, on which every pair meets, and passes over most later ones.
    first = told.select("hub", F.col("doc").alias("b"), F.col("class").alias("class_b"), F.col("d").alias("d_b"), F.col("n").alias("n_b"),
                        F.size("shared").alias("size_b"), (least <= 0).alias("near_b"), F.posexplode(prefix).alias("at_b", "token"))
    # With |B| <= 4/3 |A|, and 7 d(B) <= |B| - hub_size.
    nearly = 21 * F.col("d") <= 11 * F.col("n") - 3 * F.col("hub_size")
    away = told.where("away").select("hub", F.col("doc").alias("a"), "class", "d", "n", F.size("shared").alias("size"),
                                     F.posexplode(F.when(nearly, F.concat("shared", meets)).otherwise(F.col("shared"))).alias("at", "token"))
    common = F.when(F.col("near_b"), F.least("size", "size_b")).otherwise(F.least(F.col("size") - F.col("at"), F.col("size_b") - F.col("at_b")))
    return away.join(first, ["hub", "token"]).where("class != class_b and abs(d - d_b) * 7 <= n + n_b") \
        .where(14 * common >= 7 * (F.col("d") + F.col("d_b")) - F.col("n") - F.col("n_b")) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _similar_classes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(node, component)`` of all documents that link, from the documents of each signature.

    The first pass compares each document with its signatures' hubs, documents with
    few tokens of their own.  The second compares documents of classes that are still
    apart: all of them where few meet, else those whose differences from the hub
    allow it.
    """
    hubs = members.groupBy("sign").agg(F.min(F.struct("alone", "doc"))["doc"].alias("hub"))
    members = stored(members.join(hubs, "sign"), "with-hubs")
    outlines = stored(sets.mapInArrow(_outlines, "doc long, n long, shared long, bits array<long>"), "outlines")
    tried = stored(members.where("doc != hub").select(F.greatest("doc", "hub").alias("a"), F.least("doc", "hub").alias("b")).distinct(), "compared")
    found = stored(_links(tried, sets, outlines), "verified")
    classes = stored(connected_components(found), "classes")
    placed = members.join(classes, F.col("doc") == F.col("node"), "left").select("*", F.coalesce("component", "doc").alias("class")).drop("node", "component")
    apart = placed.groupBy("sign").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("docs"),
                                       F.min_by("class", F.struct("alone", "doc")).alias("hub_class")) \
        .where("low != high").select("sign", "docs", "hub_class")
    open_ = stored(placed.join(apart, "sign"), "apart")
    few = open_.where(F.col("docs") <= FEW)
    other = few.select("sign", F.col("doc").alias("b"), F.col("class").alias("other"), F.col("small").alias("small_b"))
    direct = few.join(other, "sign").where("doc > b and class != other and (small or small_b)").select(F.col("doc").alias("a"), "b")
    pairs = direct.unionByName(_unlike_their_hub(open_.where(F.col("docs") > FEW), sets)).distinct()
    pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
    return connected_components(stored(found.unionByName(_links(pairs, sets, outlines)), "verified"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per document of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  Documents with equal sets are compared once, through the
    smallest of them.  Null and empty texts have no shingles and link with
    nothing; a row without ``doc_id`` gets a null class.  Of rows that repeat a
    ``doc_id`` the greatest text counts, and one row is returned.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = stored(texts.mapInArrow(_profiles, PROFILE), "profiles")
    if not profile.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        profile = stored(texts.mapInArrow(_profiles, PROFILE), "profiles")
    total = profile.agg(F.sum("n_shingles")).first()[0] or 0
    repeated = profile.select(F.explode(F.arrays_zip("repeated", "times")).alias("x")).groupBy("x.repeated") \
        .agg(F.sum("x.times").alias("times")).where(F.col("times") >= max(FREQUENT, HOT_SHARE * total))
    # At most 1 / HOT_SHARE tokens can reach that share of the total.
    hot = np.sort(np.asarray(repeated.select("repeated").toArrow().column(0), np.int64).view(np.uint64))
    hot = spark.sparkContext.broadcast(hot)
    buckets = max(256, int(total / TOKENS_PER_BUCKET))

    alone = profile.where("doc_id is not null and n_shingles > 0")
    copies = alone.groupBy("n_shingles", "mark1", "mark2").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    heads = copies.groupBy(F.col("first").alias("doc")).agg(F.max("n_shingles").alias("n"))
    dealt = texts.where("doc_id is not null").mapInArrow(_dealer(hot, buckets), BLOBS)
    shared = dealt.groupBy("bucket").applyInArrow(_shared_tokens(hot, buckets),
                                                  "doc long, tokens array<long>")
    sets = shared.groupBy("doc").agg(F.flatten(F.collect_list("tokens")).alias("tokens")) \
        .join(heads, "doc").where(f"size(tokens) * {DEN} >= n * {NUM}").select("doc", "n", "tokens")
    sets = stored(sets, "sets")

    signed = stored(sets.mapInArrow(_signatures, "sign long, doc long, small boolean, alone long").distinct(), "signatures")
    # Signatures with the same documents say the same; one of them is enough.
    alike = signed.groupBy("sign").agg(F.count("*").alias("n"), F.min("doc").alias("low"), F.max("small").alias("any"),
                                       F.bit_xor(F.xxhash64("doc", "small")).alias("mark")).where("n > 1 and any") \
        .groupBy("n", "low", "mark").agg(F.min("sign").alias("sign")).select("sign")
    members = stored(signed.join(alike, "sign"), "members")
    classes = _similar_classes(members, sets)

    heads_of = copies.where("rows > 1").select("n_shingles", "mark1", "mark2", "first")
    placed = profile.select("doc_id", "n_shingles", "mark1", "mark2") \
        .join(heads_of, ["n_shingles", "mark1", "mark2"], "left") \
        .withColumn("head", F.coalesce("first", "doc_id"))
    return placed.join(classes, F.col("head") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id"))
