"""Mix sources to target weights, in DataFrame operations only.

Each source's documents form one stream of words in a hashed order, as often as
the source may repeat. The stream is cut into blocks. A splitting tree shares each
source's quota of blocks among the output shards, which then draw that many
blocks of the source without replacement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from paxdemand.llm.shared import WORD, staged

#: Documents of a source are summed up in so many slices of the hashed order.
SLICES = 1024
#: A document's share of the mix: words from ``first`` on, in one shard.
PIECE = "struct<copy:int,first:bigint,words:bigint,shard:int>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, have the given weights in turn and share ``share`` times all words; a
    source gives at most ``repeats`` times its size, and what it can't give is
    shared by the others by weight. Returns ``source``, ``source_no``,
    ``source_size`` and ``target``.
    """
    everything = W.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), F.col("source_no") % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(repeats))
    )
    # Sources reach their limit in this order; before each, the rest share what is left.
    filling = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    level = sources.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
    return level.select(
        "source", "source_no", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")
    )


def deal_blocks(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Draw each source's quota of blocks for ``2 ** depth`` shards.

    ``quotas`` has ``source_no``, ``quota`` and ``blocks``, how many there are to
    draw from. Each node of the tree passes a random half of its quota to its left
    child and the rest to its right one, which is a multivariate hypergeometric draw
    over the sources. Returns ``source_no``, ``block``, ``rank`` (from 1 within the
    source) and ``shard``; no block comes twice. All nodes of a level are split
    at once, so many sources cost no more than as many blocks.
    """
    dealt = quotas.where("quota > 0").select("source_no", F.explode(F.sequence(F.lit(1).cast("long"), "quota")).alias("rank"), F.lit(0).alias("shard"))
    for level in range(depth):
        node = W.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source_no", "rank"), "source_no", "rank"))
        right = (place > F.floor(F.count("*").over(node) / 2)).cast("int")
        dealt = dealt.select("source_no", "rank", (F.col("shard") * 2 + right).alias("shard"))
    permuted = W.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = quotas.where("quota > 0").select("source_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return blocks.withColumn("rank", F.row_number().over(permuted).cast("long")).join(dealt, ["source_no", "rank"])


def _quotas(targets: DataFrame, repeats: int, blocks: int) -> DataFrame:
    """How each source's stream is cut: ``goal`` words, ``stream`` words in all, ``length`` of a block, ``blocks`` and ``quota``.

    A source's share of the ``blocks`` follows its goal; small sources have 32 all the same.
    """
    goal = F.round("target").cast("long")
    shares = targets.select("source_no", goal.alias("goal"), (F.col("source_size") * repeats).alias("stream"), F.sum(goal).over(W.partitionBy()).alias("all"))
    length = F.greatest(F.lit(1), F.ceil(F.least(F.col("all") / blocks, F.col("goal") / 32)))
    cut = shares.withColumn("length", length).withColumn("blocks", F.ceil(F.col("stream") / F.col("length")))
    # One block more than the goal needs, as the stream's last block may be short.
    return cut.withColumn("quota", F.when(F.col("goal") > 0, F.least("blocks", F.ceil(F.col("goal") / F.col("length")) + 1)).otherwise(0)).drop("all")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    blocks: int = 4096,
    depth: int = 6,
    seed: int = 17,
) -> DataFrame:
    """Choose the words that the mix takes from each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row for each row: ``doc_id``, ``size``, ``source``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``pieces``
    (see ``PIECE``; from 0 to ``repeats`` times the document, cut where a block
    ends). Repeated rows, equal or missing ids are rows of their own. Documents
    without words, as null texts are, have no pieces. Taken words of a source add up
    to its target, rounded. ``blocks`` is about the number of blocks in the mix.
    Equal input and seed give an equal mix, but for which of two equal rows a piece
    is from. An empty table gives an empty result.
    """
    sizes = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id")).alias("at"),
        ),
        "word-counts",
    )
    slice_no = F.shiftrightunsigned("at", 64 - (SLICES.bit_length() - 1))
    targets = staged(source_targets(sizes, weights, share, repeats), "source-targets")
    numbered = sizes.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).select("row", "doc_id", "source", "size", "at", "source_no", "source_size", "target", slice_no.alias("slice"))
    before_slice = W.partitionBy("source_no").orderBy("slice")
    slices = numbered.groupBy("source_no", "slice").agg(F.sum("size").alias("n"))
    slices = slices.select("source_no", "slice", (F.sum("n").over(before_slice) - F.col("n")).alias("base"))
    in_slice = W.partitionBy("source_no", "slice").orderBy("at", "doc_id", "size", "row").rowsBetween(W.unboundedPreceding, 0)
    placed = staged(
        numbered.withColumn("start", F.sum("size").over(in_slice) - F.col("size"))
        .join(slices, ["source_no", "slice"])
        .select("row", "doc_id", "size", "source", "source_no", "source_size", "target", (F.col("start") + F.col("base")).alias("start")),
        "word-places",
    )

    quotas = staged(_quotas(targets, repeats, blocks), "quotas")
    first = F.col("block") * F.col("length")
    whole = F.least("length", F.col("stream") - first)
    so_far = W.partitionBy("source_no").orderBy("rank").rowsBetween(W.unboundedPreceding, 0)
    dealt = deal_blocks(quotas.select("source_no", "quota", "blocks"), depth, seed).join(quotas.drop("blocks", "quota"), "source_no")
    dealt = dealt.withColumn("words", F.least(whole, F.col("goal") - (F.sum(whole).over(so_far) - whole))).where("words > 0")
    drawn = dealt.select("source_no", "block", "shard", first.alias("from"), (first + F.col("words")).alias("to"))

    copies = placed.where("size > 0").join(quotas.select("source_no", "length"), "source_no").select(
        "row", "source_no", "size", "length", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda c: c * F.col("source_size") + F.col("start"))).alias("copy", "at")
    )
    touched = F.sequence(F.floor(F.col("at") / F.col("length")), F.floor((F.col("at") + F.col("size") - 1) / F.col("length")))
    begin, end = F.greatest("at", "from"), F.least(F.col("at") + F.col("size"), F.col("to"))
    piece = F.struct("copy", (begin - F.col("at")).alias("first"), (end - begin).alias("words"), "shard").cast(PIECE)
    pieces = (
        copies.withColumn("block", F.explode(touched)).join(drawn, ["source_no", "block"]).where(end > begin)
        .groupBy("row").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    return placed.join(pieces, "row", "left").select(
        "doc_id", "size", "source", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"),
        F.coalesce("pieces", F.array().cast(f"array<{PIECE}>")).alias("pieces"),
    )


def words_between(text: Column, first: Column, words: Column) -> Column:
    """A text from the end of its ``first``-th word to that of its ``words``-th word after it, as it stands."""
    marked = F.regexp_replace(F.translate(text, "\x01", "\x02"), f"({WORD})", "$1\x01")

    def end(n: Column) -> Column:
        return F.when(n == 0, 0).otherwise(F.length(F.call_function("substring_index", marked, F.lit("\x01"), n)) - n + 1)

    return F.substr(text, end(first) + 1, end(first + words) - end(first))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each piece, in shards and shuffled within them.

    A document whose words are all taken stays as it is. Where a block ends, it is
    cut after a word, and ``text`` and ``n_chars`` follow. Other columns pass
    through; rows without doc_id take part too, and repeated rows do so each.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    mix = mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source"))
    pieces = mix.select(F.col("doc_id").alias("row"), "size", F.explode("pieces").alias("piece"))
    cut = F.col("piece.words") < F.col("size")
    text = F.col("doc.text")
    part = F.when(cut, words_between(text, F.col("piece.first").cast("int"), F.col("piece.words").cast("int"))).otherwise(text)
    changed = {"text": F.col("part")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("part")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    mixed = rows.join(pieces, "row").withColumn("part", part)
    place = F.xxhash64("piece.copy", "piece.first", "row")
    mixed = mixed.repartition("piece.shard").sortWithinPartitions("piece.shard", place)
    return mixed.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the whole ``documents`` table, and the shards that they go to."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    shards = F.array_join(F.transform("pieces", lambda p: p["shard"].cast("string")), ",")
    return mix.select("doc_id", "size", "source_size", "target", "taken", shards.alias("shards"))
