"""Mix text sources to target weights, in fixed-length blocks of words.

Every source's documents are laid end to end and cut into blocks. The mix is a
sequence of slots, grouped into output shards; each shard draws how many of its
slots go to each source, in proportion to the targets and without replacement,
so the totals match the targets. A source's slots walk through its blocks in a
pseudorandom order, pass after pass, and fetch the blocks by index.

Everything is DataFrame expressions. A source is laid out in lanes, whose
number grows with its size, so a source with a large share of all rows is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from turnstats.session import cut_lineage, written_table

WORD = r"[^\x20\x09-\x0D]+"
LANE_WORDS = 1 << 15
MAX_LANES = 1 << 12
SLOT_RUN = 1 << 14  # slots made from one row
ROUNDS = 16
ROUNDED_WORDS = 1 << 17  # words of a source whose copies are rounded together, about


def shuffled_index(index: Column, n: Column, key: Column) -> Column:
    """Pseudorandom permutation of 0 .. n-1, chosen by `key`.

    Each round pairs every index with its mirror image about a keyed point and
    swaps the two or not by a keyed bit, which permutes any range exactly.
    """

    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, turn), n) - x, n)
        flip = F.xxhash64(key, turn, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(flip, mirror).otherwise(x)

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), index.cast("long"), swap)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_passes: int = 3
) -> DataFrame:
    """Words that each source should give: `source`, `source_size`, `source_no`, `target`.

    Sources in code-point order, null last, take the weights in turn and share
    `share` of all words in that proportion. No target exceeds `max_passes`
    times its source; the excess goes to the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    ranked = total.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    )
    limit = F.col("source_size") * F.lit(float(max_passes))
    everything = W.partitionBy()
    before = W.orderBy("ratio", "source_no").rowsBetween(W.unboundedPreceding, -1)
    filled = (
        ranked.withColumn("ratio", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    # Sources fill up in order of size per weight. The level at which the rest
    # stay below their limits is the largest one that its own source can take.
    level = F.coalesce(
        F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything), F.max("ratio").over(everything)
    )
    return filled.select(
        "source", "source_size", "source_no", F.least(limit, level * F.col("weight")).alias("target")
    )


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, max_passes: int = 3,
    block_words: int = 64, shard_slots: int = 1 << 14, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The mix, as (documents, spans).

    documents: one row per input row with `doc_id`, `source`, `size` (its
    words), `source_size`, `target` (its source's) and `taken`, the words the
    mix takes from it, repeats counted and never above `max_passes` times its
    size. spans: the mix itself, written once. Each slot of a `shard` holds one
    block of `source_no`, made of one or more spans in order of `position`: the
    `words` words of `doc_id` from number `start` on. Null and empty texts have
    no words and are never taken; a null source is a source of its own.
    The same input and seed give the same mix.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"), words.alias("size"),
        )
    )
    targets = cut_lineage(source_targets(sized, weights, share, max_passes))
    lanes = F.least(F.ceil(F.col("source_size") / LANE_WORDS), F.lit(MAX_LANES))
    placed = sized.join(targets, sized.source.eqNullSafe(targets.source)).select(
        "row", "doc_id", sized.source, "size", "source_size", "source_no", "target",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest(lanes, F.lit(1))).alias("lane"),
    )
    in_lane = W.partitionBy("source_no", "lane").orderBy(F.xxhash64("doc_id"), "doc_id", "size", "row")
    laid = placed.filter("size > 0").withColumn("end", F.sum("size").over(in_lane)).select(
        "row", "doc_id", "source_no", "lane", (F.col("end") - F.col("size")).alias("start"), "end"
    )
    laid = cut_lineage(laid)
    lane_blocks = laid.groupBy("source_no", "lane").agg(F.ceil(F.max("end") / block_words).alias("n"))
    by_lane = W.partitionBy("source_no").orderBy("lane")
    lane_blocks = cut_lineage(
        lane_blocks.withColumn("first", F.sum("n").over(by_lane) - F.col("n"))
        .withColumn("blocks", F.sum("n").over(W.partitionBy("source_no")))
    )

    quotas = targets.join(lane_blocks.groupBy("source_no").agg(F.max("blocks").alias("blocks")), "source_no").select(
        "source_no", "blocks",
        F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long").alias("quota"),
    )
    quotas = quotas.withColumn("until", F.sum("quota").over(W.orderBy("source_no"))).withColumn(
        "slots", F.sum("quota").over(W.partitionBy())
    )
    runs = quotas.filter("quota > 0").withColumn(
        "from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("quota") - 1, F.lit(SLOT_RUN).cast("long")))
    )
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = runs.repartition(spread).withColumn(
        "draw", F.explode(F.sequence("from", F.least(F.col("from") + SLOT_RUN, F.col("quota")) - 1))
    )
    place = shuffled_index(F.col("until") - F.col("quota") + F.col("draw"), F.col("slots"), F.lit(seed))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    slots = draws.select(
        F.floor(place / shard_slots).alias("shard"), F.pmod(place, F.lit(shard_slots)).alias("slot"), "source_no",
        shuffled_index(F.col("draw") % F.col("blocks"), F.col("blocks"), F.hash("source_no", turn, F.lit(seed)))
        .alias("block"),
    )

    blocks = laid.join(lane_blocks, ["source_no", "lane"]).select(
        "row", "doc_id", "source_no", "start", "end", "first",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("b"),
    ).withColumn("from", F.greatest(F.col("start"), F.col("b") * block_words)).select(
        "row", "doc_id", "source_no", (F.col("first") + F.col("b")).alias("block"),
        (F.col("from") - F.col("b") * block_words).alias("position"), (F.col("from") - F.col("start")).alias("start"),
        (F.least(F.col("end"), (F.col("b") + 1) * block_words) - F.col("from")).alias("words"),
    )
    # Spark takes the slots for as few as the runs they come from, and would broadcast them all.
    spans = written_table(
        slots.hint("merge").join(blocks, ["source_no", "block"])
        .select("shard", "slot", "position", "source_no", "block", "row", "doc_id", "start", "words"), "mix"
    )
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    mixed = placed.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return mixed, spans.drop("row")


def repeat_documents(docs: DataFrame, mixed: DataFrame, seed: int = 17, id_col: str = "doc_id") -> DataFrame:
    """The documents, each as often as the mix takes it.

    The words taken over the size, rounded up or down. What rounding adds or
    leaves out is carried on to the next shorter document of the source, so that
    the source's words meet its target however long its documents are.
    """
    one = mixed.filter("taken > 0").groupBy("doc_id").agg(
        F.min("source").alias("source"), F.max("source_size").alias("source_size"),
        F.sum("size").alias("size"), F.sum("taken").alias("taken"),
    )
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("source_size") / ROUNDED_WORDS))
    parts = one.groupBy("source", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id", "taken")), asc=False).alias("held")
    )

    def carry_on(state: Column, doc: Column) -> Column:
        whole = F.floor(doc.taken / doc["size"])
        rest = doc.taken - whole * doc["size"]
        up = ((rest > 0) & ((state.left + rest) * 2 >= doc["size"])).cast("long")
        return F.struct(
            (state.left + rest - up * doc["size"]).alias("left"), F.concat(state.copies, F.array(whole + up)).alias("copies")
        )

    none = F.struct(F.lit(0).cast("long").alias("left"), F.array().cast("array<bigint>").alias("copies"))
    rounded = parts.select("held", F.aggregate("held", none, carry_on).copies.alias("copies"))
    copies = rounded.select(F.explode(F.arrays_zip("held", "copies")).alias("one")).select(
        F.col("one.held.doc_id").alias("_mixed_id"), F.col("one.copies").cast("int").alias("_copies")
    ).filter("_copies > 0")
    return (
        docs.join(copies, docs[id_col] == F.col("_mixed_id"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("_mixed_id", "_copies", "_copy")
    )
