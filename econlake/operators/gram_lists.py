"""Posting lists of byte grams as bitmaps, and substring search by intersecting them.

Every text has a `segment`, the write that brought it, and a `slot` in that. A posting is one 64-bit
word: which of the 64 slots of a `block` hold a `gram`. So a common gram costs a bit per text, its
list is spread over many rows, and lists are intersected by an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_and,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    unhex,
    when,
)

from econlake.operators import lexical
from econlake.operators.joins import (
    prefilter_by_values,
    force_sort_merge_join,
    skew_join,
)
from econlake.operators.ranking import top_n_per_group
from econlake.session import materialize

# The gram of width 0, which every text has, serves patterns that are too short for a trigram.
TRIGRAMS = (0, 3)
# Beyond this many of a pattern's rarest grams, a further list costs more than the candidates that it rules out.
MAX_INTERSECTED_GRAMS = 6

_BLOCK_KEY = ["segment", "block"]
_SLOT_BITS = 6


def catalog_texts(indicators: DataFrame) -> DataFrame:
    """The name and the description of each indicator, as the texts of an item."""
    fields = explode(array("indicator_name", "description"))
    return indicators.select(
        col("indicator_code").alias("item_id"), fields.alias("text")
    )


def chunk_texts(chunks: DataFrame) -> DataFrame:
    """The texts of each chunk that has an id."""
    return chunks.filter(col("chunk_id") != "").select(
        col("chunk_id").alias("item_id"), "text"
    )


def distinct_texts(texts: DataFrame) -> DataFrame:
    """Each text of each `item_id` once, in lower case, with a `digest` of the original, which is empty for null."""
    digest = coalesce(unhex(sha2("text", 256)), lit(b""))
    named = texts.filter(isnotnull("item_id")).select("item_id", "text").distinct()
    return named.select("item_id", digest.alias("digest"), lower("text").alias("text"))


def detect_changes(given: DataFrame, stored: DataFrame) -> DataFrame:
    """The `change` of each item whose set of texts differs: 'inserted', 'edited' or 'deleted'."""
    now = given.select("item_id", "digest", lit(True).alias("now"))
    before = stored.select("item_id", "digest", lit(True).alias("before"))
    differs = (isnull("now") | isnull("before")) & (length("digest") > 0)
    change = when(count("before") == 0, "inserted").when(count("now") == 0, "deleted")
    compared = now.join(before, ["item_id", "digest"], "full").groupBy("item_id")
    return compared.agg(change.when(bool_or(differs), "edited").alias("change")).dropna(
        subset="change"
    )


def postings(
    texts: DataFrame, widths: Sequence[int], tasks: int | None = None
) -> DataFrame:
    """The `bits` of each gram and block. A block's texts lie together, so they are merged before the shuffle.

    Given a number of `tasks`, whole blocks of texts are dealt to them first, and no posting is shuffled.
    """
    placed = texts.dropna(subset="text").select(
        "segment", _block(), _bit_mask(col("slot")).alias("bit"), "text"
    )
    placed = placed.repartitionByRange(tasks, *_BLOCK_KEY) if tasks else placed
    return (
        lexical.text_grams(placed, widths)
        .groupBy("gram", *_BLOCK_KEY)
        .agg(bit_or("bit").alias("bits"))
    )


def filter_referenced_postings(lists: DataFrame, texts: DataFrame) -> DataFrame:
    """The postings of the blocks that one of the texts lies in."""
    return lists.join(texts.select("segment", _block()), _BLOCK_KEY, "left_semi")


def holders(wanted: DataFrame, lists: DataFrame, texts: DataFrame) -> DataFrame:
    """Each `item_id` with each wanted `gram` that one of its texts holds."""
    offsets = F.filter(sequence(lit(0), lit(2**_SLOT_BITS - 1)), _is_bit_set)
    slots = _filter_by_grams(lists, wanted).withColumn("offset", explode(offsets))
    slots = slots.select(
        "gram",
        "segment",
        (shiftleft("block", _SLOT_BITS) + col("offset")).alias("slot"),
    )
    return (
        force_sort_merge_join(slots)
        .join(texts, ["segment", "slot"])
        .select("item_id", "gram")
    )


def matches(
    patterns: DataFrame, lists: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Every pair of a distinct lower-case `pattern` and an `item_id` with a text that contains it.

    Only the texts that are on the lists of all a pattern's rarest grams are checked against it.
    """
    wanted = materialize(
        lexical.pattern_grams(patterns.select("pattern").distinct(), widths),
        "pattern-grams",
    )
    lists = materialize(_filter_by_grams(lists, wanted), "posting-lists")
    lengths = lists.groupBy("gram").agg(F.sum(bit_count("bits")).alias("texts"))
    counted = skew_join(wanted.drop("pattern").distinct(), lengths, ["gram"], "left")
    whole = Window.partitionBy("pattern_id")
    rarest = (
        top_n_per_group(
            counted,
            ["pattern_id"],
            [asc_nulls_first("texts"), "gram"],
            MAX_INTERSECTED_GRAMS,
        )
        .withColumns(
            {"needed": count("*").over(whole), "present": count("texts").over(whole)}
        )
        .filter("present = needed")
    )
    spelled = (
        wanted.dropna(subset="pattern")
        .drop("gram")
        .withColumn("regex", lexical.wildcard_to_regex("pattern"))
    )
    candidates = (
        rarest.join(lists, "gram")
        .groupBy("pattern_id", "needed", *_BLOCK_KEY)
        .agg(bit_and("bits").alias("bits"), count("*").alias("lists"))
        .filter("lists = needed AND bits != 0")
        .join(spelled, "pattern_id")
    )
    # Written out, few candidates are seen to be few, and travel to the texts.
    found = materialize(candidates, "text-candidates").join(
        texts.select("*", _block()), _BLOCK_KEY
    )
    contained = when(_is_bit_set(col("slot")), lexical.contains_pattern("text"))
    return found.filter(contained).select("pattern", "item_id").distinct()


def _filter_by_grams(lists: DataFrame, wanted: DataFrame) -> DataFrame:
    return prefilter_by_values(lists, wanted, "gram").join(wanted, "gram", "left_semi")


def _block() -> Column:
    return shiftright("slot", _SLOT_BITS).alias("block")


def _bit_mask(slot: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), (slot % 2**_SLOT_BITS).cast("int")
    )


def _is_bit_set(slot: Column) -> Column:
    return col("bits").bitwiseAND(_bit_mask(slot)) != 0
