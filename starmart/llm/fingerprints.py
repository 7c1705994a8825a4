"""Threshold-scaled sketches of documents (FracMinHash; Irber et al., 2022), in built-in functions only.

A sketch is the ascending array of every distinct shingle hash in the lowest `1 / scale` of the hash range. It grows
with its text, and two texts keep a shingle they share either both or neither. So a paragraph can be found inside a
book, which sketches of a fixed size cannot do, and the union of sketches is exactly the sketch of all their shingles.
Only sketches of the same width and scale can be compared; `downscale` brings one to a larger scale.

A text so short that none of its hashes is that low keeps its smallest one. Otherwise all such texts would share the
empty fingerprint and pass for copies of each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    zeroifnull,
)

from starmart.llm.columns import let, shingle_hashes, words
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

SHINGLE_WORDS = 5
SCALE = 8


def downsample_hashes(hashes: Column | str, scale: int) -> Column:
    """The signed 64-bit hashes that lie in the lowest `1 / scale` of their range, or else the smallest of all."""
    if scale < 1:
        raise ValueError("scale must be at least 1")

    def lowest(values: Column) -> Column:
        limit = greatest(array_min(values), lit(2**64 // scale - 2**63 - 1))
        return let(
            limit, lambda highest: F.filter(values, lambda value: value <= highest)
        )

    return let(hashes, lowest)


def sketch(
    text: Column | str, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text's lower-cased shingles of `width` words; a shorter text is a single shingle.

    Only a null or wordless text has an empty sketch.
    """
    shingles = let(
        words(lower(text)), lambda all_words: shingle_hashes(all_words, width)
    )
    return sort_array(array_distinct(downsample_hashes(shingles, scale)))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def merge(left: Column | str, right: Column | str, scale: int = SCALE) -> Column:
    """The sketch of the shingles of both, which were sketched at this `scale`."""
    return sort_array(downsample_hashes(array_union(left, right), scale))


def _overlap_ratio(left: Column | str, right: Column | str, whole: Column) -> Column:
    both_empty = (size(left) + size(right) == 0).cast("double")
    return coalesce(try_divide(size(array_intersect(left, right)), whole), both_empty)


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the first text's shingles that the second has. An empty sketch is only in an empty one.

    To be found in a much longer text, the first needs several times `scale` shingles.
    """
    return _overlap_ratio(part, whole, size(part))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """The estimated Jaccard similarity of two texts' shingles; 1 if both sketches are empty."""
    return _overlap_ratio(left, right, size(array_union(left, right)))


def with_fingerprints(
    documents: DataFrame,
    text: str = "text",
    scale: int = SCALE,
    width: int = SHINGLE_WORDS,
    prefix: str = "",
) -> DataFrame:
    """Add `<prefix>sketch` and its text form `<prefix>fingerprint`, in place of any columns of those names.

    Nothing is shuffled. Equal texts get equal values, repeated rows stay repeated, and an empty table stays empty.
    """
    sketched = documents.withColumn(f"{prefix}sketch", sketch(text, scale, width))
    return sketched.withColumn(f"{prefix}fingerprint", sketch_to_hex(f"{prefix}sketch"))


def merge_sketches(sketched: DataFrame, column: str = "sketch") -> DataFrame:
    """The sketch of a whole corpus, as one row per `hash` since it grows with the corpus."""
    return sketched.select(explode(column).alias("hash")).distinct()


def containment_in_corpus(
    sketched: DataFrame,
    corpus: DataFrame,
    doc_id: str = "doc_id",
    column: str = "sketch",
) -> DataFrame:
    """Per `doc_id`, its `n_hashes` and their `containment` in a corpus sketch from `merge_all`; 0 without hashes.

    The hashes of rows with the same id, or with none, are counted together.
    """
    hashes = sketched.select(
        col(doc_id).alias("doc_id"), explode_outer(column).alias("hash")
    )
    known = materialize(corpus.select("hash", lit(1.0).alias("known")), "corpus-sketch")
    matched = lookup_join(materialize(hashes, "hashes"), known, ["hash"]).groupBy(
        "doc_id"
    )
    return matched.agg(
        count("hash").alias("n_hashes"), avg(zeroifnull("known")).alias("containment")
    )
