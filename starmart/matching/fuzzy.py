"""Fuzzy matching that tolerates case, whitespace, Unicode form, typos and small duration differences.

Blocking avoids comparing all pairs of titles within an artist. Each catalogue title is split into `max_edits + 1`
segments, so any title within that edit distance contains one segment unchanged and near its original position
(Li et al., "Pass-Join", 2011). Candidates come from an equi-join on artist, segment and duration band, with no false
negatives.

A segment shared by many titles, such as numbered takes or episodes, is not selective. Those titles and their plays
are instead joined on deletion variants, formed by deleting up to `max_edits` characters (Bocek et al., "FastSS",
2007). This also has no false negatives and pairs only near-identical titles.

Most plays have an exact title match, which always ranks first, so the fuzzy search runs only on the remaining plays.
"""

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from starmart.functions.text import normalised
from starmart.operators.facts import to_song_lookup
from starmart.operators.frames import all_not_null
from starmart.operators.plays import plays
from starmart.operators.skew import USUAL_FAN_OUT
from starmart.sources.scratch import materialize

PLAY_MATCH_COLUMNS = ["artist", "song", "length"]


def _duration_band(seconds: Column, max_seconds: float) -> Column:
    return floor(seconds / (4 * max_seconds + 1))


def _explode_duration_bands(catalog: DataFrame, max_seconds: float) -> DataFrame:
    """Explode each catalogue row into one row per `band` that could contain a length within its duration tolerance."""
    tolerance = max_seconds + 0.25
    bands = (
        _duration_band(col("duration") + offset, max_seconds)
        for offset in (-tolerance, tolerance)
    )
    return catalog.withColumn("band", explode(array_distinct(array(*bands))))


def _segment(
    text: Column,
    title_length: Column,
    index: Column,
    num_segments: int,
    shift: Column | int = 0,
) -> Column:
    """Return the substring of `text` at segment `index` of a title of `title_length` characters, offset by `shift`."""
    start = floor(title_length * index / num_segments).cast("int")
    end = floor(title_length * (index + 1) / num_segments).cast("int")
    return substring(text, start + shift + 1, end - start)


def _build_segment_probes(max_edits: int) -> Column:
    """Build the combinations of length difference, segment index and shift to probe for an unchanged segment.

    At least one unchanged segment has at most `index` edits before it and at most `max_edits - index` after it.
    """
    deltas = range(-max_edits, max_edits + 1)
    return array(
        *(
            struct(
                lit(length_diff).alias("longer"),
                lit(index).alias("number"),
                lit(shift).alias("shift"),
            )
            for length_diff in deltas
            for index in range(max_edits + 1)
            for shift in deltas
            if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
        )
    )


def _find_hot_signatures(catalog_index: DataFrame, max_edits: int) -> DataFrame:
    """Find signatures shared by so many titles that generating deletion variants is cheaper than joining them all."""
    estimated_variants = F.pow(F.max(length("title")), max_edits) / factorial(max_edits)
    is_hot = count_distinct("title") > greatest(estimated_variants, lit(USUAL_FAN_OUT))
    flagged = catalog_index.groupBy("signature").agg(is_hot.alias("is_crowded"))
    return materialize(flagged.filter("is_crowded").select("signature"), "crowded")


def _refine_hot_signatures(
    df: DataFrame, text_col: str, hot_signatures: DataFrame, max_edits: int
) -> DataFrame:
    """Replace each row's hot signatures with one signature per deletion variant of `text_col`."""
    variant, delete_pos = col("rest"), col("cut")
    variants = (
        df.join(hot_signatures, "signature", "left_semi").drop("signature").distinct()
    )
    variants = variants.withColumns({"rest": col(text_col), "cut": lit(0)})
    for _ in range(max_edits):
        # Deletions are applied left to right; deleting past the last character is a no-op.
        variants = variants.withColumn(
            "cut", explode(sequence(delete_pos, length(variant)))
        )
        variants = variants.withColumn(
            "rest", concat(left(variant, delete_pos), substr(variant, delete_pos + 2))
        )
    refined = variants.withColumn(
        "signature", xxhash64("name", "band", variant)
    ).select(*df.columns)
    return df.join(hot_signatures, "signature", "left_anti").unionByName(refined)


def _filter_to_indexed_signatures(
    plays_df: DataFrame, probes: DataFrame, catalog_index: DataFrame
) -> DataFrame:
    """Return one row per play and `signature` found in the catalogue index.

    The many probes that miss are shuffled only as two hashes. Plays whose hashes collide also receive each other's
    signatures, which drops no candidates.
    """
    play_hash = xxhash64(*plays_df.columns).alias("play")
    hits = probes.select(play_hash, "signature").join(
        catalog_index.select("signature"), "signature", "left_semi"
    )
    signatures_per_play = hits.groupBy("play").agg(
        collect_set("signature").alias("signatures")
    )
    plays_with_hits = plays_df.select("*", play_hash).join(signatures_per_play, "play")
    return plays_with_hits.select(
        *plays_df.columns, explode("signatures").alias("signature")
    )


def candidates(
    plays_df: DataFrame, catalog: DataFrame, max_edits: int, max_seconds: float
) -> DataFrame:
    """Generate candidate pairs of plays (`name`, `text`, `length`) and catalogue rows (`name`, `title`, `duration`).

    Every pair within both `max_edits` and `max_seconds` appears at least once.
    """
    num_segments = max_edits + 1
    segment_index = col("number")

    def build_signature(
        text_col: str, title_length: Column, shift: Column | int = 0
    ) -> Column:
        segment = _segment(
            col(text_col), title_length, segment_index, num_segments, shift
        )
        return xxhash64("name", "band", title_length, segment_index, segment).alias(
            "signature"
        )

    catalog_index = (
        _explode_duration_bands(catalog, max_seconds)
        .withColumn("number", explode(sequence(lit(0), lit(max_edits))))
        .select(*catalog.columns, "band", build_signature("title", length("title")))
    )
    banded_plays = plays_df.withColumn(
        "band", _duration_band(col("length"), max_seconds)
    )
    all_probes = banded_plays.select(
        "*", inline(_build_segment_probes(max_edits))
    ).select(
        *banded_plays.columns,
        build_signature("text", length("text") - col("longer"), col("shift"))
    )
    probes = _filter_to_indexed_signatures(banded_plays, all_probes, catalog_index)
    hot_signatures = _find_hot_signatures(catalog_index, max_edits)
    if not hot_signatures.isEmpty():
        probes = _refine_hot_signatures(probes, "text", hot_signatures, max_edits)
        catalog_index = _refine_hot_signatures(
            catalog_index, "title", hot_signatures, max_edits
        )
    return probes.join(catalog_index, ["signature", "name", "band"]).drop(
        "signature", "band"
    )


def fuzzy_match(
    events: DataFrame, records: DataFrame, max_edits: int = 2, max_seconds: float = 2.0
) -> DataFrame:
    """Match each distinct played artist, title and length to that artist's closest song, or nulls if none qualifies.

    Candidates are ranked by edit distance between normalised titles, then duration difference, then smallest song id.
    """
    normalised_cols = {
        "name": normalised(col("artist")),
        "text": normalised(col("song")),
    }
    plays_df = (
        plays(events, *PLAY_MATCH_COLUMNS)
        .select(*PLAY_MATCH_COLUMNS)
        .distinct()
        .withColumns(normalised_cols)
    )
    catalog = (
        to_song_lookup(records)
        .filter(all_not_null("song_id", *PLAY_MATCH_COLUMNS))
        .withColumns(normalised_cols)
        .groupBy("name", col("text").alias("title"), col("length").alias("duration"))
        .agg(F.min("song_id").alias("song_id"))
    )
    catalog = materialize(catalog, "catalog")
    duration_diff = F.abs(col("duration") - col("length"))

    def select_best_match(edit_distance: Column) -> Column:
        sort_key = struct(
            edit_distance.alias("title_distance"),
            duration_diff.alias("apart"),
            "song_id",
        )
        return F.min(when(duration_diff <= max_seconds, sort_key)).alias("best")

    titles = _explode_duration_bands(catalog, max_seconds).withColumnRenamed(
        "title", "text"
    )
    exact_results = materialize(
        plays_df.withColumn("band", _duration_band(col("length"), max_seconds))
        .join(titles, ["name", "text", "band"], "left")
        .groupBy("name", "text", "band", *PLAY_MATCH_COLUMNS)
        .agg(select_best_match(lit(0)))
        .drop("band"),
        "played",
    )
    unmatched = exact_results.filter(~all_not_null("best")).drop("best")
    fuzzy_matches = (
        candidates(unmatched, catalog, max_edits, max_seconds)
        .filter(duration_diff <= max_seconds)
        .withColumn("title_distance", levenshtein("text", "title", max_edits))
        .filter(col("title_distance") >= 0)
        .groupBy(*PLAY_MATCH_COLUMNS)
        .agg(select_best_match(col("title_distance")))
    )
    results = exact_results.filter(all_not_null("best")).unionByName(
        unmatched.join(fuzzy_matches, PLAY_MATCH_COLUMNS, "left")
    )
    return results.select(*PLAY_MATCH_COLUMNS, "best.song_id", "best.title_distance")
