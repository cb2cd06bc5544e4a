"""Map city name variants to a canonical name so that their deals aggregate together.

No reference list is needed: the canonical name is the most frequent properly cased spelling.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    overlay,
    posexplode,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from leadledger.functions.numbers import as_double
from leadledger.functions.text import equals_ignoring_case, strip
from leadledger.measures import revenue, row_count
from leadledger.operators.checkpoints import materialize
from leadledger.operators.components import find_component_roots
from leadledger.operators.joins import left_join_lookup, with_group_aggregates
from leadledger.schema import UNKNOWN

# Maps accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}

_POSTCODE_PATTERN = r"\b(?:[A-Z]{1,2}-)?\d{4,6}\b"
_HOUSE_NUMBER_PATTERN = r"\d+(?:\p{L}(?!\p{L}))?"


def city_variants(
    deals: DataFrame, min_ratio: float = 3.0, min_similarity: float = 0.83
) -> DataFrame:
    """Map each ``city`` value to its canonical ``merged_city`` and the ``rule`` that matched.

    - ``address``: the city is the address part that occurs most often as a standalone value,
      falling back to the first part without a house number.
    - ``spelling``: the names match ignoring case, accents, spaces and punctuation.
    - ``typo``: the names differ by one deletion, insertion or adjacent transposition, and the
      correction is at least ``min_ratio`` times as frequent. Substitutions and edits to a word's
      first letter are excluded because neighbouring towns often differ that way. Similarity to the
      correction must be at least ``min_similarity``, as distinct short names often differ by one
      letter.
    - ``unknown``: the value contains no place name.
    - ``kept``: the value is already the canonical name.
    """
    city_totals = materialize(
        deals.groupBy(col("city_clean").alias("city")).agg(
            row_count("deals"), revenue()
        )
    )
    normalised_cities = materialize(
        city_totals.join(_extract_places_from_addresses(city_totals), "city", "left")
        .withColumn("place", coalesce("place", "city"))
        .withColumn("words", _normalise_place_name(col("place")))
        .withColumn("letters", _remove_spaces(col("words")))
    )
    sort_key = _spelling_sort_key()
    names = materialize(
        normalised_cities.filter(~_is_empty_or_unknown())
        .groupBy("letters")
        .agg(
            F.sum("deals").alias("uses"),
            min_by("place", sort_key).alias("name"),
            min_by("words", sort_key).alias("words"),
        )
    )
    rule = (
        when(isnull("name"), "unknown")
        .when(isnotnull("intended"), "typo")
        .when(col("place") != col("city"), "address")
        .when(col("name") != col("city"), "spelling")
        .otherwise("kept")
    )
    corrections = _find_typo_corrections(names, min_ratio, min_similarity)
    name_lookup = names.select("letters", "name").join(corrections, "letters", "left")
    return left_join_lookup(normalised_cities, name_lookup, "letters").select(
        "city",
        coalesce("intended", "name", lit(UNKNOWN)).alias("merged_city"),
        rule.alias("rule"),
        "deals",
        as_double("revenue"),
    )


def _spelling_sort_key() -> Column:
    """Build a sort key that prefers mixed case, then higher frequency, then separated words."""
    place = col("place")
    is_single_case = ~(place.rlike(r"\p{Lu}") & place.rlike(r"\p{Ll}"))
    return struct(is_single_case, -col("deals"), -length("words"), length(place), place)


def _find_typo_corrections(
    names: DataFrame, min_ratio: float, min_similarity: float
) -> DataFrame:
    """Return the ``intended`` name for each misspelled ``letters`` value.

    Names one edit apart share a variant with at most one letter deleted, which serves as a blocking
    key. Each name is compared only with the most frequent name per block, avoiding a pairwise join.
    """
    # Negate counts so the most frequent name sorts first. Variants carry only the compact key.
    negated_count = (-col("uses")).alias("rarity")
    key = struct(negated_count, xxhash64("letters").alias("hash"))
    nodes = names.select(
        key.alias("key"), struct(negated_count, "letters", "name").alias("node")
    )
    eligible_key = when(1 - 1 / length("letters") >= min_similarity, key)
    variants = names.select(
        key.alias("key"),
        eligible_key.alias("offer"),
        explode(_deletion_variant_hashes()).alias("form"),
    )
    candidates = (
        with_group_aggregates(
            variants, ["form"], {"best_key": F.min("offer")}, min_size=2
        )
        .filter(col("best_key.rarity") <= col("key.rarity") * min_ratio)
        .select("key", "best_key")
        .distinct()
    )
    typo_matches = (
        candidates.join(nodes, "key")
        .join(nodes.toDF("best_key", "best"), "best_key")
        .filter(_is_one_edit_apart(col("node.letters"), col("best.letters")))
    )
    edges = typo_matches.groupBy("node").agg(F.min("best").alias("best"))
    roots = find_component_roots(edges, "node", "best")
    return roots.selectExpr("node.letters", "root.name AS intended")


def _deletion_variant_hashes() -> Column:
    """Hash ``letters`` and its single-deletion variants, never deleting a word's first letter."""
    words = col("words")
    deletable_positions = F.filter(
        sequence(lit(1), length(words)),
        lambda pos: (pos > 1) & (substring(words, pos - 1, 1) != " "),
    )
    variant_hashes = transform(
        deletable_positions,
        lambda pos: xxhash64(_remove_spaces(overlay(words, lit(""), pos, 1))),
    )
    return array_distinct(array_append(variant_hashes, xxhash64("letters")))


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check if names sharing a deletion variant differ by an insertion, deletion or transposition."""
    left_chars = split(left, "")
    right_chars = split(right, "")
    mismatches = array_remove(
        zip_with(left_chars, right_chars, lambda a, b: a != b), False
    )
    is_transposition = (size(mismatches) == 2) & (
        sort_array(left_chars) == sort_array(right_chars)
    )
    return (length(left) != length(right)) | is_transposition


def _extract_places_from_addresses(city_totals: DataFrame) -> DataFrame:
    """Extract the ``place``, if any, from each ``city`` value containing separators or digits."""
    is_address = col("city").rlike(r"[,;\n\d]")
    standalone_counts = (
        city_totals.filter(~is_address)
        .groupBy(_remove_spaces(_normalise_place_name(col("city"))).alias("letters"))
        .agg(F.sum("deals").alias("uses"))
    )
    # Postcodes and house numbers become delimiters. A trailing 0 marks the part as a street.
    delimited = regexp_replace(
        regexp_replace("city", _POSTCODE_PATTERN, ","), _HOUSE_NUMBER_PATTERN, "0,"
    )
    address_parts = (
        city_totals.filter(is_address)
        .select("city", posexplode(split(delimited, r"[,;\n]")).alias("number", "part"))
        .withColumn("is_street", col("part").endswith("0"))
        .withColumn("place", strip(rtrim("part", lit("0"))))
        .withColumn("letters", _remove_spaces(_normalise_place_name(col("place"))))
        .filter(~_is_empty_or_unknown())
    )
    sort_key = struct(-coalesce("uses", lit(0)), "is_street", "number")
    return (
        left_join_lookup(address_parts, standalone_counts, "letters")
        .filter("uses IS NOT NULL OR NOT is_street")
        .groupBy("city")
        .agg(min_by("place", sort_key).alias("place"))
    )


def _normalise_place_name(place: Column) -> Column:
    """Lowercase a place name, remove accents and separate its words with single spaces."""
    folded = translate(
        lower(place),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    transliterated = replace(regexp_replace(folded, r"\p{M}", ""), lit("ß"), lit("ss"))
    return trim(regexp_replace(transliterated, r"[^\p{L}\p{N}]+", " "))


def _remove_spaces(words: Column) -> Column:
    return replace(words, lit(" "))


def _is_empty_or_unknown() -> Column:
    return (col("letters") == "") | equals_ignoring_case("letters", UNKNOWN)
