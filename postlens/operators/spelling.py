"""Pairs of terms that are spelled almost alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spelling_variants(terms: DataFrame) -> DataFrame:
    """Pairs of different terms of ``terms`` (term, n) that one inserted, deleted or replaced character turns into each other.

    word is the term with more occurrences, the first by name among equals; variant the other.
    Terms aren't compared with each other. Two that differ in one replaced character are equal
    without the character at that place, and one with a character more equals the other without
    it. So equal hashes of such neighbours give all pairs; the distance itself then decides.
    """
    n = F.length("term")
    # A hash for each place instead of the shortened terms, which for a very long one would be its square.
    without = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(i.alias("place"), F.xxhash64(F.substring("term", F.lit(1), i - 1), F.substring("term", i + 1, n)).alias("rest")),
    )
    shorter = terms.where(n > 0).select("term", "n", F.explode(without).alias("s")).select("term", "n", "s.*")
    # The same two-part hash of a whole term, cut at the same place.
    cut = F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.struct(i.alias("place"), F.xxhash64(F.substring("term", F.lit(1), i - 1), F.substring("term", i, n)).alias("rest")))
    whole = terms.select("term", "n", F.explode(cut).alias("s")).select("term", "n", "s.*")

    other = lambda df: df.select(F.col("term").alias("term_2"), F.col("n").alias("n_2"), "place", "rest")
    replaced = shorter.join(other(shorter), ["place", "rest"]).where("term < term_2")
    longer = shorter.join(other(whole), ["place", "rest"])
    columns = ["term", "n", "term_2", "n_2"]
    pairs = replaced.select(*columns).union(longer.select(*columns)).where(F.levenshtein("term", "term_2") == 1).distinct()
    first = (F.col("n") > F.col("n_2")) | ((F.col("n") == F.col("n_2")) & (F.col("term") < F.col("term_2")))
    pick = lambda a, b, name: F.when(first, F.col(a)).otherwise(F.col(b)).alias(name)
    return pairs.select(pick("term", "term_2", "word"), pick("term_2", "term", "variant"), pick("n", "n_2", "n_word"), pick("n_2", "n", "n_variant")).distinct()
