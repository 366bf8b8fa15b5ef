"""Words that are spelt almost alike, found by a deletion index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _shortened(word: Column) -> Column:
    """All texts that ``word`` becomes when one character is deleted."""
    places = F.slice(F.sequence(F.lit(0), F.length(word)), 2, F.length(word))
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def spelling_neighbours(words: DataFrame) -> DataFrame:
    """``title``, ``neighbour`` and ``distance`` of all titles at most two edits apart.

    An edit inserts, deletes or replaces one character.  ``words`` has distinct
    non-NULL ``title``.  Two titles within two edits become equal when up to two
    characters are deleted from each, so only titles that share such a remnant
    are compared.  Remnants are compared by hash; the distance itself is exact.
    """
    once = F.array_distinct(_shortened(F.col("title")))
    twice = F.flatten(F.transform(once, _shortened))
    remnants = F.array_distinct(F.transform(F.concat(F.array("title"), once, twice), lambda r: F.xxhash64(r)))
    index = words.select("title", F.explode(remnants).alias("remnant"))
    other = index.select(F.col("title").alias("neighbour"), "remnant")
    pairs = index.join(other, "remnant").where("title < neighbour").select("title", "neighbour").distinct()
    near = pairs.withColumn("distance", F.levenshtein("title", "neighbour", EDITS)).where("distance > 0")
    both = F.array(F.struct("title", "neighbour", "distance"),
                   F.struct(F.col("neighbour").alias("title"), F.col("title").alias("neighbour"), "distance"))
    return near.select(F.inline(both))
