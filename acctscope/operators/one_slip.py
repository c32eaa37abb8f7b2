"""Find texts that differ by one character inserted, deleted or replaced.

Every text also stands for its forms with one character left out. Two texts
one slip apart share exactly one form: the shorter text itself, or what both
are without the replaced character. Joining on hashes of these forms finds all
pairs without comparing every text with every other. Other pairs that share a
form, such as swapped neighbours, are removed by an exact comparison.

A text has as many forms as characters, so the forms carry a hash of their text
and not the text itself. Both sides are sorted and merged: Spark takes their
size for that of the texts, and would otherwise collect all forms of one side
on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _forms(text: str) -> Column:
    """Hashes of ``text`` as a whole, and of its forms with one character left out."""
    places = F.sequence(F.lit(1), F.char_length(text))
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
    return F.concat(F.array(F.xxhash64(text)), F.array_distinct(F.transform(places, lambda i: F.xxhash64(without(i)))))


def one_slip_pairs(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """All pairs of rows whose texts are one slip apart.

    The texts of each side are unique and not empty, and the columns of both
    sides have different names.
    """
    left, right = left.withColumn("_left", F.xxhash64(left_text)), right.withColumn("_right", F.xxhash64(right_text))
    pairs = (
        left.select("_left", F.explode(_forms(left_text)).alias("_form")).hint("merge")
        .join(right.select("_right", F.explode(_forms(right_text)).alias("_form")), "_form")
        .where("_left != _right").select("_left", "_right")
    )
    found = pairs.join(left, "_left").join(right, "_right").drop("_left", "_right")
    return found.where(F.levenshtein(left_text, right_text, 1) == 1)
