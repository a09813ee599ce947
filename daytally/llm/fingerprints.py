"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For each of ``SAMPLES`` samples every
word draws, from its own hash, two gamma variates and a uniform one; together with its weight
they give it a level and a rank, and the word of the smallest rank, with its level, is the
sample.  Two texts agree in a sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights of all words over the sum of the larger ones.

Everything is built from column expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32


def uniform(*seed: Column) -> Column:
    """A number between 0 and 1, both excluded, fixed by ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(*seed), 11) + 0.5) * 2.0**-53


def gamma(word: Column, seed: int) -> Column:
    """A gamma variate of shape 2: the sum of two exponential ones."""
    return -F.ln(uniform(word, F.lit(seed)) * uniform(word, F.lit(seed + 1)))


def ranked_sample(word: Column, log_weight: Column, k: int) -> Column:
    """The word's rank in sample ``k`` in the high half and a hash of word and level in the low
    half, so that the smallest value of a text holds its sample."""
    step, shift = gamma(word, 5 * k), uniform(word, F.lit(5 * k + 4))
    level = F.floor(log_weight / step + shift)
    rank = F.ln(gamma(word, 5 * k + 2)) - step * (level - shift + 1)
    high = F.greatest(F.least(rank, F.lit(63.0)), F.lit(-960.0)) * 2.0**20
    low = F.xxhash64(word, level, F.lit(k)).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low)


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``samples`` (integers) of every text that has words.

    Words are parted by white space and compared in lower case.  Null, empty and blank texts
    have no row.  Rows with equal ``keys`` count as one text.
    """
    words = texts.select(*keys, F.explode(F.split(F.lower(text), r"\s+")).alias("word")).where("word != ''")
    weights = words.select(*keys, F.xxhash64("word").alias("word")).groupBy(*keys, "word").agg(F.ln(F.count(F.lit(1))).alias("log_weight"))
    drawn = [F.min(ranked_sample(F.col("word"), F.col("log_weight"), k)).alias(f"s{k}") for k in range(SAMPLES)]
    low = [F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(SAMPLES)]
    return weights.groupBy(*keys).agg(*drawn).select(*keys, F.array(*low).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples.  Two texts without words are alike, and a text without words
    is unlike any other."""
    equal = sum((F.when(a[k] == b[k], 1).otherwise(0) for k in range(SAMPLES)), F.lit(0)) / F.lit(float(SAMPLES))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(equal)


def written(samples: Column) -> Column:
    """The samples as hexadecimal digits, eight each; empty for a text without words."""
    return F.coalesce(F.concat(*[F.lpad(F.lower(F.hex(samples[k])), 8, "0") for k in range(SAMPLES)]), F.lit(""))
