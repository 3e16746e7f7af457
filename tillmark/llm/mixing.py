"""Mix sources to target weights by Poisson sampling, using only DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import seeded_hash
from tillmark.llm.frames import (
    columns_as_struct,
    join_lookup,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from tillmark.operators.joins import null_safe_join
from tillmark.sources.literals import literal_table

_ADDED_COLUMNS = ("copy", "shuffle_key")
_SHARES_PER_ROW = 32


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``n_bytes`` of text, ``target_share`` and sampling ``rate`` of each ``source``.

    The target size is ``epochs`` times the corpus size in bytes. ``weights`` need not sum to one,
    and omitted sources get zero weight. By default, a source's weight is its size to the power of
    1 / ``temperature``. Null is treated as a separate source. A source with no text gets a zero
    share, and the remaining weights are renormalised.
    """
    if temperature <= 0 or not 0 <= epochs < math.inf:
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("weights must be finite and not negative")
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty())).alias("n_bytes")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n_bytes", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        targets = literal_table(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
        weighted = null_safe_join(sizes, targets, ["source"], "left")
    effective_weight = F.coalesce(
        F.when(F.col("n_bytes") > 0, F.col("weight")), F.lit(0.0)
    )
    weighted = checkpoint_and_release_shuffles(
        weighted.withColumn("weight", effective_weight)
    )
    total_bytes, total_weight = weighted.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_bytes or 0)) / F.greatest("n_bytes", F.lit(1))
    return weighted.select(
        "source", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies.

    The mean is the sampling rate of the document's source (see ``compute_sampling_rates``). If
    ``numbered``, the output includes a zero-based ``copy`` index and the ``shuffle_key`` used to
    repartition and sort within partitions. Counts and keys are derived from hashes of the seed, id
    and text, so task retries are deterministic.

    Rows with a null id or empty text are sampled normally. Duplicate rows each produce the same
    number of copies. Empty input produces empty output.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs)
    cdf_tables = checkpoint_and_release_shuffles(
        _build_poisson_cdf_tables(rates.select(_source_key(), "rate"))
    )
    # A high rate has a long CDF array, so count it as several rows against the broadcast limit.
    (lookup_rows,) = cdf_tables.agg(
        F.sum(F.ceil(F.size("cumulative") / _SHARES_PER_ROW))
    ).first()
    added_columns = _ADDED_COLUMNS if numbered else ()
    hashed = docs.select(
        columns_as_struct(docs, added_columns),
        _source_key(),
        seeded_hash(seed, "mix", ["doc_id", "text"]).alias("drawn"),
    )
    uniform = F.shiftrightunsigned("drawn", 11) / float(2**53)
    count = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform)
    )
    return (
        join_lookup(hashed, cdf_tables, "source_key", lookup_rows or 0)
        .select(
            "row",
            "drawn",
            F.posexplode(F.array_repeat(F.lit(0), count)).alias("copy", "zero"),
        )
        .select("row", "copy", F.xxhash64("drawn", "copy").alias("shuffle_key"))
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
        .select("row.*", *added_columns)
    )


def _source_key() -> Column:
    """Return a fixed-width, null-safe join key for ``source``."""
    return F.coalesce(F.md5("source"), F.lit("")).alias("source_key")


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return each rate's Poisson CDF as ``cumulative``, for counts starting at ``fewest``.

    Counts more than ten standard deviations from the mean are too unlikely for a 53-bit draw to
    resolve. Probability masses are computed relative to that of the minimum count, because
    exp(-rate) underflows for large rates.
    """
    rate, margin = F.col("rate"), 10 * F.sqrt("rate")
    min_count = F.greatest(F.floor(rate - margin), F.lit(0)).cast("int")
    max_count = F.ceil(rate + margin + 16).cast("int")

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * rate / count
        sums = F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + mass)
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    def normalise(acc: Column) -> Column:
        return F.transform(acc["sums"], lambda x: x / F.element_at(acc["sums"], -1))

    init = F.struct(F.lit(1.0), F.array(F.lit(1.0))).cast(
        "struct<mass:double,sums:array<double>>"
    )
    cdf = F.aggregate(
        F.sequence(min_count + 1, max_count), init, accumulate_mass, normalise
    )
    return rates.select(
        "source_key", min_count.alias("fewest"), cdf.alias("cumulative")
    )
