"""Flag documents whose text statistics are outliers for their language and source.

Uses only DataFrame functions, so no Python runs on the executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import seeded_hash
from tillmark.llm.covariance import chi_square_quantile, fit_mcd
from tillmark.llm.frames import (
    WHITE_SPACE,
    join_lookup,
    checkpoint_and_release_shuffles,
    text_or_empty,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def apply_quality_rules(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.75,
    smallest_group: int = 100,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, text counts, ``base_failed``, ``kept`` and ``distance``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in repeated trigrams. A text fails the base rules if it has
    fewer than 50 words or more than half of them are repeated; its distance is then null.

    The remaining texts are converted to feature vectors. A minimum covariance determinant (MCD)
    estimate is fitted on all vectors of each ``lang`` and ``source``, and a text is kept if its
    Mahalanobis distance is within the ``confidence`` quantile for normally distributed data. A
    group with fewer than ``smallest_group`` vectors falls back to its language, then to the corpus.

    Null or empty text has no words and fails. A null language or source is a regular grouping
    value. Duplicate rows all count and get the same result. Empty input produces empty output.
    """
    stats = checkpoint_and_release_shuffles(_compute_text_statistics(docs, carry))
    features = _scaled_features()
    vectors = stats.where(~F.col("base_failed")).select("*", *features)
    group_lookup = checkpoint_and_release_shuffles(
        _assign_reference_groups(vectors, smallest_group)
    )
    num_cells = group_lookup.count()
    members = vectors.select(
        F.explode(F.array("cell", "language", "corpus")).alias("group"), "*"
    )
    members = join_lookup(
        members,
        checkpoint_and_release_shuffles(group_lookup.select("group").distinct()),
        "group",
        num_cells,
    )
    models = fit_mcd(members, len(features), support)
    is_inlier = F.col("distance") <= chi_square_quantile(confidence, len(features))
    columns = ["row.*", *COUNT_COLUMNS, "base_failed"]
    scored = models.with_distance(
        join_lookup(vectors, group_lookup, "cell", num_cells)
    ).select(*columns, is_inlier.alias("kept"), F.sqrt("distance").alias("distance"))
    return scored.union(
        stats.where("base_failed").select(*columns, F.lit(False), F.lit(None))
    )


def _compute_text_statistics(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Compute each text's counts and grouping keys in one pass, without a shuffle."""
    text = normalised = text_or_empty()
    for character in WHITE_SPACE.replace(" ", ""):
        normalised = F.replace(normalised, F.lit(character), F.lit(" "))
    tokenized = docs.select(
        F.struct(*carry).alias("row"),
        seeded_hash(0, "cell", ["lang", "source"]).alias("cell"),
        seeded_hash(0, "language", ["lang"]).alias("language"),
        seeded_hash(0, "corpus", []).alias("corpus"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.array_remove(F.split(normalised, " "), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        tokenized.withColumns(
            {name: count.cast("long") for name, count in counts.items()}
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .drop("words", "lines")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as integers that pack their hash and position. Only those with a
    duplicate hash are then sorted by their text.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [F.get(words, pos), F.get(words, pos + 1), F.get(words, pos + 2)]

    def unpack(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("window"), pos.alias("place")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed_trigrams = F.transform(
        first_words,
        lambda _, pos: F.shiftleft(F.xxhash64(*trigram_at(pos)), 32).bitwiseOR(pos),
    )
    candidates = _items_with_duplicate_keys(
        packed_trigrams, lambda x: F.shiftright(x, 32)
    )
    positions = _items_with_duplicate_keys(
        F.transform(candidates, unpack), lambda x: x["window"]
    )["place"]
    covered = F.flatten(
        F.transform(positions, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(covered))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items with a duplicate key. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    # Bind the array to a lambda argument so that it is sorted once rather than once per item.
    return F.transform(F.array(F.sort_array(items)), keep_duplicates)[0]


def _scaled_features() -> list[Column]:
    """Return features with skew reduced by a root or log, in units of a meaningful difference."""
    chars = F.col("word_chars")
    words = F.col("n_words")
    scaled = [
        F.log(chars / words) / 0.05,
        F.sqrt(F.col("n_symbols") / chars) / 0.04,
        F.sqrt(F.col("n_capitals") / chars) / 0.07,
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")) / 0.2,
        F.sqrt(F.col("n_repeat_words") / words) / 0.2,
    ]
    return [value.alias(f"x{axis}") for axis, value in enumerate(scaled)]


def _assign_reference_groups(vectors: DataFrame, smallest_group: int) -> DataFrame:
    """Map each (language, source) ``cell`` to the most specific ``group`` with enough vectors."""
    cell_counts = vectors.groupBy("cell", "language", "corpus").count()
    language_counts = cell_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    group = (
        F.when(F.col("count") >= smallest_group, F.col("cell"))
        .when(F.col("in_language") >= smallest_group, F.col("language"))
        .otherwise(F.col("corpus"))
    )
    return cell_counts.join(language_counts, "language").select(
        "cell", group.alias("group")
    )
