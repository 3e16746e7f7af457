"""Column expressions for string cleaning and report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.vocabulary import NO_PROMO, SEGMENT_NAMES

_START_OF_LETTERS = r"(?<!\p{L})(?=\p{L})"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces; return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters. ``initcap`` alone only does so after a space."""
    return F.array_join(F.transform(F.split(text, _START_OF_LETTERS), F.initcap), "")


def promo_group(promo_id_col: str = "promo_id") -> Column:
    """Return the promotion id as a string, or the control group label if it is null."""
    return F.coalesce(F.col(promo_id_col).cast("string"), F.lit(NO_PROMO))


def segment_name(segment_id_col: str = "segment_id") -> Column:
    """Map a segment code to its name; return null for an unknown code."""
    names = [
        F.when(F.col(segment_id_col) == code, name)
        for code, name in SEGMENT_NAMES.items()
    ]
    return F.coalesce(*names)
