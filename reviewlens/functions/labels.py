"""Training labels and sentiment names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEGATIVE, UNKNOWN = "Positive", "Negative", "Unknown"


def label_ge4(stars: Column | str = "stars") -> Column:
    """1 when stars >= 4, else 0 (NULL stars give 0): the training label."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s >= 4, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_gt3(stars: Column | str = "stars") -> Column:
    """1.0 when stars > 3, else 0.0 (NULL stars give 0.0): the scoring job's rule."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s > 3, F.lit(1.0)).otherwise(F.lit(0.0)).cast("double")


def sentiment_name(code: Column | str) -> Column:
    """Positive for 1, Negative for 0, Unknown for anything else including NULL."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 1, F.lit(POSITIVE)).when(c == 0, F.lit(NEGATIVE)).otherwise(F.lit(UNKNOWN))


def rating_code(rating: Column | str = "rating") -> Column:
    """1 for ratings 4 and 5, 0 for 1 to 3, NULL otherwise."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r.isin(4, 5), F.lit(1)).when(r.isin(1, 2, 3), F.lit(0)).cast("int")
