"""Column expressions for feature engineering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half the resolution of a five-decimal score; keeps the log-odds of 0 and 1 finite.
_EPSILON = 0.000005


def log_odds(probability: Column) -> Column:
    return F.log((probability + _EPSILON) / (1 - probability + _EPSILON))


def from_log_odds(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def words(*text_columns: str) -> Column:
    """Tokenize text columns into lowercase words, in order; return an empty array if all are null."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *text_columns)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the distinct unigrams and bigrams of a token array."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(
        tokens, next_tokens, lambda first, second: F.concat_ws(" ", first, second)
    )
    return F.array_union(tokens, bigrams)
