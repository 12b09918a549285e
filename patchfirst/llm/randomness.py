"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Each model gives the probability of a character given the previous one. A string's score is its
log-likelihood ratio of the random model to the identifier model. Training and scoring are plain
Spark SQL; only the transition counts, bounded by the alphabet size, are collected to the driver.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.expressions import bind

# Characters allowed in keys and identifiers, as a regex character class and an explicit alphabet.
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_ALPHABET = _BASE64 + "_-"
# Weight of the uniform distribution in each model, so one rare bigram cannot dominate the score.
_SMOOTHING = 0.02

# Alphabets commonly used for generated keys.
_KEY_ALPHABETS = (
    _BASE64,
    string.ascii_letters + string.digits + "-_",
    string.ascii_letters + string.digits,
    string.ascii_letters,
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)

# Words commonly used in source code identifiers.
_IDENTIFIER_WORDS = """
    abstract access account action adapter address application array async attribute auth backup
    base batch binary block body buffer build button byte cache callback change channel check child
    class click client close cluster code column command component config connection content context
    controller count create current custom data date debug default delete deploy description device
    display document download draft element enable engine entry environment error event exception
    execute export factory field file filter find format frame function get global graph group
    handler header height helper host http image implementation index input instance interface item
    job json key label layout length level library limit link list load local log manager map max
    memory message method model module name network next node number object offset open option order
    output package page parameter parse path payment policy position process product profile project
    property provider proxy public query queue read record request resource response result retry
    schema search security server service session set settings size source sql start state status
    storage stream string support system table task template test text thread timeout type update
    url user utils validate value version view width window worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios for all ASCII bigrams, indexed by ``128 * first + second``."""

    ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model by counting character transitions in ``sample`` per ``is_random`` label.

        Rows containing a null and bigrams with a character outside the alphabet are ignored. A
        class with no samples falls back to a uniform distribution.
        """
        tokens = F.regexp_extract_all("sample", F.lit(f"{TOKEN_CHAR_PATTERN}+"), 0)
        transition_rows = (
            samples.select("is_random", F.explode(tokens).alias("run"))
            .select(
                "is_random", F.explode(_char_transitions(F.col("run"))).alias("pair")
            )
            .groupBy("is_random", "pair")
            .count()
            .collect()
        )
        pair_counts = Counter()
        first_char_counts = Counter()
        for is_random, pair, count in transition_rows:
            pair_counts[is_random, pair] += count
            first_char_counts[is_random, pair // 128] += count

        def smoothed_prob(is_random: bool, pair: int) -> float:
            prob = (pair_counts[is_random, pair] + 1) / (
                first_char_counts[is_random, pair // 128] + len(_ALPHABET)
            )
            return (1 - _SMOOTHING) * prob + _SMOOTHING / len(_ALPHABET)

        return cls(
            tuple(
                math.log(smoothed_prob(True, p) / smoothed_prob(False, p))
                for p in range(128 * 128)
            )
        )

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio, which is positive if it looks random.

        The token must contain only characters matching ``TOKEN_CHAR_PATTERN``.
        """
        lookup = F.split(F.lit(",".join(f"{ratio:.4g}" for ratio in self.ratios)), ",")
        lookup = lookup.cast("array<double>")
        return F.aggregate(
            _char_transitions(token), F.lit(0.0), lambda acc, pair: acc + lookup[pair]
        )


def _char_transitions(token: Column) -> Column:
    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(
            next_codes, lambda code, prev_idx: 128 * codes[prev_idx] + code
        )

    return bind(
        F.transform(F.split(token, ""), lambda char: F.ascii(char)), encode_bigrams
    )


def generate_labelled_samples(
    words: DataFrame, num_synthetic: int = 20_000
) -> DataFrame:
    """Build a labelled training set from the ordinary strings in column ``word``.

    Non-random samples are each word, its upper-case form, and ``num_synthetic`` identifiers built
    from common words in standard naming conventions. Random samples are ``num_synthetic`` hash
    digests encoded in common key alphabets.
    """
    seeds = words.sparkSession.range(num_synthetic)
    word_samples = words.select(
        F.explode(F.array("word", F.upper("word"))).alias("sample")
    )
    negatives = word_samples.unionByName(
        seeds.select(_generate_identifier(F.col("id")).alias("sample"))
    )
    positives = seeds.select(
        _key(F.col("id")).alias("sample"), F.lit(True).alias("is_random")
    )
    return negatives.withColumn("is_random", F.lit(False)).unionByName(positives)


def _seeded_choice(options: Column, seed: Column, salt: int) -> Column:
    return options[F.pmod(F.xxhash64(seed, F.lit(salt)), F.size(options)).cast("int")]


def _generate_identifier(seed: Column) -> Column:
    def apply_naming_styles(parts: Column) -> Column:
        capitalized = F.transform(parts, lambda part: F.initcap(part))
        return F.array(
            F.concat_ws("", parts[0], F.slice(capitalized, 2, 2)),
            F.concat_ws("", capitalized),
            *(F.concat_ws(separator, parts) for separator in separators),
            F.upper(F.concat_ws("_", parts)),
        )

    separators = ("", "_", "-", "/")
    vocabulary = F.split(F.lit(" ".join(_IDENTIFIER_WORDS)), " ")
    names = bind(
        F.array(*(_seeded_choice(vocabulary, seed, salt) for salt in range(3))),
        apply_naming_styles,
    )
    number = F.pmod(F.xxhash64(seed), F.lit(2100)).cast("string")
    suffix = F.when(
        seed % 4 == 0,
        F.concat(_seeded_choice(F.lit(list(separators)), seed, 3), number),
    )
    return F.concat_ws("", _seeded_choice(names, seed, 4), suffix)


def _key(seed: Column) -> Column:
    def encode_in_key_alphabets(digest: Column) -> Column:
        return F.array(
            *(F.translate(digest, _BASE64, (a * 4)[:64]) for a in _KEY_ALPHABETS)
        )

    base64_digest = F.substring(
        F.base64(F.unhex(F.sha2(seed.cast("string"), 256))), 1, 40
    )
    return _seeded_choice(bind(base64_digest, encode_in_key_alphabets), seed, 0)
