"""Models that impute missing catalog attributes from similar entries.

Entries whose id ends in 0, 1 or 2 form the holdout set. They receive predictions but are excluded
from training, so accuracy can be evaluated directly from each result.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.features import (
    from_log_odds,
    log_odds,
    unigrams_and_bigrams,
    words,
)
from patchfirst.operators.lookup import lookup_join
from patchfirst.reports.weaknesses import normalize_weakness_ids
from patchfirst.runtime.scratch import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASHED_FEATURES = 2**15
_MAX_ITERATIONS = 20
_TEXT_COLUMNS = ("vulnerability_name", "short_description")

ATTRIBUTES = ("vendor_project", "product", *_TEXT_COLUMNS, "cwes")


def is_held_out() -> Column:
    return F.right("cve_id", F.lit(1)).isin("0", "1", "2")


def _with_features(entries: DataFrame, label_col: str) -> DataFrame:
    """Return the CVE id, the label, and ``features`` hashed from vendor, product, text and CWEs."""
    name_terms = F.array(
        *(F.concat(F.lit(f"{name}="), name) for name in ("vendor_project", "product"))
    )
    terms = F.concat(
        F.array_compact(name_terms), normalize_weakness_ids(), words(*_TEXT_COLUMNS)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    hashed_df = hashing_tf.transform(
        entries.select("cve_id", label_col, terms.alias("terms"))
    )
    return materialize(hashed_df.drop("terms"))


def predict_ransomware_use(entries: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Predict each entry's probability of ransomware use with logistic regression."""
    label = F.col("known_ransomware_use")
    features_df = _with_features(entries, "known_ransomware_use")
    train_df = features_df.filter(~is_held_out() & label.isNotNull()).select(
        "features", label.cast("double").alias("label")
    )
    (positive_rate,) = train_df.agg(F.avg("label")).collect()[0]
    if positive_rate in (None, 0, 1):
        probability = F.lit(positive_rate or 0.0)
    else:
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS
        )
        features_df = estimator.fit(train_df).transform(features_df)
        probability = vector_to_array(F.col("probability"))[1]
    return features_df.select(
        "cve_id",
        is_held_out().alias("is_held_out"),
        label,
        probability.alias("probability"),
    )


def estimate_scores(entries: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Estimate a score for each unscored or held-out entry with ridge regression.

    Fitting on log-odds keeps estimates between 0 and 1 and close to the typical score of similar
    entries, rather than skewed by a few high outliers.
    """
    score = F.col("epss_score")
    features_df = _with_features(entries, "epss_score")
    needs_prediction = is_held_out() | score.isNull()
    inference_df = features_df.filter(needs_prediction)
    train_df = features_df.filter(~needs_prediction).select(
        "features", log_odds(score).alias("label")
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).collect()[0]
    if min_label == max_label:
        inference_df = inference_df.withColumn("prediction", F.lit(min_label or 0.0))
    else:
        estimator = LinearRegression(
            regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS
        )
        inference_df = estimator.fit(train_df).transform(inference_df)
    estimate = from_log_odds(F.col("prediction"))
    return inference_df.select("cve_id", score, estimate.alias("estimated_score"))


def suggest_weaknesses(catalog: DataFrame, smoothing: int = 5) -> DataFrame:
    """Suggest a CWE for each unlabelled or held-out entry using a decision list.

    Each unigram and bigram is a rule that predicts the most frequent CWE among its training
    entries. Rule strength is its precision after adding ``smoothing`` false positives to penalize
    rare terms. Each entry uses its strongest matching rule. The model is a DataFrame with one row
    per term, so neither the vocabulary nor the set of CWEs has to fit in a single process.
    """
    # Add the empty term to every entry as a fallback rule that predicts the most frequent CWE.
    terms = F.array_append(unigrams_and_bigrams(F.col("words")), "")
    terms_df = materialize(
        catalog.select(
            "cve_id",
            F.get(normalize_weakness_ids(), 0).alias("listed_cwe"),
            words(*_TEXT_COLUMNS).alias("words"),
        )
    ).select("cve_id", "listed_cwe", F.explode(terms).alias("term"))
    needs_prediction = is_held_out() | F.isnull("listed_cwe")

    rules = materialize(
        terms_df.filter(~needs_prediction)
        .groupBy("term", "listed_cwe")
        .count()
        .groupBy("term")
        .agg(
            (F.max("count") / (F.sum("count") + smoothing)).alias("strength"),
            F.max(F.struct("count", "listed_cwe"))["listed_cwe"].alias("cwe"),
        )
    )
    return (
        lookup_join(terms_df.filter(needs_prediction), rules, ["term"], "left")
        .groupBy("cve_id", "listed_cwe")
        .agg(F.max(F.struct("strength", "cwe"))["cwe"].alias("suggested_cwe"))
    )
