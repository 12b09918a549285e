"""Score document quality with boosted trees over text features.

The model is trained on a bounded sample of labelled documents, then scores every document
without a shuffle. Scores depend only on the text.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.boosting import BoostingParams, Forest
from patchfirst.llm.expressions import text_bytes
from patchfirst.llm.frames import bounded_sample
from patchfirst.llm.hashing import ngram_hashes, word_hashes
from patchfirst.llm.tasks import compute_column, run_starts
from patchfirst.runtime.scratch import staged

THRESHOLD = 0.7

# The fraction of a text's bytes in each class is used as a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^~",
    "markup": b"<>[]{}|\\/_",
}
_BYTE_CLASS_MASKS = np.array(
    [[b in byte_class for b in range(256)] for byte_class in _BYTE_CLASSES.values()],
    float,
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    "finished_lines",
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train boosted trees on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by id hash. Labels with any other
    value, a null id or no matching document are ignored; if none remain, every text gets the
    score ``boosting.prior``. Rows are not deduplicated.
    """
    valid_labels_df = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    features = compute_column(
        lambda texts: pa.array(
            list(extract_text_features(texts)), pa.list_(pa.float64())
        ),
        "array<double>",
        text_bytes(),
    )
    training_df = staged(
        docs.select("doc_id", "text")
        .join(
            F.broadcast(bounded_sample(valid_labels_df, "doc_id", max_examples)),
            "doc_id",
        )
        .select("doc_id", "quality", features.alias("statistics"))
    )
    # Reapply the limit, since duplicate document ids can fan out the join.
    table = bounded_sample(training_df, "doc_id", max_examples).toArrow()
    values = table["statistics"].combine_chunks().flatten().to_numpy()
    return boosting.fit(
        values.reshape(-1, len(FEATURE_NAMES)), table["quality"].to_numpy()
    )


def score_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Empty and null texts are also scored, and get the same score.
    """
    scored_df = docs.withColumn("score", _score(forest))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, without adding columns."""
    return docs.filter(_score(forest) >= threshold)


def _score(forest: Forest) -> Column:
    return compute_column(
        lambda texts: pa.array(forest.predict(extract_text_features(texts))),
        "double",
        text_bytes(),
    )


def extract_text_features(texts: pa.BinaryArray) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order.

    All features are finite, and are 0 for an empty text.
    """
    return np.array([_compute_features(text) for text in texts.to_pylist()])


def _compute_features(text: bytes) -> list[float]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = word_hashes(text)
    word_counts = np.diff(run_starts(np.sort(words)), append=len(words))
    ngrams = np.sort(ngram_hashes(words, 4))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(_BYTE_CLASS_MASKS @ byte_freqs).tolist(),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        math.log1p(len(words)),
        len(text) / n_words,
        len(words) / n_lines,
        len(word_counts) / n_words,
        word_counts.max(initial=0) / n_words,
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        np.count_nonzero(ngrams[1:] == ngrams[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b".!?\"'" for line in lines) / n_lines,
    ]
