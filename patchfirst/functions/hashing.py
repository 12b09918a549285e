"""Hash long values into compact keys to reduce shuffle size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_BYTES = 32


def digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def short_key(text: Column) -> Column:
    """Hash the text unless it is shorter than a ``digest`` and so cannot collide with one."""
    return F.when(F.octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest(text)
    )
