"""Text expressions for documents: JSON serialization and tokenization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything but letters, combining marks and digits separates words.
WORD_SEPARATORS = r"[^\p{L}\p{M}\p{Nd}]+"


def to_json_document(columns: Sequence[str]) -> Column:
    """Serialize columns to a JSON object whose values are strings or explicit nulls."""
    values = [F.col(column).cast("string").alias(column) for column in columns]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, without accent stripping or Unicode normalization."""
    return F.array_remove(F.split(F.lower(text), WORD_SEPARATORS), "")
