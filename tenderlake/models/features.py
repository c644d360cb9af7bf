"""Feature hashing. Model size is fixed by the hash width, regardless of vocabulary size."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.text import words

# Portuguese accented letters, and the unaccented forms that many descriptions use instead.
_ACCENTED_CHARS = "áàâãéêíóôõúüç"
_UNACCENTED_CHARS = "aaaaeeiooouuc"


def normalized_words(text: Column, min_letters: int = 2) -> Column:
    """Tokenize text into lowercase words with accents stripped."""
    without_marks = F.regexp_replace(F.lower(text), r"\p{M}", "")
    return words(
        F.translate(without_marks, _ACCENTED_CHARS, _UNACCENTED_CHARS), min_letters
    )


def category_tokens(*columns: str) -> Column:
    """Build one `column=value` token per column. Null is treated as its own category."""
    return F.array(
        *[F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in columns]
    )


def with_features(df: DataFrame, tokens: Column, bits: int) -> DataFrame:
    """Add `features`, a binary vector of size 2^`bits` indicating which hashed `tokens` occur."""
    hasher = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=2**bits, binary=True
    )
    return hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")
