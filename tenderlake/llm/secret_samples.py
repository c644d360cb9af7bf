"""Generate labelled training tokens for the randomness model from an unlabelled corpus.

Negative examples are corpus words, identifiers built from those words and from common programming
terms, and non-secret strings such as numbers and separator lines. Positive examples are random
strings sampled from the alphabets commonly used for keys.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.llm.batches import sanitize_text
from tenderlake.llm.sampling import bounded_sample

# Words commonly found in source code identifiers and paths.
CODE_WORDS = """
    abstract access account action adapter address api application array async auth base buffer
    build builder cache callback channel check child class client close code column com command
    component config configuration connection content context controller count create current data
    database default delete directory docs document download element error event exception execute
    factory field file filter find format from function get group handler hash header helper html
    http id image impl import index info init input instance interface item java job json key length
    lib list listener load local log main manager map max message method min model module name
    network new node number object of offset on option org output package page parse path policy
    process product properties provider proxy public query queue read record remove request resource
    response result retry row schema search security server service session set settings size source
    src start state static status store stream string system table task test text thread time
    timeout to type update url user utf util validate value version view widget window with worker
    write xml
""".split()

# Base 62, both forms of base 64, base 32, base 36 in both cases, letters, and hexadecimal.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)

# Letters weighted by approximate frequency in European languages simulate foreign words. The
# other alphabets simulate numbers, dates, separator lines and placeholders.
_WEIGHTED_LETTERS = "eeeeeeeaaaaiiiinnnnoooorrrssstttllddcchhuummppffggbvwkzy"
NON_SECRET_ALPHABETS = (
    *[_WEIGHTED_LETTERS] * 6,
    string.digits,
    f"00112-/{string.digits}",
    "-",
    "_",
    "x",
    "X",
)

# Match only standalone words, so that fragments of keys and other longer tokens are excluded.
_WORD_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Z]?[a-z]{1,30}(?![A-Za-z0-9+/_-])"
_KEY_LENGTH = 32
_IDENTIFIER_PARTS = 4


def generate_labelled_tokens(
    docs: DataFrame,
    *,
    max_documents: int = 1000,
    words_per_document: int = 100,
    made_up_tokens: int = 20_000,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Generate (token, is_random) training rows for `fit_randomness_model`.

    The output is bounded: about `words_per_document` words sampled uniformly from each of
    `max_documents` documents, plus `made_up_tokens` tokens of each synthetic category. An empty
    corpus yields only the synthetic tokens.
    """
    texts = bounded_sample(
        docs.select(sanitize_text(text_col).alias("text")), max_documents, seed
    )
    words = materialize_as_table(
        texts.select(
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words")
        )
        .select(F.size("words").alias("count"), "words")
        .select("count", F.posexplode("words").alias("place", "word"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "count", "place", "word"))
        .where(F.pmod("lot", "count") < words_per_document)
    )
    row_seeds = docs.sparkSession.range(made_up_tokens).withColumn(
        "lot", F.xxhash64(F.lit(seed), "id")
    )
    token_specs = (
        (words, F.col("word"), False),
        (words, F.upper("word"), False),
        (words, _random_identifier(F.lower("word")), False),
        (row_seeds, _random_identifier(_random_code_word(0)), False),
        (row_seeds, _random_string(NON_SECRET_ALPHABETS), False),
        (row_seeds, _random_string(KEY_ALPHABETS), True),
    )
    token_dfs = [
        df.select(token, F.lit(is_random)) for df, token, is_random in token_specs
    ]
    return reduce(DataFrame.union, token_dfs).toDF("token", "is_random")


def _random_int(upper_bound: Column | int, *salts: Column | str | int) -> Column:
    """Hash the row's seed column `lot` with `salts` to an integer in [0, upper_bound)."""
    return F.pmod(F.xxhash64("lot", *map(F.lit, salts)), F.lit(upper_bound)).cast("int")


def _random_choice(options: list | tuple, *salts: str | int) -> Column:
    return F.get(F.array(*map(F.lit, options)), _random_int(len(options), *salts))


def _random_code_word(part_index: int) -> Column:
    return F.get(
        F.split(F.lit(" ".join(CODE_WORDS)), " "),
        _random_int(len(CODE_WORDS), "word", part_index),
    )


def _random_identifier(first_word: Column) -> Column:
    """Join `first_word`, random code words and sometimes a number in a common naming style."""
    code_words = [
        _random_code_word(part_index) for part_index in range(1, _IDENTIFIER_PARTS)
    ]
    numbers = [
        _random_int(10, "digit"),
        _random_int(100, "small"),
        1990 + _random_int(50, "year"),
    ]
    number = _random_choice(
        [*[value.cast("string") for value in numbers], *[None] * 6], "number"
    )
    parts = [first_word, code_words[0], number, *code_words[1:]]
    snake_case = F.concat_ws("_", *parts)
    styles = [
        snake_case,
        F.upper(snake_case),
        *[F.concat_ws(separator, *parts) for separator in ("-", "/", "")],
        F.concat_ws("", first_word, *map(F.initcap, parts[1:])),
        F.concat_ws("", *map(F.initcap, parts)),
    ]
    return _random_choice(styles, "style")


def _random_string(alphabets: tuple[str, ...]) -> Column:
    alphabet = _random_choice(alphabets, "alphabet")

    def sample_character(position: Column) -> Column:
        return alphabet.substr(
            _random_int(F.length(alphabet), "key", position) + 1, F.lit(1)
        )

    return F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(_KEY_LENGTH)), sample_character), ""
    )
