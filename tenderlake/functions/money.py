"""Parsing, bucketing and exact summation of estimated monetary values.

Floating-point sums depend on row order, so values are summed as *amount* structs. An amount has
one decimal field per twelve orders of magnitude, holding all 17 significant digits of any value in
its range plus ten digits of headroom. Sums are exact for values below 1e38 with at most 24 decimal
places. Larger values are summed as doubles, so they appear in the output instead of failing the job.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenderlake.schemas import DOUBLE, struct_of

# Gold value bands: inclusive upper bounds in reais, with their labels.
NO_VALUE_BAND = "Sem valor informado"
VALUE_BANDS = (
    (17_600, "Ate R$17.600"),
    (80_000, "R$17.601 a R$80.000"),
    (500_000, "R$80.001 a R$500.000"),
)
TOP_BAND = "Acima de R$500.000"
LOWEST_BAND_LIMIT = VALUE_BANDS[0][0]

AMOUNT_TYPE = struct_of(
    small=DecimalType(38, 24),
    medium=DecimalType(38, 12),
    large=DecimalType(38, 0),
    trillions=DecimalType(38, 0),
    excess=DOUBLE,
)

_TRILLION = 10**12
# Four terms of this type can be added without Spark reducing the result's scale.
_TERM_TYPE = DecimalType(35, 13)
_DECIMAL_QUANTUM = Decimal("1e-13")
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_finite_number(text: Column) -> Column:
    """Parse decimal or scientific notation. Commas, words, NaN and infinities yield null."""
    return finite_or_null(F.regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike a conditional, this lets Spark evaluate `number` once.
    return F.nanvl(number + number * 0, F.lit(None))


def value_band(value: Column) -> Column:
    """Return the band label for the unrounded value. Upper bounds are inclusive."""
    band = F.when(value.isNull() | F.isnan(value), NO_VALUE_BAND)
    for upper_bound, label in VALUE_BANDS:
        band = band.when(value <= upper_bound, label)
    return band.otherwise(TOP_BAND)


def to_amount(value: Column) -> Column:
    """Convert a double to an amount struct. Nulls do not contribute to sums."""
    return F.struct(
        *[part.alias(name) for name, part in _split_by_magnitude(value).items()]
    )


def sum_amounts(amount: Column, over: WindowSpec | None = None) -> Column:
    """Sum amounts as an aggregate or `over` a window. Results can be re-aggregated."""
    sums = {name: F.sum(amount[name]) for name in AMOUNT_TYPE.names}
    return F.struct(
        *[
            (total if over is None else total.over(over)).alias(name)
            for name, total in sums.items()
        ]
    )


def sum_values(column: str) -> Column:
    """Sum a double column into an amount struct."""
    return F.struct(
        *[
            F.sum(part).alias(name)
            for name, part in _split_by_magnitude(F.col(column)).items()
        ]
    )


def as_double(amount: Column) -> Column:
    """Convert an amount to an unrounded double. An empty sum yields 0."""
    return _combine_parts(amount, lambda total: total)


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents, with ties away from zero. An empty sum yields 0."""
    return _combine_parts(amount, lambda total: F.round(total, 2))


def _split_by_magnitude(value: Column) -> dict[str, Column]:
    """Assign the value to the amount field for its magnitude, leaving the others null."""
    magnitude = F.abs(value)
    in_trillions = value.cast(DecimalType(38, 0)) / F.lit(_TRILLION).cast(
        DecimalType(13, 0)
    )
    return {
        "small": F.when(magnitude < 1e4, value.cast(DecimalType(28, 24))),
        "medium": F.when(
            (magnitude >= 1e4) & (magnitude < 1e16), value.cast(DecimalType(28, 12))
        ),
        "large": F.when(
            (magnitude >= 1e16) & (magnitude < 1e28), value.cast(DecimalType(28, 0))
        ),
        "trillions": F.when(
            (magnitude >= 1e28) & (magnitude < 1e38),
            in_trillions.cast(DecimalType(28, 0)),
        ),
        "excess": F.when(magnitude >= 1e38, value),
    }


def _combine_parts(amount: Column, finalize: Callable[[Column], Column]) -> Column:
    """Sum an amount's fields as decimals, falling back to doubles only on decimal overflow."""

    def sum_parts(parts: Column) -> Column:
        small, medium, large, trillions, excess = (
            F.zeroifnull(parts[n]) for n in AMOUNT_TYPE.names
        )
        integer_sum = F.try_add(F.try_multiply(trillions, F.lit(_TRILLION)), large)
        # Beyond twelve decimal places, only the sign of the remainder can affect rounding.
        rounded = small.cast(DecimalType(26, 12))
        remainder = F.when(small > rounded, _DECIMAL_QUANTUM).when(
            small < rounded, -_DECIMAL_QUANTUM
        )
        terms = [
            term.try_cast(_TERM_TYPE)
            for term in (integer_sum, medium, rounded, F.zeroifnull(remainder))
        ]
        exact_sum = finalize(reduce(add, terms)).cast("double")
        approx_integer_sum = F.coalesce(
            integer_sum.cast("double"), trillions.cast("double") * _TRILLION + large
        )
        return F.coalesce(exact_sum, approx_integer_sum + medium + small) + excess

    # Bind the amount to a lambda variable so that a large expression is not duplicated in the plan.
    return F.transform(F.array(amount), sum_parts)[0]
