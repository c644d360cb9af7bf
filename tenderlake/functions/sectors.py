"""Built-in keyword classification of descriptions into supplier sectors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.functions.text import sql_string_literal

# Sectors in priority order, each with the lowercase stems to match.
SECTOR_STEMS = {
    "Obras": ("obra", "constru", "reforma", "paviment", "calçament", "edificaç"),
    "TI": (
        "software",
        "sistema",
        "tecnologia",
        "informátic",
        "ti ",
        "suporte técnico",
        "hardware",
    ),
    "Serviços": (
        "serviç",
        "manutenç",
        "limpeza",
        "vigilânc",
        "conservaç",
        "lavanderia",
        "portaria",
        "copeira",
    ),
    "Compras": (
        "aquisiç",
        "forneciment",
        "material",
        "equipament",
        "produto",
        "compra",
        "item",
        "insumo",
    ),
}
DEFAULT_SECTOR = "Outros"
SECTORS = (*SECTOR_STEMS, DEFAULT_SECTOR)


def classify_sector(
    lowercase_col: str, stems: Mapping[str, Sequence[str]] = SECTOR_STEMS
) -> Column:
    """Return the first sector with a stem that is a substring of the lowercase column."""
    # Spark searches binary faster than strings, and the results are identical for UTF-8.
    when_clauses = [
        f"WHEN contains(binary(`{lowercase_col}`), binary({sql_string_literal(stem)})) THEN {sql_string_literal(sector)}"
        for sector, sector_stems in stems.items()
        for stem in sector_stems
    ]
    return F.expr(
        f"CASE {' '.join(when_clauses)} ELSE {sql_string_literal(DEFAULT_SECTOR)} END"
    )
