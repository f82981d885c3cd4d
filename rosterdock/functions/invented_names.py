"""Generate pronounceable synthetic names from syllables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract,
    shiftright,
    split,
    upper,
    when,
)

# Each name consists of a prefix, an infix, a connector and a first-name or last-name suffix.
NAME_PREFIXES = """
    al an bel bran cal car cor dal dar del el em fal fen gar gil hal har is jan jor kal kel lan lor mal mar mer nel nor
    ol or pal per quin ral ren ros sal sel tam tor ul val ver wen wil zan
""".split()
NAME_INFIXES = [
    "",
    *"ab ad al am an ar ed el em en er es id il im in ir is od ol om on or ov".split(),
]
NAME_CONNECTORS = ["", *"al an ar el en er il in is ol on or".split()]
FIRST_NAME_SUFFIXES = "a an ara as ea el en et ette ia ian ic ie in ina is o on or ora os ric us y".split()
LAST_NAME_SUFFIXES = """
    ard berg brook by dale den field ford gate ham hill holt land ley man mont more quist ridge sen son stead ton wood
""".split()


def generate_synthetic_name(
    original: Column, seed: Column, suffixes: Sequence[str]
) -> Column:
    """Generate one of over 300,000 names from a 64-bit ``seed``, matching the padding and case of ``original``."""

    def pick_syllable(position: int, choices: Sequence[str]) -> Column:
        index = pmod(shiftright(seed, 12 * position), lit(len(choices))).cast("int")
        return get(split(lit(" ".join(choices)), " "), index)

    name = concat(
        *[
            pick_syllable(*part)
            for part in enumerate(
                (NAME_PREFIXES, NAME_INFIXES, NAME_CONNECTORS, suffixes)
            )
        ]
    )
    is_upper = original == upper(original)
    is_lower = original == lower(original)
    cased_name = (
        when(is_upper == is_lower, initcap(name))
        .when(is_upper, upper(name))
        .otherwise(name)
    )
    return concat(
        regexp_extract(original, r"^[\s\h]*", 0),
        cased_name,
        regexp_extract(original, r"[\s\h]*\z", 0),
    )
