"""Text expressions: tokens, analysed text, labels and region lines."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits or underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Characters stripped from both ends of a region line: Unicode white space and
# separators, which covers tabs, carriage returns and no-break spaces.
EDGE_SPACE = r"[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]"


def tokens(text: Column) -> Column:
    """Tokens of a text, in order; an empty array for null text."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def _base_letters() -> tuple[str, str]:
    """Accented Latin letters (U+00C0-U+024F and U+1E00-U+1EFF) and the base
    letter each decomposes to, built from the Unicode decompositions."""
    accented, base = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        letter = chr(code)
        first = unicodedata.normalize("NFD", letter)[0]
        if first != letter and first.isalpha():
            accented.append(letter)
            base.append(first)
    return "".join(accented), "".join(base)


ACCENTED_LETTERS, BASE_LETTERS = _base_letters()


def fold_text(text: Column) -> Column:
    """Text lower-cased, with combining marks removed and accented Latin
    letters replaced by their base letter, so that 'SÃO', 'são' and a
    decomposed 'São' all read 'sao'."""
    no_marks = F.regexp_replace(F.lower(text), r"\p{M}+", "")
    return F.translate(no_marks, ACCENTED_LETTERS, BASE_LETTERS)


def lower_tokens(text: Column) -> Column:
    """Tokens lower-cased one by one, so case folding cannot move a boundary.

    Tokens hold no spaces and lower-casing never makes one, so joining the
    tokens with a space, lower-casing once and splitting again lower-cases
    each token on its own without a per-element lambda.
    """
    toks = tokens(text)
    return F.when(F.size(toks) > 0, F.split(F.lower(F.array_join(toks, " ")), " ")).otherwise(
        F.array().cast("array<string>")
    )


def analysis_text(title: Column, description: Column) -> Column:
    """Title and description joined by one space, null parts skipped."""
    return F.concat_ws(" ", title, description)


def capitalize(s: Column) -> Column:
    """First character upper-cased and the rest lower-cased; null stays null."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def country_of(name: Column) -> Column:
    """Text after the last ', ' of a place name, or the whole name."""
    return F.substring_index(name, ", ", -1)


def ticker_label(disaster_type: Column, title: Column) -> Column:
    """Ticker item: upper-cased type ('UNKNOWN' when null), ': ', title."""
    return F.concat(
        F.upper(F.coalesce(disaster_type, F.lit("unknown"))),
        F.lit(": "),
        F.coalesce(title, F.lit("")),
    )


def tooltip(name: Column, disaster_type: Column) -> Column:
    """Map tooltip: place name, ' - ', type (empty when null)."""
    return F.concat(
        F.coalesce(name, F.lit("")), F.lit(" - "), F.coalesce(disaster_type, F.lit(""))
    )


def split_regions(text: Column) -> Column:
    """Region lines: split on line feeds, strip each, drop empty pieces.

    Order and repeats are kept; a null text gives an empty list.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), "\n")
    stripped = F.transform(
        pieces,
        lambda p: F.regexp_replace(
            p, F.lit(f"^{EDGE_SPACE}+|{EDGE_SPACE}+$"), F.lit("")
        ),
    )
    return F.filter(stripped, lambda p: F.length(p) > 0)


def country_sql(name: str) -> str:
    """DuckDB SQL for ``country_of``: text after the last ', ', else the name."""
    return f"CASE WHEN contains({name}, ', ') THEN split({name}, ', ')[-1] ELSE {name} END"


def capitalize_sql(s: str) -> str:
    """DuckDB SQL for ``capitalize``."""
    return f"(upper(left({s}, 1)) || lower(substr({s}, 2)))"


def tokens_sql(text: str) -> str:
    """DuckDB SQL for ``tokens``: maximal runs of letters, digits or underscore."""
    return f"coalesce(regexp_extract_all({text}, '[\\p{{L}}\\p{{N}}_]+'), []::VARCHAR[])"


def fold_text_sql(text: str) -> str:
    """DuckDB SQL for ``fold_text``."""
    return f"strip_accents(lower({text}))"
