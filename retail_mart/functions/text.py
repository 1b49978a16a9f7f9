"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; every other
# character forms runs of its own, which are kept unchanged.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_WORD_START = r"^[\p{L}\p{N}]"
# Text already in title form: every word (a maximal run of letters and
# digits) starts with an upper-case letter or a digit and continues in
# lower-case letters or digits.
_ALREADY_TITLED = r"^(?:[^\p{L}\p{N}]|[\p{Lu}\p{Nd}][\p{Ll}\p{Nd}]*+(?![\p{L}\p{N}]))*$"


def title_case(col: Column) -> Column:
    """Trim spaces, then upper-case the first character of every word and
    lower-case the rest.

    Unlike ``F.initcap``, which only splits on spaces, any character that is
    not a letter or digit starts a new word: ``' ART-supplies a/v'`` becomes
    ``'Art-Supplies A/V'``. NULL stays NULL; the function is idempotent.
    """
    trimmed = F.trim(col)
    tokens = F.regexp_extract_all(trimmed, F.lit(_WORD_OR_GAP), 1)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(_WORD_START),
            F.concat(F.upper(t.substr(F.lit(1), F.lit(1))), F.lower(t.substr(F.lit(2), F.length(t)))),
        ).otherwise(t),
    )
    # Most values are already titled; they skip the word-by-word rewrite.
    return F.when(trimmed.rlike(_ALREADY_TITLED), trimmed).when(col.isNotNull(), F.array_join(cased, ""))
