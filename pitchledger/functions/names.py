"""Normalize team names so that they match despite inconsistent formatting."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace, trim

from pitchledger.functions import ColumnOrName

# Abbreviations for "football club" and similar terms, which sources include inconsistently.
CLUB_WORDS = ("fc", "ac", "as", "sc")

# Placeholder strings that upstream systems write for a missing name.
PLACEHOLDERS = ("nan", "null", "none", "n/a")


def is_placeholder(name: ColumnOrName) -> Column:
    """Return whether the text is a placeholder for a missing name."""
    return lower(trim(name)).isin(*PLACEHOLDERS)


def strip_trailing_remark(name: ColumnOrName) -> Column:
    """Remove a trailing parenthesized remark of three or more words from a name.

    Shorter suffixes are kept because ``(Reserves)`` and ``(Under 19)`` identify different teams.
    """
    return regexp_replace(name, r" \((?:[^ ()]++ ++){2}[^()]++\)\z", "")


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name to a lowercase key without accents, punctuation or club abbreviations.

    ``'FC  Peña-Süd'`` becomes ``'pena sud'``. Spark has no Unicode decomposition, so this runs in
    Python, once per distinct name in each Arrow batch.
    """

    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        lowered = (
            encoded.dictionary.to_pandas()
            .astype("string")
            .str.normalize("NFD")
            .str.lower()
        )
        unaccented = pc.replace_substring_regex(
            pa.array(lowered, pa.string()), r"\p{M}+", ""
        )
        cleaned = pc.replace_substring_regex(
            unaccented, r"[^\p{L}\p{Nd}]+", " "
        ).to_pylist()
        keys = [
            " ".join(w for w in name.split() if w not in CLUB_WORDS) for name in cleaned
        ]
        return pa.array(keys, pa.string()).take(encoded.indices)

    return normalize_names(name)
