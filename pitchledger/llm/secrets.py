"""Finding credentials in texts: a broad pattern proposes, and a random forest weeds out.

Everything that touches the corpus is a built-in function. MLlib grows the forest on a bounded
sample of labelled findings, and its trees are then applied as one SQL expression.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    struct,
    xxhash64,
)

from pitchledger.llm.sampling import by_lot
from pitchledger.operators.shaping import with_columns_evaluated_once
from pitchledger.sources.storage import materialize, scratch_tables

# Eight characters that are quoted or assigned, or sixteen anywhere in the alphabets of encoded
# keys; then any Base64 padding.
CANDIDATE_PATTERN = (
    r"""(?:(?<=["'=])[^\s"'=&;,]{8,}+|[A-Za-z0-9+/_-]{16,}+)(?:==?+(?![^\s"',;]))?"""
)

_CONTEXT_CHARACTERS = 48
_SHORTEST_WORD, _LONGEST_WORD = 4, 12

# Words that introduce credentials, that introduce harmless codes, and that mark placeholders.
_SECRET_WORDS = "key|token|secret|passw|pwd|credential|auth|bearer"
_BENIGN_WORDS = (
    r"commit|sha\d|md5|hash|checksum|digest|uuid|etag|order|version|(\b|_)id\b"
)
_PLACEHOLDER_WORDS = "example|sample|dummy|fake|your|changeme|placeholder|redacted|xxxx"
# Paths of tests and documentation, and paths of settings.
_BENIGN_PATHS = r"test|spec|example|sample|fixture|docs?/|\.md$|\.lock$"
_CONFIG_PATHS = (
    r"config|settings|secret|credential|deploy|\.(env|ini|ya?ml|toml|properties)$"
)


def find_common_words(docs: DataFrame, count: int = 5000) -> list[str]:
    """A dictionary: the ``count`` ASCII words of 4 to 12 letters that the most texts have."""
    pattern = rf"\b[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+\b"
    words = array_distinct(regexp_extract_all(lower("text"), lit(pattern), 0))
    with scratch_tables(docs.sparkSession) as keep:
        counted = keep(
            docs.select(explode(words).alias("word")).groupBy("word").count()
        )
        # Knowing the lowest count that gets in, tasks need not each send their own first words.
        tiers = (
            counted.groupBy("count")
            .agg(F.count("*"))
            .orderBy(desc("count"))
            .take(count)
        )
        reached = accumulate(size for _, size in tiers)
        lowest = next(
            (tier[0] for tier, size in zip(tiers, reached) if size >= count), 0
        )
        common = counted.where(col("count") >= lowest).orderBy(desc("count"), "word")
        return [row.word for row in common.take(count)]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every string in ``text`` that could be a credential, given ``doc_id`` and ``path``.

    Null and empty texts have none, texts of any length are searched whole, and ids and paths may be
    null. Repeated rows are searched once.

    Returns:
        ``doc_id``, ``path``, code points ``start`` and ``end`` (excluded), the ``value``, and the
        text ``before`` and ``after`` it.
    """
    split = with_columns_evaluated_once(
        docs.select("doc_id", "path", "text"),
        values=regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0),
    ).where(F.size("values") > 0)
    # The last gap has no value after it.
    pieces = arrays_zip(
        F.split("text", CANDIDATE_PATTERN).alias("gap"), col("values").alias("value")
    )
    gap = col("piece.gap")
    context = lit(_CONTEXT_CHARACTERS)
    row = ["doc_id", "path", "text_hash"]
    numbered = (
        with_columns_evaluated_once(split, text_hash=xxhash64("text"))
        .select(*row, posexplode(pieces).alias("number", "piece"))
        .select(
            *row,
            "number",
            "piece.value",
            F.length(gap).alias("skipped"),
            left(gap, context).alias("head"),
            right(gap, context).alias("tail"),
        )
        .distinct()
    )
    in_order = Window.partitionBy(*row).orderBy("number")
    end = F.sum(col("skipped") + F.length("value")).over(in_order)
    # A long name, as in NAME_OF_THE_SECRET=..., is a candidate itself and introduces the next.
    before = right(concat_ws("", lag("value").over(in_order), "tail"), context)
    return numbered.select(
        "doc_id",
        "path",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        before.alias("before"),
        lead("head").over(in_order).alias("after"),
    ).where(col("value").isNotNull())


@dataclass(frozen=True)
class SecretForest:
    """A fitted forest, as SQL over the named features, and the dictionary that they rest on."""

    formula: str
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_rows: int = 20_000,
        trees: int = 24,
        depth: int = 8,
        seed: int = 0,
    ) -> "SecretForest":
        """Learn from at most ``max_rows`` distinct findings whose ``label`` says if they are real.

        Findings have ``value``, ``before``, ``after`` and ``path`` as from :func:`find_candidates`.
        Those without a value or label are left out. If all have one label, every candidate scores
        that; if there are none, one half.
        """
        columns = ["value", "before", "after", "path"]
        labelled = findings.select(*columns, col("label").cast("double"))
        labelled = materialize(labelled.dropna(subset=["value", "label"]).distinct())
        lot = xxhash64(lit(seed), *labelled.columns)
        features = _build_features(dictionary)
        drawn = by_lot(labelled, lot, labelled.count(), max_rows)
        sample = materialize(drawn.withColumns(features))
        real_share = sample.agg(avg("label")).first()[0]
        if real_share in (None, 0, 1):
            return cls(f"{0.5 if real_share is None else real_share}D", dictionary)

        # On labels of 0 and 1, variance is the Gini impurity and a leaf's mean its probability.
        forest = RandomForestRegressor(
            numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=seed
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                sample
            )
        )
        nodes = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", forest.toDebugString
        )
        votes = " + ".join(_tree_as_sql(nodes, list(features)) for _ in range(trees))
        return cls(f"({votes}) / {trees}", dictionary)

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the chance of being real, and ``is_secret`` from ``threshold`` up."""
        features = _build_features(self.dictionary)
        described = candidates.select(
            struct("*").alias("row"),
            *(value.alias(name) for name, value in features.items()),
        )
        scored = described.withColumn(
            "row", col("row").withField("score", expr(self.formula))
        )
        return scored.select("row.*").withColumn("is_secret", col("score") >= threshold)


def _tree_as_sql(nodes: Iterator[re.Match], features: list[str]) -> str:
    """The next tree of a description that lists each split before its two branches."""
    feature, limit, leaf = next(nodes).groups()
    if leaf:
        return f"{leaf}D"
    low = _tree_as_sql(nodes, features)
    high = _tree_as_sql(nodes, features)
    return f"if({features[int(feature)]} <= {limit}D, {low}, {high})"


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    length = greatest(F.length("value"), lit(1))

    def share(pattern: str) -> Column:
        return regexp_count("value", lit(pattern)) / length

    def mentions(column: str, pattern: str) -> Column:
        return coalesce(column, lit("")).rlike(f"(?i){pattern}")

    features = {
        "length": length,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hex_digits": share("[0-9A-Fa-f]"),
        "signs": share("[^0-9A-Za-z]"),
        "digit_transitions": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeats": share(r"(.)(?=\1)"),
        "dictionary_coverage": _count_dictionary_characters(dictionary) / length,
        "placeholder": mentions("value", _PLACEHOLDER_WORDS),
        "assigned": mentions("before", r"""[=:]\W{0,4}$"""),
        "named_secret": mentions("before", rf"({_SECRET_WORDS})\w*\W*$"),
        "named_harmless": mentions("before", rf"({_BENIGN_WORDS})\w*\W*$"),
        "secret_nearby": mentions("before", _SECRET_WORDS)
        | mentions("after", _SECRET_WORDS),
        "harmless_path": mentions("path", _BENIGN_PATHS),
        "settings_path": mentions("path", _CONFIG_PATHS),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _count_dictionary_characters(dictionary: Sequence[str]) -> Column:
    """How many characters of ``value`` lie inside some word of the dictionary."""
    words = {word.lower() for word in dictionary if word.isascii() and word.isalpha()}
    listed = ", ".join(f"'{word}'" for word in sorted(words)) or "''"
    # Per character, the letters that follow; of those the longest word; then how far words reach.
    return expr(f"""aggregate(
            transform(
                regexp_extract_all(lower(value), '(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1),
                letters -> if(length(letters) < {_SHORTEST_WORD}, 0, array_max(filter(
                    sequence({_SHORTEST_WORD}, length(letters)), n -> left(letters, n) IN ({listed})
                )))
            ),
            named_struct('covered', 0, 'reach', 0),
            (state, longest) -> named_struct(
                'covered', state.covered + int(greatest(state.reach, longest) > 0),
                'reach', greatest(state.reach, longest, 1) - 1
            ),
            state -> state.covered
        )""")
