"""Mixing sources to target weights, with whole documents and in built-in functions only.

Each document of a source is due the same number of copies, such as 1.4. Rounding each on its own
would let the source's total drift. Pivotal rounding (Deville and Tillé, 1998) instead pairs two
documents and moves the words that they are due from one to the other, at random and without bias,
until one is settled. The other meets the next. Small groups do so side by side, and those that are
left over meet in the next level of a tree, until each source has one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pitchledger.operators.skew import Lookup, broadcast_if_small, with_row_index
from pitchledger.sources.storage import materialize

# About this many documents meet in one node of the tree.
FAN_IN = 64

_DOCUMENT_TYPE = "struct<size bigint, doc_id bigint>"


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle`` to the sources in code point order, with null last."""
    ordered = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    turn = (col("position") % len(cycle)).cast("int")
    return ordered.select(
        "source", get(lit(list(map(float, cycle))), turn).alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Sizes are numbers of words between ASCII white space. The sources divide ``share`` of all words
    by their ``weight``, which is 0 if ``weights`` lacks them. No target exceeds ``max_copies``
    times its source; the excess goes to the others. A source's copies miss its target by at most
    half of one document, and depend on the rows and the seed alone.

    A null source is a source like any other. Null and wordless texts have size 0 and no copies.
    Rows that agree in id, source and size are one document, also if the id is null.

    Returns:
        ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and ``copies``.
    """
    documents = materialize(docs.select(_source_key(), _document_struct()).distinct())
    size = col("document.size")
    sources = documents.groupBy("source").agg(
        F.sum(size).alias("source_size"), ceil(count("*") / FAN_IN).alias("leaves")
    )
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = materialize(
        sources.join(weights.where("weight > 0"), "source", "left").fillna(0)
    )
    targets = Lookup.of(_with_word_targets(weighted, share, max_copies))

    due = targets.join_onto(documents, ["source"])
    rate = when(size > 0, col("target") / col("source_size")).otherwise(0.0)
    unsettled = due.where(rate % 1 > 0).select(
        "source",
        pmod(xxhash64(lit(seed), "document"), "leaves").alias("node"),
        struct("document", (rate % 1 * size).alias("mass")).alias("claim"),
    )
    leaves = weighted.agg(F.max("leaves")).first()[0] or 1
    rounded_up = _pivotal_sample(unsettled, leaves, seed).withColumn("extra", lit(1))
    return due.join(rounded_up, ["source", "document"], "left").select(
        "document.doc_id",
        col("source.name").alias("source"),
        "document.size",
        "source_size",
        "target",
        (floor(rate) + zeroifnull("extra")).cast("int").alias("copies"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix that :func:`plan_mixture` decides: each row once per ``copy``, counted from 1.

    Rows that repeat a document each get all of its copies, so remove those first.
    """
    plan = plan_mixture(docs, weights, **options).where("copies > 0")
    key = struct(_source_key(), struct("size", "doc_id").alias("document"))
    taken = broadcast_if_small(plan.select(key.alias("key"), "copies")).alias("taken")
    rows = docs.select(
        struct("*").alias("row"), struct(_source_key(), _document_struct()).alias("key")
    )
    copies = rows.join(taken, "key").select("row", explode(sequence(lit(1), "copies")))
    return copies.select(col("row").withField("copy", col("col")).alias("row")).select(
        "row.*"
    )


def _source_key() -> Column:
    # Compared as structs, null sources and null ids match themselves.
    return struct(col("source").alias("name")).alias("source")


def _document_struct() -> Column:
    size = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")))
    return struct(size, "doc_id").cast(_DOCUMENT_TYPE).alias("document")


def _with_word_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its ceiling."""
    weight = col("weight")
    ceiling = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        full = ceiling <= weight * level
        left = share * F.sum("source_size") - F.sum(when(full, ceiling).otherwise(0))
        raised = sources.agg(try_divide(left, F.sum(when(~full, weight)))).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn("target", F.least(ceiling, weight * level))
        level = raised


def _pivotal_sample(claims: DataFrame, nodes: int, seed: int) -> DataFrame:
    """The ``source`` and ``document`` of the claims that are rounded up to a whole copy."""
    winners = []
    while True:
        # The largest go first, so that the one left over tends to be small.
        met = _run_pivotal_round(col("claims"), xxhash64(lit(seed), lit(len(winners))))
        outcomes = materialize(
            claims.groupBy("source", "node")
            .agg(sort_array(collect_list("claim"), asc=False).alias("claims"))
            .select("source", "node", met.alias("outcome"))
        )
        winners.append(
            outcomes.select("source", explode("outcome.won").alias("document"))
        )
        parent = floor(col("node") / FAN_IN).alias("node")
        claims = outcomes.select("source", parent, "outcome.claim")
        if nodes == 1:
            nearer_whole = claims.where("2 * claim.mass >= claim.document.size")
            return reduce(
                DataFrame.union,
                winners,
                nearer_whole.select("source", "claim.document"),
            )
        nodes = -(-nodes // FAN_IN)


def _run_pivotal_round(claims: Column, salt: Column) -> Column:
    """Pair off claims one after the other: the documents that ``won``, and the last ``claim``."""

    def outcome(won: Column, claim: Column, mass: Column) -> Column:
        return struct(won.alias("won"), claim.withField("mass", mass).alias("claim"))

    def duel(state: Column, new: Column) -> Column:
        old = state.claim
        total = state.claim.mass + new.mass

        def favour(winner: Column, loser: Column) -> Column:
            rest = total - winner.document["size"]
            filled = outcome(array_append(state.won, winner.document), loser, rest)
            return when(rest >= 0, filled).otherwise(outcome(state.won, winner, total))

        # The old claim ends at one of these two, with chances that keep its expected mass.
        most = F.least(total, old.document["size"])
        least = greatest(total - new.document["size"], lit(0.0))
        draw = xxhash64(salt, new.document) / 2.0**64 + 0.5
        old_wins = draw * (most - least) < old.mass - least
        return when(old_wins, favour(old, new)).otherwise(favour(new, old))

    start = outcome(array(), claims[0], claims[0].mass).cast(
        f"struct<won array<{_DOCUMENT_TYPE}>, claim struct<document {_DOCUMENT_TYPE}, mass double>>"
    )
    return aggregate(F.slice(claims, 2, F.size(claims)), start, duel)
