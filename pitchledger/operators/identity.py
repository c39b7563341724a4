"""Entity resolution for clubs whose names vary across sources or are shared with other clubs.

Spellings are merged in two steps: first by normalized name key, then by fuzzy matching rare names
to a much more frequent name in the same competition. Merged names are then split on schedule
conflicts, since a club plays at most once a day. Spellings with conflicting schedules are treated
as different clubs, as are identical names that repeatedly play in two competitions on the same day;
competitions that do not conflict stay together. A name that repeatedly plays twice a day in one
competition is assumed to be shared by ad hoc teams (``scratch_side``). Nothing links its matches,
so each gets its own id. The same applies to placeholders such as ``nan``.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    trim,
    unix_date,
    when,
    xxhash64,
)

from pitchledger.functions.names import is_placeholder, name_key, strip_trailing_remark
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.similarity import find_similar_texts
from pitchledger.operators.skew import Lookup, join_lookup, apply_by_group_size, sift
from pitchledger.operators.spellings import popularity_sort_key
from pitchledger.schema import FIXTURE_KEY, SCORE_COLUMNS
from pitchledger.sources.storage import materialize, scratch_tables


@dataclass(frozen=True)
class EntityResolutionConfig:
    """Thresholds for merging and splitting team names.

    Attributes:
        established_mentions: a name key with at least this many mentions is never treated as a typo.
        typo_ratio: minimum ratio of the correct name's mentions to the misspelled name's.
        letters_per_edit: number of characters a name needs for each allowed edit.
        min_clashes: minimum number of days with conflicting matches needed to split a name.
        min_clash_share: minimum fraction of the period's match days that must have a conflict.
    """

    established_mentions: int = 10
    typo_ratio: int = 4
    letters_per_edit: int = 5
    min_clashes: int = 8
    min_clash_share: float = 0.05

    def too_many(self, conflict_count, day_count):
        """Return whether the conflicts meet both split thresholds. Accepts numbers or columns."""
        return (conflict_count >= self.min_clashes) & (
            conflict_count >= self.min_clash_share * day_count
        )


def resolve_clubs(
    sources: Mapping[str, DataFrame],
    config: EntityResolutionConfig = EntityResolutionConfig(),
) -> DataFrame:
    """Assign a ``club_id`` and ``club_name`` to both sides of each distinct fixture in the sources.

    ``resolution`` is one of ``canonical``, ``variant``, ``misspelling``, ``namesake``,
    ``scratch_side`` or ``unnamed``. Ids are hashes of the resolved identity, so they are stable
    across runs.
    """
    tagged_dfs = (
        matches.select(*FIXTURE_KEY, *SCORE_COLUMNS, lit(1 << bit).alias("seen_in"))
        for bit, matches in enumerate(sources.values())
    )
    mentions = explode_team_mentions(
        _distinct_fixtures(reduce(DataFrame.unionByName, tagged_dfs))
    )
    join_keys = ["team", "competition_id"]
    mention_counts = materialize(mentions.groupBy(*join_keys).count())
    spellings = _merge_spellings(
        mention_counts.withColumnRenamed("count", "mentions"), config
    )
    ambiguous_names = _resolve_ambiguous_names(
        mentions, _find_split_candidates(mentions, spellings.table, config), config
    )

    # Most mentions use the canonical club name and need no lookup, so join only the rest.
    overrides = Lookup.of(
        spellings.join_onto(mention_counts, ["team"])
        .join(ambiguous_names.table, join_keys, "left")
        .where((col("spelling") != "canonical") | col("shared").isNotNull())
    )
    lookup_candidates, canonical_mentions = sift(mentions, overrides.table, join_keys)
    override_lookup = overrides.view(lambda df: df.drop("count", "mentions"))
    defaults = {
        "club_id": md5(_team_key()),
        "club_name": "team",
        "spelling": lit("canonical"),
    }
    resolved = (
        override_lookup.join_onto(lookup_candidates, join_keys, "left", mention_counts)
        .unionByName(canonical_mentions, allowMissingColumns=True)
        .withColumns({name: coalesce(name, value) for name, value in defaults.items()})
    )

    resolution_override = when(col("spelling") == "unnamed", "unnamed").otherwise(
        col("shared")
    )
    per_match_id = md5(to_json(struct("club_id", *FIXTURE_KEY, "side")))
    club_id_override = when(
        resolution_override.isin("unnamed", "scratch_side"), per_match_id
    )
    source_names = (
        when(bit_get("seen_in", lit(bit)) == 1, name)
        for bit, name in enumerate(sources)
    )
    return resolved.select(
        *FIXTURE_KEY,
        "side",
        "team",
        coalesce(club_id_override, "own_id", "club_id").alias("club_id"),
        coalesce("own_name", "club_name").alias("club_name"),
        coalesce(resolution_override, "spelling").alias("resolution"),
        concat_ws(",", *source_names).alias("sources"),
    )


def _distinct_fixtures(reports: DataFrame) -> DataFrame:
    """Deduplicate fixtures, co-locating each non-skewed competition and thus its team names."""

    def deduplicate(df: DataFrame) -> DataFrame:
        score_hash = F.min(F.hash(*SCORE_COLUMNS)).alias("score")
        return df.groupBy(*FIXTURE_KEY).agg(
            bit_or("seen_in").alias("seen_in"), score_hash
        )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate(df.repartition("competition_id"))

    with scratch_tables(reports.sparkSession) as store:
        fixtures = apply_by_group_size(
            store(reports),
            ["competition_id"],
            repartition_and_deduplicate,
            deduplicate,
            stored=True,
        )
        return materialize(fixtures)


def _team_key() -> Column:
    return coalesce(
        nullif(name_key(strip_trailing_remark("team")), lit("")), col("team")
    )


def _merge_spellings(
    mention_counts: DataFrame, config: EntityResolutionConfig
) -> Lookup:
    """Map each raw ``team`` to its ``club_id``, canonical club name and ``spelling`` category."""
    names = materialize(
        mention_counts.groupBy("team")
        .agg(*sum_columns("mentions"))
        .withColumns({"key": _team_key(), "folded": lower(trim("team"))})
    )
    name_keys = materialize(
        names.groupBy("key").agg(
            F.sum("mentions").alias("weight"),
            F.min(popularity_sort_key())["team"].alias("club_name"),
        )
    )
    name_stats = (
        mention_counts.drop("mentions").join(names, "team").join(name_keys, "key")
    )
    corrections = _find_typo_corrections(
        materialize(
            name_stats.select("competition_id", "folded", "key", "weight").distinct()
        ),
        config,
    )
    spelling_category = (
        when(is_placeholder("team"), "unnamed")
        .when(col("meant").isNotNull(), "misspelling")
        .when(col("team") == col("club_name"), "canonical")
        .otherwise("variant")
    )
    return Lookup.of(
        join_lookup(names, corrections, "key")
        .withColumn("club", coalesce("meant", "key"))
        .join(name_keys.select(col("key").alias("club"), "club_name"), "club")
        .withColumns({"club_id": md5("club"), "spelling": spelling_category})
        .select("team", "mentions", "club_id", "club_name", "spelling")
    )


def _find_typo_corrections(
    name_stats: DataFrame, config: EntityResolutionConfig
) -> DataFrame:
    """Map each rare ``key`` that looks like a typo to the best frequent match, as ``meant``."""
    is_frequent = col("weight") >= config.established_mentions
    rare_names = name_stats.where(~is_frequent).withColumnRenamed("folded", "probe")
    frequent_names = name_stats.where(is_frequent).toDF(
        "competition_id", "known", "meant", "meant_weight"
    )

    def extract_digits(column: str) -> Column:
        return regexp_replace(column, "[^0-9]", "")

    def count_words(column: str) -> Column:
        return regexp_count(column, lit(r"\S+"))

    # "United 2" and "United 3", or "United" and "United B", are different teams, not typos.
    has_different_number = (
        length(extract_digits("probe")) == length(extract_digits("known"))
    ) & (extract_digits("probe") != extract_digits("known"))
    typo_candidates = find_similar_texts(
        rare_names.select("probe").distinct(), frequent_names.select("known").distinct()
    ).where(
        (col("distance") * config.letters_per_edit <= length("known"))
        & (count_words("probe") <= count_words("known"))
        & ~has_different_number
    )
    best_candidate = F.min(
        struct("distance", (-col("meant_weight")).alias("rarity"), "meant")
    )
    return (
        typo_candidates.join(rare_names, "probe")
        .join(frequent_names, ["competition_id", "known"])
        .where(col("meant_weight") >= col("weight") * config.typo_ratio)
        .groupBy("key")
        .agg(best_candidate["meant"].alias("meant"))
    )


def _match_hash() -> Column:
    # A match is duplicated when sources spell the opponent differently, but side and score agree.
    return xxhash64("competition_id", "side", "score")


def _find_split_candidates(
    mentions: DataFrame, spellings: DataFrame, config: EntityResolutionConfig
) -> Lookup:
    """Return the ``team`` and ``club_id`` of merged names that may have enough conflicts to split.

    To avoid joining the matches, conflicts are counted by a short hash of the uncorrected name key,
    and each misspelled mention counts as one more. Both approximations can only add false positives.
    """
    club_hash = F.hash("club_id").alias("club")
    conflicts = (
        mentions.withColumn("club_id", md5(_team_key()))
        .groupBy(club_hash, "match_date")
        .agg((F.min(_match_hash()) != F.max(_match_hash())).alias("clash"))
        .where("clash")
        .select("club", lit(1).alias("clashes"))
    )
    misspellings = spellings.where(col("club_id") != md5(_team_key())).select(
        club_hash, "mentions"
    )
    conflict_counts = (
        conflicts.union(misspellings).groupBy("club").agg(*sum_columns("clashes"))
    )
    candidate_clubs = conflict_counts.where(col("clashes") >= config.min_clashes)
    names = spellings.select("team", "club_id", club_hash)
    return Lookup.of(names.join(candidate_clubs, "club", "left_semi").drop("club"))


def _resolve_ambiguous_names(
    mentions: DataFrame, split_candidates: Lookup, config: EntityResolutionConfig
) -> Lookup:
    """Resolve merged names that refer to multiple clubs, per ``team`` and competition."""
    match_hash = _match_hash()
    has_conflict = (F.min(match_hash) != F.max(match_hash)).alias("clash")
    conflict_count = count_if("clash")
    # A stint is one spelling in one competition. Its calendar has an entry per day, not per match.
    stints = (
        split_candidates.join_onto(mentions, ["team"])
        .groupBy(
            "club_id", "team", "competition_id", unix_date("match_date").alias("day")
        )
        .agg(has_conflict, F.min(match_hash).alias("match"))
        .groupBy("club_id", "team", "competition_id")
        .agg(
            config.too_many(conflict_count, count("*")).alias("lent"),
            collect_list(array("day", "match")).alias("calendar"),
        )
    )
    resolutions = stints.groupBy("club_id").applyInArrow(
        lambda key, table: _split_into_clubs(key[0].as_py(), table.to_pylist(), config),
        "team string, competition_id bigint, own_id string, own_name string, shared string",
    )
    return Lookup.of(resolutions.withColumn("own_id", md5("own_id")))


def _split_into_clubs(
    club_id: str, stints: list[dict], config: EntityResolutionConfig
) -> pa.Table:
    """Cluster the stints of one merged name into clubs. The largest keeps the original id."""
    ad_hoc_competitions = {stint["competition_id"] for stint in stints if stint["lent"]}
    rows = [
        s | {"shared": "scratch_side"}
        for s in stints
        if s["competition_id"] in ad_hoc_competitions
    ]
    spelling_groups = _group_compatible_stints(
        [s for s in stints if s["competition_id"] not in ad_hoc_competitions],
        "team",
        config,
    )
    for group_index, spelling_group in enumerate(spelling_groups):
        clubs = _group_compatible_stints(spelling_group, "competition_id", config)
        for club in clubs if len(clubs) > 1 or len(spelling_groups) > 1 else []:
            primary_stint = min(
                club,
                key=lambda s: (-len(s["calendar"]), s["team"], s["competition_id"]),
            )
            overrides = {"own_name": primary_stint["team"]}
            if group_index or club is not clubs[0]:
                overrides["own_id"] = (
                    f"{club_id} {primary_stint['competition_id']} {primary_stint['team']}"
                )
            for stint in club:
                spelling_category = (
                    "canonical" if stint["team"] == primary_stint["team"] else "variant"
                )
                rows.append(
                    stint
                    | overrides
                    | {"shared": "namesake" if len(clubs) > 1 else spelling_category}
                )
    string_fields = [
        (name, pa.string()) for name in ("team", "own_id", "own_name", "shared")
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([("competition_id", pa.int64()), *string_fields])
    )


def _group_compatible_stints(
    stints: list[dict], by: str, config: EntityResolutionConfig
) -> list[list[dict]]:
    """Bucket stints on ``by``, then merge each bucket into the first non-conflicting group.

    Buckets with the most match days are assigned first.
    """
    buckets = defaultdict(lambda: ([], defaultdict(set)))
    for stint in stints:
        members, schedule = buckets[stint[by]]
        members.append(stint)
        for day, match_hash in stint["calendar"]:
            schedule[day].add(match_hash)

    groups = []
    for bucket_key in sorted(buckets, key=lambda k: (-len(buckets[k][1]), k)):
        members, schedule = buckets[bucket_key]
        compatible_group = next(
            (
                group
                for group in groups
                if not _has_schedule_conflict(schedule, group[1], config)
            ),
            None,
        )
        if compatible_group is None:
            groups.append(buckets[bucket_key])
            continue
        compatible_group[0].extend(members)
        for day, match_hashes in schedule.items():
            compatible_group[1][day] |= match_hashes
    return [members for members, _ in groups]


def _has_schedule_conflict(
    left: dict[int, set], right: dict[int, set], config: EntityResolutionConfig
) -> bool:
    """Return whether two schedules conflict too often within their overlapping date range."""
    conflict_count = sum(
        left[day].isdisjoint(right[day]) for day in left.keys() & right.keys()
    )
    overlap_start = max(min(left), min(right))
    overlap_end = min(max(left), max(right))
    return config.too_many(
        conflict_count,
        sum(overlap_start <= day <= overlap_end for day in left.keys() | right.keys()),
    )
