"""Entity resolution for author names.

A spelling of the form 'Family, Given' is a *full name* and identifies one person; people with the same full
name are not distinguished. Any other spelling ('Given Family', 'Family, G.', 'Family') may be a variant of
several full names, so each mention is resolved using its project's features (``clue``): co-authors and
keywords that appear on the projects of exactly one candidate. Mentions are never compared pairwise.

All features are used, regardless of project size. Projects with identical feature sets are processed once, as
a ``team``. A spelling's largest team is not exploded; it is only probed for the features of its other teams.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import words
from gleanery.operators.joins import skew_join, union_all
from gleanery.operators.partners import set_fingerprint
from gleanery.operators.picks import last_per_key
from gleanery.reports.keywords import normalize_keywords
from gleanery.storage.scratch import stage

# The weight of a feature shared by 16 projects. On their own, more frequent features cause too many false matches.
_MIN_EVIDENCE = 0.25


def resolve_persons(persons: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each person row that has a name, with its resolved person and the ``basis`` of the match.

    ``person_id`` is the person's lowest row id and ``person_name`` the spelling of their first full name.
    ``basis`` is 'full name', 'evidence' (they have a majority of the feature weight, given in ``evidence``),
    'only candidate' (the spelling is their full name reordered, or their family name is unique) or
    'unresolved' (the spelling is treated as a separate person).
    """
    mentions = stage(_with_normalized_name(persons))
    variants = (
        mentions.filter("NOT is_full").select("project_id", "spelling").distinct()
    )
    full_names = mentions.filter("is_full").withColumnRenamed("spelling", "person")
    aliases = full_names.select(
        "project_id", "person", F.explode("variants").alias("spelling")
    )
    candidates = stage(
        skew_join(
            aliases, variants.select("spelling").distinct(), ["spelling"], "left_semi"
        )
    )

    vote_winners = _resolve_by_weighted_vote(
        variants, candidates, *_build_teams_and_evidence(mentions, keywords)
    )
    with_votes = skew_join(
        mentions.drop("family", "variants"),
        vote_winners,
        ["project_id", "spelling"],
        "left",
    )
    basis = (
        F.when(F.col("is_full"), "full name")
        .when(F.col("person").isNotNull(), "evidence")
        .when(F.col("sole_person").isNotNull(), "only candidate")
        .otherwise("unresolved")
    )
    resolved = stage(
        skew_join(
            with_votes,
            _resolve_sole_candidates(candidates, full_names),
            ["spelling"],
            "left",
        ).withColumns(
            {"basis": basis, "person": F.coalesce("person", "sole_person", "spelling")}
        )
    )
    canonical_persons = resolved.groupBy("person").agg(
        F.min("id").alias("person_id"),
        F.min_by("name", F.struct(~F.col("is_full"), "id")).alias("person_name"),
    )
    evidence = F.coalesce("evidence", F.lit(0.0)).alias("evidence")
    return skew_join(resolved, canonical_persons, ["person"]).select(
        "id", "project_id", "name", "person_id", "person_name", "basis", evidence
    )


def _with_normalized_name(persons: DataFrame) -> DataFrame:
    """Add ``spelling`` (normalized for case and punctuation), the ``is_full`` flag and each full name's ``variants``."""
    name = F.col("name")
    given_words = F.when(
        name.contains(","), words(F.substr(name, F.instr(name, ",")))
    ).otherwise(F.array())
    name_parts = persons.withColumns(
        {
            "family": F.array_join(words(F.substring_index(name, ",", 1)), " "),
            "given": F.array_join(given_words, " "),
            "initials": F.array_join(
                F.transform(given_words, lambda word: F.left(word, F.lit(1))), " "
            ),
        }
    )
    is_full = (F.col("family") != "") & (F.col("given") != F.col("initials"))
    given_forms = ("given", "initials", F.left("given", F.lit(1)))
    orderings = (
        F.concat_ws(" ", *pair)
        for given in given_forms
        for pair in ((given, "family"), ("family", given))
    )
    without_comma = F.trim(F.concat_ws(" ", "family", "given"))
    spelling = F.when(is_full, F.concat_ws(", ", "family", "given")).otherwise(
        without_comma
    )
    return name_parts.select(
        "id",
        "project_id",
        "name",
        "family",
        spelling.alias("spelling"),
        is_full.alias("is_full"),
        F.when(is_full, F.array_distinct(F.array("family", *orderings))).alias(
            "variants"
        ),
    ).filter(name.rlike(r"[\p{L}\p{Nd}]"))


def _build_teams_and_evidence(
    mentions: DataFrame, keywords: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each project's ``team`` and ``size``, and each team's features, whose ``weight`` falls with frequency."""
    author_features = mentions.select(
        "project_id", F.xxhash64(F.lit("person"), "spelling").alias("clue")
    )
    keyword_features = normalize_keywords(keywords).select(
        "project_id", F.xxhash64(F.lit("keyword"), "keyword")
    )
    features = stage(author_features.union(keyword_features).distinct())
    teams = stage(
        features.groupBy("project_id").agg(
            set_fingerprint("clue").alias("team"), F.count("*").alias("size")
        )
    )
    weight = (1 / F.log2("count")).cast("decimal(7,6)").alias("weight")
    shared = skew_join(
        features,
        features.groupBy("clue").count().filter("count > 1").select("clue", weight),
        ["clue"],
    )
    representative_projects = teams.groupBy("team").agg(
        F.min("project_id").alias("project_id")
    )
    return teams, stage(
        skew_join(shared, representative_projects, ["project_id"]).drop("project_id")
    )


def _unambiguous_keys(candidates: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that map to exactly one ``person``, along with that person."""
    bounds = candidates.groupBy(*keys).agg(
        F.min("person").alias("person"), F.max("person").alias("last_person")
    )
    return bounds.filter("person = last_person").drop("last_person")


def _resolve_sole_candidates(candidates: DataFrame, full_names: DataFrame) -> DataFrame:
    """Return the ``sole_person`` for each variant that can be resolved without evidence."""
    unique_family_names = _unambiguous_keys(full_names, "family").select(
        "person", F.lit(True).alias("has_rare_family")
    )
    is_unabbreviated = F.length("spelling") == F.length("person") - 1
    return (
        _unambiguous_keys(candidates, "spelling")
        .join(unique_family_names, "person", "left")
        .filter(is_unabbreviated | F.col("has_rare_family"))
        .select("spelling", F.col("person").alias("sole_person"))
    )


def _evidence_by_spelling(spelling_teams: DataFrame, features: DataFrame) -> DataFrame:
    """Return the features of each (spelling, team). The largest team keeps only those shared with another team."""
    largest_teams = spelling_teams.groupBy("spelling").agg(
        F.max(F.struct("size", "team"))["team"].alias("widest")
    )
    smaller_teams = skew_join(spelling_teams, largest_teams, ["spelling"]).filter(
        "team != widest"
    )
    expanded = stage(skew_join(smaller_teams, features, ["team"]))
    probes = expanded.select(
        "spelling", "clue", F.col("widest").alias("team")
    ).distinct()
    matched = skew_join(
        skew_join(probes, features, ["team", "clue"]),
        spelling_teams,
        ["spelling", "team"],
    )
    return union_all([expanded, matched])


def _resolve_by_weighted_vote(
    variants: DataFrame, candidates: DataFrame, teams: DataFrame, features: DataFrame
) -> DataFrame:
    """Resolve each variant mention to the ``person`` with over half of its discriminative feature weight."""
    team_keys = ["spelling", "team"]
    grouped = skew_join(
        union_all([variants, candidates]), teams, ["project_id"]
    ).groupBy(*team_keys, "size")
    bounds = F.min("person").alias("first"), F.max("person").alias("last")
    evidence = _evidence_by_spelling(
        stage(grouped.agg(*bounds, F.bool_or(F.isnull("person")).alias("has_variant"))),
        features,
    )
    discriminative = (
        evidence.groupBy("spelling", "clue")
        .agg(
            F.min("first").alias("person"),
            F.max("last").alias("last_person"),
            F.count("*").alias("teams"),
        )
        .filter("person = last_person AND teams > 1")
    )
    votes = skew_join(
        evidence.filter("has_variant"), discriminative, ["spelling", "clue"]
    ).groupBy(*team_keys, "person")
    votes = votes.agg(F.sum("weight").alias("evidence"))
    top_candidates = last_per_key(
        votes, team_keys, ["evidence"], all_evidence=F.sum("evidence")
    )
    winners = top_candidates.filter("2 * evidence > all_evidence").filter(
        F.col("evidence") >= _MIN_EVIDENCE
    )
    resolved = skew_join(skew_join(variants, teams, ["project_id"]), winners, team_keys)
    return resolved.select(
        "project_id", "spelling", "person", F.col("evidence").cast("double")
    )
