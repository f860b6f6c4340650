"""Probabilistic record linkage for accounts that exact email matching may miss.

Labels come from the student number `sis_user_id`. It is not a feature, so the model can also score
pairs without one. Equal numbers confirm a match, but a person's second account may have been given
a new number. Probabilities are therefore calibrated, following Elkan and Noto (2008), by how often the
numbers agree for known matches: pairs that are the only two accounts sharing an email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook import entities
from rollbook.functions.emails import all_emails, first_email
from rollbook.functions.sql import exprs, let, to_json
from rollbook.functions.text import normalize_text
from rollbook.models.logistic import fit_probability
from rollbook.operators.groups import with_group_totals
from rollbook.operators.identity import near_duplicate_emails, primary_accounts
from rollbook.operators.joins import fan_out, lookup
from rollbook.runtime import checkpoint, stage_with_metrics, union_all

# Match conditions between accounts a and b, strongest first.
_MATCH_FEATURES = {
    "email_exact": "a.email_normalized = b.email_normalized",
    "shared_address": "arrays_overlap(a.addresses, b.addresses)",
    "shared_login": "arrays_overlap(a.logins, b.logins)",
    "email_typo": "levenshtein(a.email_normalized, b.email_normalized, 1) = 1",
    "same_name": "a.name = b.name",
}

# Conditions that explain why one person's accounts might not share an email address.
_MISMATCH_FEATURES = {
    "changed_login": "size(a.logins) > 1 OR size(b.logins) > 1",
    "lacks_email": "a.email_normalized IS NULL OR b.email_normalized IS NULL",
}

# Columns whose similarity scores are also used as features.
_SIMILARITY_COLUMNS = ("name", "email_normalized")

_BLOCKING_KEY = ("kind", "trait")

# Blocks up to this size get a full pairwise comparison.
_SMALL_BLOCK_LIMIT = 17


def match_accounts(raw_users: DataFrame, min_similarity: float = 0.4) -> DataFrame:
    """Return links from a `user_id` to a lower `matched_user_id`, with a `match_method` and a 0-100 confidence.

    Accounts are blocked on email address, login, name, and name plus login. Within a block, accounts share a profile
    if they have the same name, email and changed-login flag. A profile with more than 17 accounts is treated as a
    placeholder: each account is linked to the profile's leader, which represents it against other profiles.

    Blocks with up to 17 profiles are compared pairwise. Larger blocks, whatever their size, compare every pair whose
    names (or email local parts, in a name block) have a trigram Jaccard similarity of at least `min_similarity`.
    A threshold of 0 compares all pairs. In a name block, an account without an email is compared with all others.

    Every account is also compared with its block's anchor, and emails one typo apart are compared with each other.
    The anchor or leader is the account with the lowest id, preferring those with a student number. The model learns
    to down-weight matches from large blocks (high `holders`).
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError("min_similarity must lie between 0 and 1")
    accounts = _extract_account_attributes(raw_users)
    pairs = candidates = checkpoint(_candidate_pairs(accounts, min_similarity))
    for side, key in (("a", "user_id"), ("b", "matched_user_id")):
        pairs = lookup(
            pairs,
            accounts.selectExpr(f"user_id AS {key}", f"struct(*) AS {side}"),
            [key],
            same_keys=candidates,
        )
    features_df = checkpoint(
        pairs.selectExpr(
            "user_id",
            "matched_user_id",
            "holders",
            "a.student_number = b.student_number AS same_number",
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in (_MATCH_FEATURES | _MISMATCH_FEATURES).items()
            ),
            *(
                f"{_jaccard_similarity(f'a.{name}', f'b.{name}')} AS {name}_similarity"
                for name in _SIMILARITY_COLUMNS
            ),
        )
    )
    flags = [f"int({name})" for name in _MATCH_FEATURES | _MISMATCH_FEATURES]
    features = [
        *flags,
        *(f"{name}_similarity" for name in _SIMILARITY_COLUMNS),
        "ln(holders)",
    ]
    probability = fit_probability(
        features_df.filter("same_number IS NOT NULL"), "same_number", features
    )
    (label_frequency,) = (
        features_df.filter("email_exact AND holders = 2")
        .selectExpr(f"avg({probability})")
        .first()
    )
    confidence = f"least(({probability}) / {label_frequency or 1:.6g}D, 1)"
    method_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in _MATCH_FEATURES)
    return features_df.selectExpr(
        "user_id",
        "matched_user_id",
        f"CASE {method_cases} END AS match_method",
        "holders",
        f"CAST(100 * {confidence} + 0.5 AS int) AS match_confidence",
    )


def _trigram_hashes(text: str) -> str:
    return let(
        f"split({text}, '')",
        lambda chars: f"transform({chars}, (_c, _at) -> hash(slice({chars}, _at + 1, 3)))",
    )


def _jaccard_similarity(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of two strings' character trigrams, or 0 if either is null."""

    def build_expr(pair: str) -> str:
        return f"try_divide(size(array_intersect({pair}[0], {pair}[1])), size(array_union({pair}[0], {pair}[1])))"

    return f"if({left} IS NULL OR {right} IS NULL, 0, {let(f'array({_trigram_hashes(left)}, {_trigram_hashes(right)})', build_expr)})"


def _extract_account_attributes(raw_users: DataFrame) -> DataFrame:
    """Extract each user's match attributes. `logins` holds the login id and email local parts, without plus tags."""
    users = entities.users(
        raw_users,
        email_normalized=first_email,
        addresses=all_emails,
        name=lambda payload: normalize_text(payload.field("name").text()),
        login=lambda payload: normalize_text(payload.field("login_id").text()),
        student_number=lambda payload: normalize_text(
            payload.field("sis_user_id").text()
        ),
    )
    logins_expr = "transform(array_append(addresses, login), one -> regexp_extract(one, '^[^@+]*', 0))"
    return users.selectExpr(
        "*", f"array_distinct(filter({logins_expr}, one -> one != '')) AS logins"
    )


def _candidate_pairs(accounts: DataFrame, min_similarity: float) -> DataFrame:
    """Generate the candidate pairs. `holders` is the size of the smallest block that produced each pair."""
    blocks, metrics = stage_with_metrics(
        _build_blocks(accounts).selectExpr(
            "*", f"profiles > {_SMALL_BLOCK_LIMIT} AND {min_similarity} > 0 AS crowded"
        ),
        "count_if(crowded) AS crowded",
    )
    representatives = blocks.filter(
        f"alike <= {_SMALL_BLOCK_LIMIT} OR user_id = leader.user_id"
    )
    pair_dfs = [
        blocks.selectExpr(
            "user_id",
            "holders",
            "explode(array(anchor.user_id, leader.user_id)) AS other",
        ),
        near_duplicate_emails(primary_accounts(accounts)).selectExpr(
            "user_id_b AS user_id", "user_id_a AS other", "2L AS holders"
        ),
        _unfiltered_pairs(representatives),
    ]
    if metrics["crowded"]:
        pair_dfs.append(
            _similar_pairs(
                representatives.filter("crowded AND text IS NOT NULL"), min_similarity
            )
        )
    return (
        union_all(pair_dfs)
        .filter("user_id != other")
        .selectExpr(
            "greatest(user_id, other) AS user_id",
            "least(user_id, other) AS matched_user_id",
            "holders",
        )
        .groupBy("user_id", "matched_user_id")
        .agg(*exprs("min(holders) AS holders"))
    )


def _build_blocks(accounts: DataFrame) -> DataFrame:
    """Return one row per account and shared blocking key, with the `text` to compare within that block.

    Each row carries its block's `anchor`, account count (`holders`) and profile count (`profiles`), as well as its
    `profile` with that profile's `leader` and account count (`alike`).
    """
    blocking_keys_expr = """map('address', addresses, 'login', logins, 'name', array(name),
        'both', transform(logins, login -> concat(name, '@', login)))"""
    exploded_df = accounts.selectExpr(
        "*", f"explode({blocking_keys_expr}) AS (kind, traits)"
    ).selectExpr(
        "user_id",
        "student_number IS NULL AS unnumbered",
        f"{to_json('struct(name, email_normalized, size(logins) > 1)')} AS profile",
        "if(kind = 'name', regexp_extract(email_normalized, '^[^@+]*', 0), name) AS text",
        "kind",
        "explode(traits) AS trait",
    )
    first_agg = ("min", "struct(unnumbered, user_id)")
    count_agg = ("sum", "1")
    blocks = with_group_totals(
        exploded_df,
        _BLOCKING_KEY,
        "user_id",
        {"anchor": first_agg, "holders": count_agg},
    )
    shared_blocks, _ = stage_with_metrics(blocks.filter("holders > 1"))
    with_leaders, _ = stage_with_metrics(
        with_group_totals(
            shared_blocks,
            [*_BLOCKING_KEY, "profile"],
            "user_id",
            {"leader": first_agg, "alike": count_agg},
        )
    )
    return with_group_totals(
        with_leaders,
        _BLOCKING_KEY,
        "user_id",
        {"profiles": ("sum", "int(user_id = leader.user_id)")},
    )


def _unfiltered_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each account with those sharing its profile, without a similarity filter.

    An account is paired with its whole block if the block is not `crowded`, or if it has no email in a name block.
    """
    compare_all = "NOT crowded OR (kind = 'name' AND text IS NULL)"
    left = blocks.selectExpr(
        *_BLOCKING_KEY, "user_id", "holders", "explode(array('', profile)) AS block"
    )
    right = blocks.selectExpr(
        *_BLOCKING_KEY, "user_id AS other", f"if({compare_all}, '', profile) AS block"
    )
    return fan_out(left, right, [*_BLOCKING_KEY, "block"]).select(
        "user_id", "other", "holders"
    )


def _similar_pairs(blocks: DataFrame, min_similarity: float) -> DataFrame:
    """Return all pairs in a block whose `text` similarity is at least `min_similarity`, possibly with duplicates.

    Uses prefix filtering: a qualifying pair shares at least that fraction of each text's trigrams. With trigrams
    sorted rarest first, the first shared one lies in a known prefix of both, so joining on prefixes misses no pair.
    """
    join_key = [*_BLOCKING_KEY, "triple"]
    threshold = f"{min_similarity}BD"
    trigrams = blocks.selectExpr(
        *_BLOCKING_KEY,
        "user_id",
        "holders",
        f"explode(array_distinct({_trigram_hashes('text')})) AS triple",
    )
    sorted_trigrams, _ = stage_with_metrics(
        with_group_totals(trigrams, join_key, "user_id", {"uses": ("sum", "1")})
        .groupBy(*_BLOCKING_KEY, "user_id", "holders")
        .agg(*exprs("sort_array(collect_list(struct(uses, triple))).triple AS triples"))
    )
    prefix_expr = f"explode(slice(triples, 1, size(triples) - int(ceil({threshold} * size(triples))) + 1)) AS triple"
    left = sorted_trigrams.selectExpr("*", prefix_expr)
    right = sorted_trigrams.selectExpr(
        *_BLOCKING_KEY, "user_id AS other", "triples AS others", prefix_expr
    )
    is_similar = f"size(array_intersect(triples, others)) >= {threshold} * size(array_union(triples, others))"
    # Spark estimates an exploded DataFrame's size from its input, so prevent a broadcast based on that estimate.
    joined_df = fan_out(left, right.hint("shuffle_merge"), join_key)
    return joined_df.filter(f"user_id > other AND {is_similar}").select(
        "user_id", "other", "holders"
    )
