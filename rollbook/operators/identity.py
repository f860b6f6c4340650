"""Identity resolution: match accounts to people by email address."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rollbook import entities
from rollbook.functions.emails import all_emails, first_email
from rollbook.functions.sql import exprs, let, time_literal
from rollbook.operators.components import connected_components
from rollbook.operators.groups import with_group_totals
from rollbook.runtime import checkpoint, repartition_across_cores

# Constant columns added to identity map rows and exception rows.
_MATCH_COLUMNS = ("'email_exact' AS match_method", "100 AS match_confidence")
_DUPLICATE_COLUMNS = ("'duplicate_email' AS reason", "'warn' AS severity")

_HASH_BLOCK_SIZE = 512


def user_emails(raw_users: DataFrame) -> DataFrame:
    """Return each `user_id` with its `email_normalized`, which is null if the payload has no address."""
    return entities.users(raw_users, email_normalized=first_email)


def user_addresses(raw_users: DataFrame) -> DataFrame:
    """Return each `user_id` with an array of all email `addresses` in its payload."""
    return entities.users(raw_users, addresses=all_emails)


def primary_accounts(emails: DataFrame) -> DataFrame:
    """Return the primary account (lowest `user_id`) for each email. Each one represents a student."""
    non_null_emails = emails.filter("email_normalized IS NOT NULL")
    return non_null_emails.groupBy("email_normalized").agg(
        *exprs("min(user_id) AS user_id")
    )


def with_primary_user_id(emails: DataFrame) -> DataFrame:
    """Add each email's `primary_user_id`, dropping users without an email. `emails` is read twice."""
    return with_group_totals(
        emails, ["email_normalized"], "user_id", {"primary_user_id": ("min", "user_id")}
    )


def identity_map_rows(resolved: DataFrame) -> DataFrame:
    """Return identity map rows for the primary accounts in the output of `with_primary_user_id`."""
    return (
        resolved.filter("user_id = primary_user_id")
        .drop("primary_user_id")
        .selectExpr("*", *_MATCH_COLUMNS)
    )


def exception_rows(resolved: DataFrame) -> DataFrame:
    """Return non-primary accounts for triage. Their activity is not attributed to the primary account."""
    return resolved.filter("user_id != primary_user_id").selectExpr(
        "*", *_DUPLICATE_COLUMNS
    )


def stale_rows(
    identity_map: DataFrame, exceptions: DataFrame, last_run_at: datetime
) -> DataFrame:
    """Return stored rows not written by the last run, with a `cause` of 'demoted', 'promoted' or 'lost_email'."""
    identities = union_identity_tables(identity_map, exceptions)
    is_current = f"updated_at >= {time_literal(last_run_at)}"
    cause = "CASE now_in WHEN 'map' THEN 'promoted' WHEN 'exception' THEN 'demoted' ELSE 'lost_email' END"
    return (
        identities.filter(f"NOT {is_current}")
        .join(
            identities.filter(is_current).selectExpr("user_id", "target AS now_in"),
            "user_id",
            "left",
        )
        .selectExpr("target", "user_id", "email_normalized", f"{cause} AS cause")
    )


def union_identity_tables(identity_map: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Union both identity tables, setting `target` to 'map' or 'exception'."""
    return identity_map.selectExpr("*", "'map' AS target").unionByName(
        exceptions.selectExpr("*", "'exception' AS target"), allowMissingColumns=True
    )


def cluster_users(addresses: DataFrame) -> DataFrame:
    """Cluster users transitively by shared address, returning `user_id`, `cluster_id` (lowest id) and `cluster_size`.

    Users that share an address are each linked to the one with the lowest id instead of pairwise.
    """
    addresses = checkpoint(addresses)
    exploded = addresses.selectExpr("user_id", "explode(addresses) AS address")
    edges = with_group_totals(
        exploded, ["address"], "user_id", {"first_id": ("min", "user_id")}
    ).drop("address")
    members = checkpoint(
        connected_components(edges).selectExpr("node AS user_id", "component")
    )
    clusters = with_group_totals(
        members,
        ["component"],
        "user_id",
        {"least_id": ("min", "user_id"), "size": ("sum", "1")},
    )
    return addresses.join(clusters, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(least_id, user_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def near_duplicate_emails(students: DataFrame) -> DataFrame:
    """Return pairs of emails in the same domain whose local parts have a Levenshtein distance of 1.

    Deleting a character from a local part leaves a prefix and a suffix. A near-duplicate has the same
    prefix and suffix with a different character, or none, between them. Using these as the join key
    pairs only matching emails regardless of domain size: each key has at most one row per character
    of the alphabet. The key is hashed, so candidate pairs are then verified against the actual text.
    """
    emails = checkpoint(
        repartition_across_cores(students, "user_id").selectExpr(
            "user_id",
            "email_normalized AS email",
            "substring_index(email_normalized, '@', 1) AS mailbox",
            "substring_index(email_normalized, '@', -1) AS domain",
        )
    )

    def build_join_keys(deletion_widths: str) -> DataFrame:
        def build_splits(suffixes: str) -> str:
            split_struct = f"struct(cut AS cut, head AS head, get({suffixes}, cut + width) AS tail)"
            return (
                f"transform({_prefix_hashes('mailbox')}, (head, cut) -> {split_struct})"
            )

        suffix_hashes = f"reverse({let('reverse(mailbox)', _prefix_hashes)})"
        return (
            emails.selectExpr(
                "user_id",
                "mailbox",
                "xxhash64(domain) AS domain",
                f"explode(array({deletion_widths})) AS width",
            )
            .selectExpr(
                "user_id", "domain", f"inline({let(suffix_hashes, build_splits)})"
            )
            .filter("tail IS NOT NULL")
            .selectExpr("user_id", "cut", "xxhash64(domain, head, tail) AS hole")
        )

    pairs = (
        # Prevent a broadcast: Spark estimates the size of both sides from their input before the explode.
        build_join_keys("1")
        .hint("shuffle_merge")
        .join(
            build_join_keys("0, 1").withColumnRenamed("user_id", "other_id"),
            ["hole", "cut"],
        )
        .filter("user_id != other_id")
        .groupBy(
            *exprs(
                "least(user_id, other_id) AS user_id_a",
                "greatest(user_id, other_id) AS user_id_b",
            )
        )
        .agg(*exprs("min(cut) AS cut"))
    )
    for side in "ab":
        pairs = pairs.join(
            emails.toDF(*(f"{name}_{side}" for name in emails.columns)),
            f"user_id_{side}",
        )
    suffix_length = "greatest(length(email_a), length(email_b)) - cut - 1"
    verified = pairs.filter(
        f"""email_a != email_b AND abs(length(email_a) - length(email_b)) <= 1
        AND left(email_a, cut) = left(email_b, cut) AND right(email_a, {suffix_length}) = right(email_b, {suffix_length})"""
    )
    return verified.select("user_id_a", "user_id_b", "email_a", "email_b")


def _prefix_hashes(text: str) -> str:
    """Return SQL that hashes every prefix of `text`, empty prefix first, reusing the hash of preceding full blocks."""

    def hash_block_prefixes(block: str) -> str:
        lengths = f"sequence(0, length({block}.rest))"
        return f"transform({lengths}, _taken -> xxhash64({block}.before, _taken, left({block}.rest, _taken)))"

    block = f"struct(xxhash64(left({text}, _from)) AS before, substr({text}, _from + 1, {_HASH_BLOCK_SIZE - 1}) AS rest)"
    return f"flatten(transform(sequence(0, length({text}), {_HASH_BLOCK_SIZE}), _from -> {let(block, hash_block_prefixes)}))"
