"""Test the models against exact solutions or by their accuracy on held-out data."""

from __future__ import annotations

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from rollbook.models import durations, effects, matching, risk, segments
from rollbook.plans import models
from rollbook.plans.identity import email_discovery
from tests.builders import day, make_df, make_raw_df, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_score_effects_match_exact_ridge_solution(spark):
    rng = random.Random(5)
    rows = [
        (rng.randrange(30), rng.choice([0, 0, 0, *range(8)]), rng.gauss(70, 15))
        for _ in range(300)
    ]
    rows += [(30, 8, -1000.0), (30, 8, -1000.0)]
    null_rows = [(None, 1, 5.0), (1, None, 5.0), (31, 9, None)]
    effects_df = effects.score_effects(
        make_df(
            spark,
            rows + null_rows,
            user_id="bigint",
            assignment_id="bigint",
            score="double",
        )
    )

    design = np.array(
        [
            [*np.eye(9)[assignment_id], *np.eye(31)[user_id]]
            for user_id, assignment_id, _ in rows
        ]
    )
    scores = np.array([score for *_, score in rows])
    expected = scores.mean() + np.linalg.solve(
        design.T @ design + 5 * np.eye(40), design.T @ (scores - scores.mean())
    )
    _, _, counts, adjusted_scores = zip(*collect_sorted_rows(effects_df), strict=True)
    assert counts == tuple(design.sum(axis=0))
    assert adjusted_scores == pytest.approx(expected, abs=1e-6, rel=0)


def test_late_submission_model_meets_holdout_auc_threshold(spark, data_dir):
    result = models.late_submission_model(spark, data_dir).toPandas()
    assert len(result) > 1000 and result.late_probability.between(0, 1).all()
    assert roc_auc(result.is_late, result.late_probability) > 0.7


def test_late_probabilities_avoid_label_leakage_and_handle_unseen_ids(spark):
    def predictions(later_delay):
        train_rows = [(i, i % 2, 1, day(1 + i % 2), day(1)) for i in range(20)]
        holdout_rows = [
            (100 + user_id, user_id, course_id, day(9 + later_delay), day(9))
            for user_id, course_id in [(0, 1), (1, 1), (2, None)]
        ]
        submissions_df = make_df(
            spark,
            train_rows + holdout_rows,
            submission_id="bigint",
            user_id="bigint",
            course_id="bigint",
            submitted_at="time",
            due_at="time",
        )
        return [
            probability
            for _, probability in collect_sorted_rows(
                risk.predict_late_probabilities(submissions_df, day(5)),
                "user_id",
                "late_probability",
            )
        ]

    on_time_user_prob, late_user_prob, unseen_user_prob = predictions(later_delay=0)
    assert 0 < on_time_user_prob < unseen_user_prob < late_user_prob < 1
    assert predictions(later_delay=1) == [
        on_time_user_prob,
        late_user_prob,
        unseen_user_prob,
    ]


def test_dropout_model_meets_holdout_auc_threshold(spark, data_dir):
    result = models.enrollment_dropout_model(spark, data_dir).toPandas()
    labeled = result.dropna(subset="dropped")
    assert (
        result.dropout_probability.between(0, 1).all()
        and (labeled.enrollment_id % 5 == 0).all()
    )
    assert 200 < len(labeled) < len(result)
    assert roc_auc(labeled.dropped, labeled.dropout_probability) > 0.88


def test_run_duration_model_meets_holdout_error_threshold(spark, data_dir):
    result = models.run_duration_model(spark, data_dir).toPandas()
    assert len(result) > 100
    assert (
        (result.expected_ms - result.duration_ms).abs() / result.duration_ms
    ).median() < 0.2
    assert (result.is_slow == (result.duration_ms > 3 * result.expected_ms)).all()


@pytest.mark.parametrize(
    ("history", "expected_ms"), [([], 60_000), ([(0, "a.load", day(0), 5, 2000)], 2000)]
)
def test_predict_durations_handles_empty_or_single_run_history(
    spark, history, expected_ms
):
    holdout_rows = [
        (1, "b.load", day(9), 2**62, 10**9),
        (2, "unseen", day(9), 0, 1),
        (3, "b.load", day(9), None, 1),
    ]
    runs_df = make_df(
        spark,
        history + holdout_rows,
        job_run_id="bigint",
        job_name="string",
        start_time="time",
        records_read="bigint",
        duration_ms="bigint",
    )
    predictions_df = durations.predict_durations(
        runs_df.selectExpr("*", "'success' AS status"), day(5)
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, 10**9, pytest.approx(expected_ms), True),
        (2, 1, pytest.approx(expected_ms), False),
    ]


def test_segments_explain_most_variance_regardless_of_partitioning(
    spark, data_dir, configure
):
    result = (
        models.student_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    features = pd.concat(
        [np.log(result.submissions), result.avg_score, result.on_time_rate], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(result.segment).transform("mean")
    assert set(result.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() < 0.45 * (features**2).to_numpy().sum()

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_rows(
        models.student_segments(spark, data_dir), "user_id", "segment"
    ) == list(result.segment.items())


@pytest.mark.parametrize("scores", [[1.0], [1.0, 2.0], [1.0, 2.0, 2.001, 900.0]])
def test_up_to_k_distinct_points_get_separate_segments(spark, scores):
    rows = [
        (user_id, score, True)
        for user_id, score in enumerate([scores[0]] * 50 + scores)
    ] + [
        (None, 5.0, True),
        (99, None, True),
    ]
    score_segments = set(
        collect_sorted_rows(
            segments.student_segments(
                make_df(
                    spark,
                    rows,
                    user_id="bigint",
                    score="double",
                    on_time_flag="boolean",
                )
            ),
            "avg_score",
            "segment",
        )
    )
    assert sorted(score for score, _ in score_segments) == scores
    assert sorted(segment for _, segment in score_segments) == list(range(len(scores)))


def generate_account_pair(person_id):
    """Return two accounts as (ground-truth person ID, name, email) tuples.

    They belong either to the same person or to two people who share a name or a placeholder email.
    """
    name = f"Name {person_id}"
    local_part = f"m{person_id}.{person_id}"
    return {
        0: [
            (person_id, name, f"{local_part}@a.test"),
            (person_id, name.upper(), f"{local_part}+home@b.test"),
        ],
        1: [
            (person_id, name, f"{local_part}@a.test"),
            (person_id, name, f"x{local_part}@a.test"),
        ],
        2: [
            (person_id, name, f"{local_part}@a.test"),
            (-person_id, name, f"other.{local_part}@a.test"),
        ],
        3: [(person_id, name, "nobody@a.test"), (-person_id, None, "nobody@a.test")],
    }[person_id % 4]


def test_match_confidence_distinguishes_people_without_sis_user_id(spark):
    accounts = [
        account
        for person_id in range(1, 301)
        for account in generate_account_pair(person_id)
    ]
    payloads = [
        {
            "name": name,
            "email": email,
            "sis_user_id": person_id if user_id < 400 else None,
        }
        for user_id, (person_id, name, email) in enumerate(accounts)
    ]
    matches = matching.match_accounts(
        make_raw_df(spark, enumerate([*payloads, None, "{", {}]))
    ).toPandas()
    assert (
        matches.match_confidence.between(0, 100).all()
        and matches.match_method.notna().all()
    )

    holdout = matches[matches.user_id >= 400]
    person_ids = pd.Series([person_id for person_id, _, _ in accounts])
    is_same_person = holdout.user_id.map(person_ids) == holdout.matched_user_id.map(
        person_ids
    )
    assert roc_auc(is_same_person, holdout.match_confidence) > 0.9
    is_confident_fuzzy_match = (holdout.match_method != "email_exact") & (
        holdout.match_confidence >= 80
    )
    assert (
        is_confident_fuzzy_match.sum() > 30
        and is_same_person[is_confident_fuzzy_match].mean() > 0.9
    )


def collect_matched_pairs(spark, accounts, **options):
    raw_df = make_raw_df(
        spark, enumerate({"name": name, "email": email} for name, email in accounts)
    )
    return set(
        collect_sorted_rows(
            matching.match_accounts(raw_df, **options).select(
                "matched_user_id", "user_id"
            )
        )
    )


def test_large_blocks_retain_all_similar_pairs_and_placeholder_pairs_scale_linearly(
    spark, many_partitions
):
    # Synthetic accounts. The last two strings belong to the same person but sort to opposite ends of their block.
    rng = random.Random(1)
    texts = ["".join(rng.choices("bcdef", k=rng.randint(8, 14))) for _ in range(300)]
    texts += ["a.quillfeather", "zo.quillfeather"]
    same_name_accounts = [
        ("Sam Common", f"{text}@{rng.getrandbits(64):x}.test") for text in texts
    ]
    same_local_part_accounts = [
        (text, f"office@{rng.getrandbits(64):x}.test") for text in texts
    ]
    matched_pairs = collect_matched_pairs(
        spark,
        [
            *same_name_accounts,
            *same_local_part_accounts,
            ("Sam Common", None),
            *[("Nobody", "nobody@a.test")] * 500,
        ],
    )

    block_size = len(texts)
    trigrams = [{text[i : i + 3] for i in range(len(text))} for text in texts]
    pairs = combinations(enumerate(trigrams), 2)
    similar_pairs = {
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 2 * len(left | right)
    }
    assert (300, 301) in similar_pairs and len(similar_pairs) > 5
    block_pairs = similar_pairs | {(0, user_id) for user_id in range(1, block_size)}
    null_email_pairs = {(user_id, 2 * block_size) for user_id in range(block_size)}
    placeholder_pairs = {
        (2 * block_size + 1, 2 * block_size + 1 + offset) for offset in range(1, 500)
    }
    assert (
        matched_pairs
        == block_pairs
        | {(a + block_size, b + block_size) for a, b in block_pairs}
        | null_email_pairs
        | placeholder_pairs
    )


def test_zero_min_similarity_pairs_all_accounts_with_same_name(spark):
    # Synthetic accounts whose email local parts share no characters.
    accounts = [("Sam Common", f"{letter * 5}@a.test") for letter in ascii_lowercase]
    assert collect_matched_pairs(spark, accounts, min_similarity=0) == set(
        combinations(range(len(accounts)), 2)
    )


def test_placeholder_accounts_in_extracts_get_low_match_confidence(spark, data_dir):
    matches = models.identity_match_model(spark, data_dir).toPandas()
    emails = (
        email_discovery(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .email_normalized
    )
    is_placeholder = matches.user_id.map(emails) == emails.mode()[0]
    assert (
        matches.match_confidence[is_placeholder].max()
        < 50
        < matches.match_confidence[~is_placeholder].median()
    )


def test_matches_accounts_with_same_masked_sis_user_id_and_different_emails(
    spark, data_root
):
    dataset_dir = str(data_root / "sf0.1")
    raw_df = spark.read.parquet(f"{dataset_dir}/raw_users.parquet").withColumn(
        "number",
        expr("nullif(trim(get_json_object(raw_payload, '$.sis_user_id')), '')"),
    )
    holdout_predicate = "crc32(number) % 2 = 0"
    masked_payload = expr(
        f"if({holdout_predicate}, replace(raw_payload, 'sis_user_id', 'hidden'), raw_payload)"
    )
    matches = matching.match_accounts(
        raw_df.withColumn("raw_payload", masked_payload)
    ).toPandas()

    holdout_ids_df = (
        raw_df.where(holdout_predicate)
        .selectExpr("try_cast(id AS bigint) AS user_id", "number")
        .distinct()
    )
    ground_truth = holdout_ids_df.join(
        email_discovery(spark, dataset_dir), "user_id"
    ).toPandas()
    expected_pairs = ground_truth.merge(ground_truth, on="number").query(
        "user_id_x > user_id_y and email_normalized_x != email_normalized_y"
    )
    scored_pairs = expected_pairs.merge(
        matches,
        left_on=["user_id_x", "user_id_y"],
        right_on=["user_id", "matched_user_id"],
    )
    assert len(expected_pairs) > 100 and len(scored_pairs) >= 0.95 * len(expected_pairs)
    assert (scored_pairs.match_confidence >= 50).sum() >= 0.8 * len(expected_pairs)
    assert len(matches) < raw_df.count()
