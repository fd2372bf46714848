"""Tests comparing the model queries with an exact reference fit on the full design matrix."""

import re

import numpy as np
import pytest

from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_dicts, select_columns, table
from txnlake.queries import models, processing, streams
from txnlake.schema import FIELDS

SCORE_TOLERANCE = 1e-5


@pytest.fixture
def history(data_dir):
    return table(data_dir, "processed_history")


@pytest.fixture
def requests(data_dir):
    return {row["request_id"]: row for row in table(data_dir, "score_requests")}


def get_ingest_dates(rows):
    return sorted({row["ingest_dt"] for row in rows})


def fit_reference_for_day(rows, day):
    return plain.fit_reference_model([row for row in rows if row["dt"] == day])


@pytest.fixture
def last_day(history):
    return max(get_ingest_dates(history), default=None)


@pytest.fixture
def latest(history, last_day):
    return fit_reference_for_day(history, last_day)


def assert_minimises_loss(terms, reference_model):
    """Check the fitted terms against the reference model and return their weights in its term order."""
    terms_by_name = {row["term"]: row for row in terms}
    assert sorted(row["term"] for row in terms) == sorted(reference_model.terms)
    for name, row in terms_by_name.items():
        assert row["divisor"] == pytest.approx(
            reference_model.divisors.get(name, 1.0), rel=1e-12
        )
        assert row["training_rows"] == len(reference_model.rows)
    weights = np.array(
        [terms_by_name[name]["weight"] for name in reference_model.terms]
    )
    assert reference_model.objective(weights) == pytest.approx(
        reference_model.objective(reference_model.weights), rel=1e-6
    )
    return weights


def assert_scores(predictions, rows, reference_model):
    """Assert that each prediction matches the reference score for the row at the same index."""
    for prediction, expected in zip(
        predictions, reference_model.scores(rows) if predictions else [], strict=True
    ):
        assert prediction["high_value_score"] == pytest.approx(
            expected, abs=SCORE_TOLERANCE
        )
        assert prediction["pred_is_high_value"] == int(
            prediction["high_value_score"] >= 0.5
        )


def assert_flag_count(count, scores):
    assert (
        sum(scores >= 0.5 + SCORE_TOLERANCE)
        <= count
        <= sum(scores >= 0.5 - SCORE_TOLERANCE)
    )


def get_valid_request_ids(requests):
    return sorted(
        request_id
        for request_id, row in requests.items()
        if plain.is_valid_request(row)
    )


def test_saved_model_minimises_objective(spark, data_dir, latest, last_day):
    terms = collect_dicts(models.train_model_job(spark, data_dir))
    assert {row["model_dt"] for row in terms} == ({last_day} if latest else set())
    if latest:
        assert_minimises_loss(terms, latest)


def test_trains_one_model_per_day_with_both_classes(spark, data_dir, history):
    terms_by_day = plain.group(
        collect_dicts(models.train_daily_models(spark, data_dir)), "model_dt"
    )
    reference_models = {
        (day,): model
        for day in get_ingest_dates(history)
        if (model := fit_reference_for_day(history, day))
    }
    assert terms_by_day.keys() == reference_models.keys()
    for day, terms in terms_by_day.items():
        assert_minimises_loss(terms, reference_models[day])


def test_full_history_training_converges(spark, data_dir, history):
    terms = collect_dicts(models.train_full_history(spark, data_dir))
    reference_model = plain.fit_reference_model(history)
    assert bool(terms) == bool(reference_model)
    if reference_model:
        weights = assert_minimises_loss(terms, reference_model)
        assert np.abs(reference_model.gradient(weights)).max() <= 1e-5 * len(history)
        assert terms[0]["objective"] == pytest.approx(
            reference_model.objective(weights), rel=1e-9
        )
        assert 1 <= terms[0]["iterations"] <= 20


def test_custom_features_are_used_for_scoring(spark, data_dir, history):
    categorical_cols = ("payment_method", "country", "currency")
    reference_model = plain.fit_reference_model(
        history, numeric=("item_count",), categorical=categorical_cols
    )
    groups = plain.group(history, "item_count", *categorical_cols)
    result = collect_dicts(models.train_custom_features(spark, data_dir))
    assert len(result) == len(groups)
    assert_scores(result, result, reference_model)
    for key, (row,) in plain.group(result, "item_count", *categorical_cols).items():
        assert row["row_count"] == len(groups[key])
        assert row["high_value_count"] == plain.compute_labels(groups[key]).sum()


def test_registry_reports_lineage_per_slot(spark, data_dir, history):
    days = get_ingest_dates(history)[-2:]
    slots = {
        row.pop("slot"): row
        for row in collect_dicts(models.model_registry(spark, data_dir))
    }
    assert list(slots) == [*days, "current", "missing"]
    assert not any(slots["missing"].values())
    assert slots["current"] == slots[days[-1] if days else "missing"]
    for day in days:
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00", slots[day].pop("trained_at")
        )
        assert slots[day] == {
            "loaded": True,
            "dt": day,
            "threshold_amount": 200.0,
            "numeric_features": "amount,item_count",
            "categorical_features": "payment_method,country",
            "label_column": "is_high_value",
        }


def test_batch_predictions_match_reference(spark, data_dir, latest):
    result = collect_dicts(models.batch_predict_job(spark, data_dir))
    expected = latest.rows if latest else []
    assert_same_rows(
        select_columns(result, *FIELDS, "dt"), select_columns(expected, *FIELDS, "dt")
    )
    assert_scores(result, result, latest)


def test_daily_run_returns_predictions_for_latest_day(spark, data_dir):
    responses = table(data_dir, "api_responses")
    files = table(data_dir, "batch_files")
    day = max(get_ingest_dates(responses + files), default=None)
    ingested_rows = plain.ingest_responses(responses) + plain.ingest_files(files)
    reference_model = fit_reference_for_day(
        plain.get_rows_from_valid_days(
            [row for row in ingested_rows if row["ingest_dt"] == day]
        ),
        day,
    )
    assert bool(reference_model) == bool(day)
    result = collect_dicts(processing.daily_run_job(spark, data_dir))
    assert_same_rows(
        select_columns(result, *FIELDS, "dt"),
        select_columns(reference_model.rows if reference_model else [], *FIELDS, "dt"),
    )
    assert_scores(result, result, reference_model)


def test_rescoring_covers_every_row(spark, data_dir, history, latest):
    groups = plain.group(history, "dt", "country", "payment_method")
    result = collect_dicts(models.rescore_history(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        group_rows = groups[row["dt"], row["country"], row["payment_method"]]
        assert (row["scored_rows"], row["high_value_count"]) == (
            len(group_rows),
            plain.compute_labels(group_rows).sum(),
        )
        assert row["mean_score"] == pytest.approx(
            latest.scores(group_rows).mean(), abs=SCORE_TOLERANCE
        )
        assert_flag_count(row["predicted_count"], latest.scores(group_rows))


def test_only_valid_requests_are_scored(spark, data_dir, requests, latest, last_day):
    result = collect_dicts(models.score_requests_job(spark, data_dir))
    assert sorted(row["request_id"] for row in result) == sorted(requests)
    scored_rows = [row for row in result if row["valid"]]
    assert sorted(row["request_id"] for row in scored_rows) == get_valid_request_ids(
        requests
    )
    assert all(row["model_dt"] == last_day for row in scored_rows)
    assert_scores(
        scored_rows, [requests[row["request_id"]] for row in scored_rows], latest
    )
    assert all(
        list(row.values())[2:] == [None] * 3 for row in result if not row["valid"]
    )


def test_streamed_requests_are_scored_exactly_once(
    spark, data_dir, requests, latest, last_day
):
    result = collect_dicts(streams.stream_score_requests(spark, data_dir))
    assert sorted(row["request_id"] for row in result) == get_valid_request_ids(
        requests
    )
    assert all(row["model_dt"] == last_day for row in result)
    assert_scores(result, [requests[row["request_id"]] for row in result], latest)


def test_every_valid_message_is_scored(spark, data_dir, latest):
    key_cols = ("msg_partition", "msg_offset")
    valid_messages = plain.clean_messages(table(data_dir, "topic_messages"))
    result = collect_dicts(streams.stream_score_transactions(spark, data_dir))
    compared_cols = (*key_cols, "transaction_id", "amount")
    assert_same_rows(
        select_columns(result, *compared_cols),
        select_columns(valid_messages, *compared_cols),
    )
    messages_by_key = plain.group(valid_messages, *key_cols)
    assert_scores(
        result,
        [messages_by_key[row[key_cols[0]], row[key_cols[1]]][0] for row in result],
        latest,
    )


def test_replayed_requests_use_point_in_time_model(spark, data_dir, history, requests):
    reference_models = {
        (ingest_ts, day): model
        for ingest_ts, day in plain.group(history, "ingest_ts", "ingest_dt")
        if (
            model := fit_reference_for_day(
                [row for row in history if row["ingest_ts"] <= ingest_ts], day
            )
        )
    }
    result = collect_dicts(models.score_requests_as_of(spark, data_dir))
    assert sorted(row["request_id"] for row in result) == get_valid_request_ids(
        requests
    )
    for row in result:
        request = requests[row["request_id"]]
        model_key = max(
            (key for key in reference_models if key[0] <= request["received_at"]),
            default=None,
        )
        if model_key:
            assert (row["model_ts"], row["model_dt"]) == model_key
            assert_scores([row], [request], reference_models[model_key])
        else:
            assert list(row.values())[1:] == [None] * 4


def test_backtest_evaluates_every_day_after_training_day(spark, data_dir, history):
    training_day = min(get_ingest_dates(history), default=None)
    reference_model = fit_reference_for_day(history, training_day)
    rows_by_day = plain.group(history, "dt")
    result = collect_dicts(models.evaluate_later_days(spark, data_dir))
    assert sorted(row["dt"] for row in result) == sorted(
        day for (day,) in rows_by_day if day > training_day
    )
    for row in result:
        scores = reference_model.scores(rows_by_day[(row["dt"],)])
        labels = plain.compute_labels(rows_by_day[(row["dt"],)])
        assert (row["row_count"], row["positives"]) == (len(labels), labels.sum())
        assert_flag_count(row["true_positives"], scores[labels == 1])
        assert_flag_count(row["false_positives"], scores[labels == 0])
        misclassified_count = (
            row["positives"] - row["true_positives"] + row["false_positives"]
        )
        assert row["accuracy"] == pytest.approx(1 - misclassified_count / len(labels))
        assert row["brier"] == pytest.approx(((scores - labels) ** 2).mean(), abs=1e-4)


def test_tuning_selects_lowest_validation_loss(spark, data_dir, history, last_day):
    training_rows = [row for row in history if row["dt"] < last_day]
    validation_rows = [row for row in history if row["dt"] >= last_day]
    result = collect_dicts(
        models.tune_regularization(spark, data_dir).orderBy("candidate")
    )
    expected = [(1, 0.01), (2, 0.1), (3, 1.0), (4, 10.0)] if history else []
    assert [(row["candidate"], row["c"]) for row in result] == expected
    for row in result:
        reference_model = plain.fit_reference_model(training_rows, c=row["c"])
        expected_loss = reference_model.losses(
            validation_rows, reference_model.weights
        ).mean()
        assert (row["training_rows"], row["validation_rows"]) == (
            len(training_rows),
            len(validation_rows),
        )
        assert row["log_loss"] == pytest.approx(expected_loss, rel=1e-3)
        assert row["best"] == (
            row["log_loss"] == min(candidate["log_loss"] for candidate in result)
        )
