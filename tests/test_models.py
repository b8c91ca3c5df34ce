"""Tests for the models, evaluated on held-out data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal
from footfall.models import bots
from footfall.models.anomalies import score_login_anomalies
from footfall.models.forecast import forecast_traffic
from footfall.models.returns import predict_returns
from footfall.models.segments import segment_clients
from footfall.plans import models
from footfall.plans import sql_parts as sql
from footfall.plans.models import CUTOFF
from footfall.sources import VersionedTable, load_table, load_tables
from tests.support import NOON, assert_matches_sql, at, connect_duckdb, rows, table


def area_under_roc(scored: list[tuple[float, bool]]) -> float:
    positives = np.array([score for score, label in scored if label])[:, None]
    negatives = np.array([score for score, label in scored if not label])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def before_cutoff(requests):
    return requests.filter(F.col("ts") < timestamp_literal(CUTOFF))


class TestBotClassifier:
    def test_ranks_holdout_clients_without_label_leakage(
        self, spark, sample_site, tmp_path
    ):
        requests, labels = load_tables(spark, sample_site, "requests", "bot_labels")
        scores = models.bot_classifier(spark, sample_site)
        holdout = scores.filter("role = 'test'").join(labels, "client_id")
        auc = area_under_roc(rows(holdout, "score", "is_bot"))
        assert auc >= 0.9

        flipped = labels.withColumn("is_bot", F.col("is_bot") != F.col("holdout"))
        assert rows(bots.train_bot_classifier(requests, flipped, tmp_path)) == rows(
            scores
        )
        metrics = VersionedTable(spark, tmp_path / bots.SCORES_TABLE).notes["quality"]
        assert metrics["area_under_roc"] == pytest.approx(1 - auc)
        rescored = bots.score_clients(requests, bots.load_bot_model(spark, tmp_path))
        assert rows(rescored) == rows(scores, "client_id", "score")

    def test_scores_every_client_when_one_class_is_missing(
        self, spark, odd_site, tmp_path
    ):
        label_rows = [
            (1, False, False),
            (2, True, True),
            (3, None, False),
            (999, True, False),
        ]
        fields = ("client_id", "is_bot", "holdout")
        labels = table(
            spark, "bot_labels", [dict(zip(fields, row)) for row in label_rows]
        )
        requests = load_table(spark, odd_site, "requests")
        scores = rows(bots.train_bot_classifier(requests, labels, tmp_path))
        assert [role for _, role, _ in scores] == ["train", "test"] + [
            "unlabelled"
        ] * 28
        assert all(0 <= score <= 1 for _, _, score in scores)


class TestReturnPrediction:
    def test_ranks_returning_clients_without_temporal_leakage(self, spark, sample_site):
        predicted = models.return_prediction(spark, sample_site)
        assert area_under_roc(rows(predicted, "score", "returned")) >= 0.75
        history = before_cutoff(load_table(spark, sample_site, "requests"))
        from_history = predict_returns(history, CUTOFF.date())
        assert rows(from_history, "client_id", "score") == rows(
            predicted, "client_id", "score"
        )

    def test_request_counts_and_return_labels_match_sql(self, spark, odd_site):
        query = f"""
            SELECT client_id, count(*) FILTER (ts < '{CUTOFF}') AS n_before,
                bool_or(ts >= '{CUTOFF}' AND ts < '{CUTOFF + timedelta(days=7)}') AS returned
            FROM {sql.DISTINCT_REQUESTS} WHERE client_id IS NOT NULL
            GROUP BY client_id HAVING n_before > 0"""
        predicted = models.return_prediction(spark, odd_site)
        assert_matches_sql(predicted.drop("score"), query, odd_site)


class TestForecast:
    def test_beats_mean_baseline_without_temporal_leakage(self, spark, data_dir):
        site = str(data_dir / "sf0.1")
        history = before_cutoff(load_table(spark, site, "requests"))
        hours, actual, forecast = map(
            np.array, zip(*rows(models.traffic_forecast(spark, site)))
        )
        assert list(hours) == [CUTOFF + timedelta(hours=n) for n in range(168)]

        n_requests, first_ts = history.agg(
            F.count_distinct("request_id"), F.min("ts")
        ).first()
        mean = n_requests / np.ceil((CUTOFF - first_ts) / timedelta(hours=1))
        assert np.abs(forecast - actual).mean() <= 0.8 * np.abs(mean - actual).mean()
        assert [row[2] for row in rows(forecast_traffic(history, CUTOFF))] == list(
            forecast
        )

    def test_captures_weekly_seasonality_and_ignores_spike(self, spark):
        times = [
            at(days=day)
            for day in range(-21, 7)
            for _ in range(4 if day % 7 == 0 else 2)
        ]
        times += [at(days=-3)] * 100 + [None]
        records = [{"request_id": n, "ts": ts} for n, ts in enumerate(times)]
        requests = table(spark, "requests", records * 2)
        week = rows(forecast_traffic(requests, NOON))
        assert [forecast for _, _, forecast in week] == [
            actual for _, actual, _ in week
        ]
        assert sum(actual for _, actual, _ in week) == 16

    def test_uses_oldest_weeks_of_history(self, spark):
        times = [
            at(days=day) for day in range(-140, 0) for _ in range(6 if day < -56 else 1)
        ]
        requests = table(
            spark, "requests", [{"request_id": n, "ts": t} for n, t in enumerate(times)]
        )
        assert rows(forecast_traffic(requests, NOON))[0] == (NOON, 0, 6)

    def test_forecasts_zero_for_empty_input(self, spark, empty_site):
        week = models.traffic_forecast(spark, empty_site)
        assert rows(week, "n_actual", "forecast") == [(0, 0)] * 168


class TestSegments:
    def test_clusters_are_compact_and_non_empty(self, spark, sample_site):
        query = f"""
            SELECT client_id, count(*), count(DISTINCT ts::DATE),
                count(*) FILTER (path LIKE '/static/%'), count(*) FILTER (http_method = 'POST'),
                count(*) FILTER (status >= 400)
            FROM {sql.DISTINCT_REQUESTS} WHERE client_id IS NOT NULL AND ts IS NOT NULL
            GROUP BY client_id ORDER BY client_id"""
        with connect_duckdb(sample_site) as connection:
            counts = np.array(connection.sql(query).fetchall())
        result = np.array(rows(models.client_segments(spark, sample_site)))
        assert (result[:, :3] == counts[:, :3]).all()
        segments = result[:, 3]
        assert set(segments) == set(range(5))

        features = np.hstack([np.log(counts[:, 1:3]), counts[:, 3:] / counts[:, 1:2]])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array([features[segments == n].mean(axis=0) for n in range(5)])
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (
            features**2
        ).sum()
        assert (distances.argmin(axis=1) == segments).mean() >= 0.9

    def test_clients_with_identical_features_share_a_segment(self, spark):
        records = [{"request_id": n, "client_id": n, "ts": NOON} for n in range(3)]
        requests = table(spark, "requests", records)
        assert rows(segment_clients(requests)) == [(n, 1, 1, 0) for n in range(3)]


class TestLoginAnomalies:
    def test_takeover_scores_high_and_roaming_user_scores_low(self, spark, either_size):
        # Synthetic account takeover: an attacker starts using account 1 on day 30.
        owner = [(1, day, 0, 10, "192.0.2.1", "UTC") for day in range(30)]
        attacker = [
            (1, day, 9, 66, "203.0.113.9", "Asia/Tokyo") for day in range(30, 40)
        ]
        roaming = [(2, day, 0, 20, f"198.51.100.{day}", None) for day in range(40)]
        logins, posts, requests = [], [], []
        for n, (account, day, hour, client, ip, zone) in enumerate(
            owner + attacker + roaming
        ):
            fields = {"account_id": account, "client_id": client, "succeeded": True}
            logins.append(
                {"login_id": n, "ts": at(days=day, hours=hour), "post_id": n, **fields}
            )
            posts.append({"post_id": n, "request_id": -n})
            requests.append({"request_id": -n, "ip": ip, "tz": zone})

        scored = score_login_anomalies(
            table(spark, "logins", logins),
            table(spark, "form_posts", posts * 2),
            table(spark, "requests", requests * 2),
        )
        top, *others = sorted(scored.collect(), key=lambda login: -login.score)
        assert (top.login_id, top.unfamiliar) == (30, ["client", "hour", "ip", "zone"])
        base_rates = np.array([2 / 80, 41 / 80, 2 / 41, 2 / 80])
        assert top.score == pytest.approx(-np.log2(4 * base_rates / (29 + 4)).sum())
        later_logins = [login for login in others if login.ts > NOON]
        assert {login.score for login in later_logins if login.account_id == 1} == {0}
        assert max(login.score for login in later_logins) < 1

    def test_novel_login_scores_highest_with_one_to_three_prior_logins(self, make):
        baseline = [(n, at(days=day), n, True) for n in (1, 2, 3) for day in range(n)]
        novel = [(n, at(days=9, hours=9), 99, True) for n in (1, 2, 3)]
        familiar = [(n, at(days=10), n, True) for n in (1, 2, 3)]
        logins = make(
            "logins", "account_id ts client_id succeeded", *novel, *baseline, *familiar
        )
        scored = score_login_anomalies(
            logins, make("form_posts", ""), make("requests", "")
        )
        scores = [score for _, score in rows(scored, "login_id", "score")]
        assert min(scores[:3]) > max(scores[3:]) and scores[-3:] == [0, 0, 0]

    def test_counts_all_failures_in_preceding_hour(self, make, either_size):
        failures = [(1, at(seconds=n), False) for n in range(40)]
        edge = [(1, at(minutes=-1), False), (1, at(minutes=-1, microseconds=-1), False)]
        tied = [(1, at(minutes=59), succeeded) for succeeded in (False, True, False)]
        logins = make(
            "logins",
            "account_id ts succeeded",
            *failures,
            *edge,
            *tied,
            (2, NOON, True),
        )
        scored = score_login_anomalies(
            logins, make("form_posts", ""), make("requests", "")
        )
        assert rows(scored, "account_id", "n_failures") == [(1, 42), (2, 0)]

    def test_labelled_takeovers_rank_above_other_logins(self, spark, data_dir):
        site = str(data_dir / "sf0.1")
        labels = load_table(spark, site, "takeover_labels").dropna()
        labelled = models.login_anomalies(spark, site).join(labels, "login_id")
        scored = rows(labelled, "score", "is_takeover")
        assert area_under_roc(scored) >= 0.8
        assert np.mean([is_takeover for _, is_takeover in scored[-50:]]) >= 0.8

    def test_scores_each_successful_login_once(self, spark, odd_site):
        scored = (
            models.login_anomalies(spark, odd_site)
            .filter("score >= 0")
            .select("login_id")
        )
        query = """
            SELECT login_id FROM logins
            WHERE succeeded AND account_id IS NOT NULL AND ts IS NOT NULL"""
        assert_matches_sql(scored, query, odd_site)
