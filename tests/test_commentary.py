"""Test LLM calls and the commentary jobs. All responses, URLs and API keys here are fake."""

import io
import json
import urllib.request
from functools import partial

import pytest

from careratio.commentary import calls, models, prompts, replies
from careratio.operators import views
from careratio.operators.cleaning import clean
from careratio.operators.features import features
from careratio.plans import insights
from careratio.queries.commentary import live_model_insights
from careratio.sources.batches import AppendTable
from careratio.sources.jdbc import Database
from tests.clients import LoggingClient, read_logged_calls
from tests.support import configured, make_input_df, make_raw_row, write_data_dir

URL = "https://models.invalid/chat/completions"

# Twelve HIGH rows, two of which make the client fail, and one LOW row.
ROWS = [
    make_raw_row(str(n), f"1.{30 + n}", state="XX" if n < 2 else "AL")
    for n in range(12)
]
ROWS.append(make_raw_row("99", "0.5"))


@pytest.fixture(scope="module")
def recommendations(spark):
    fact_df = features(clean(make_input_df(spark, ROWS)))
    return views.hospital_recommendations(views.hospital_kpis(fact_df)).checkpoint()


@pytest.fixture
def log(tmp_path):
    return tmp_path / "calls.jsonl"


@pytest.fixture
def model(log):
    return models.ChatModel(
        partial(LoggingClient, str(log)), calls_per_minute=None, lanes=2
    )


def test_run_batch_calls_model_once_per_row_and_isolates_failures(
    spark, recommendations, model, log, tmp_path
):
    recommendations.createOrReplaceTempView("advice")
    result = insights.run_batch(spark, model, f"{tmp_path}/out", view="advice")

    assert result.summary.first() == (12, 10, 2, 2, "Heart Failure")
    for row in result.insights.collect():
        success_response = ("Above the nation.", "Call patients.")
        fallback_response = (replies.BATCH_FAILURE, row.recommended_action)
        expected = fallback_response if row.state == "XX" else success_response
        assert (row.ai_insight, row.ai_recommendation) == expected
    (report_path,) = (tmp_path / "out" / insights.CARDS).glob("part-*")
    cards = [row.card for row in result.cards.orderBy("place").collect()]
    assert report_path.read_text(encoding="utf-8") == "".join(
        f"{card}\n" for card in cards
    )

    logged_calls = read_logged_calls(log)
    assert len(logged_calls) == 12
    assert {(call["temperature"], call["max_tokens"]) for call in logged_calls} == {
        (0.3, 300)
    }
    assert logged_calls[0]["messages"][0] == {
        "role": "system",
        "content": calls.SYSTEM_MESSAGE,
    }


def test_run_batch_fails_fast_without_model_or_view(spark, model, tmp_path):
    with pytest.raises(ValueError, match="model"):
        insights.run_batch(spark, None, str(tmp_path))
    with pytest.raises(ValueError, match="view"):
        insights.run_batch(spark, model, str(tmp_path), view="absent")


def test_query_candidates_prevents_sql_injection(spark, recommendations):
    recommendations.createOrReplaceTempView("advice")
    assert prompts.query_candidates(spark, "HIGH", 4, "advice").count() == 4
    assert prompts.query_candidates(spark, "x' OR '1' = '1", 4, "advice").count() == 0


def test_query_candidates_reads_from_jdbc_source(spark, recommendations):
    database = Database(
        "jdbc:derby:memory:advice_test;create=true", {"pushDownPredicate": "false"}
    )
    database.replace("outside_advice", recommendations)
    database.publish(spark, "outside_advice")
    candidates_df = prompts.query_candidates(spark, limit=2, view="outside_advice")
    assert [row.facility_id for row in candidates_df.collect()] == [11, 10]


def test_rate_limit_is_shared_across_partitions(recommendations, log, tmp_path):
    model = models.ChatModel(
        partial(LoggingClient, str(log)), calls_per_minute=200, lanes=3
    )
    insights.save_responses(
        prompts.build_high_risk_prompts(recommendations), model, str(tmp_path)
    )
    timestamps = sorted(call["at"] for call in read_logged_calls(log))
    assert len(timestamps) == 12
    # Rate-limit slots are 0.3 seconds apart. A call may start late in its slot.
    assert (
        min(later - earlier for earlier, later in zip(timestamps, timestamps[6:]))
        > 5 * 0.3
    )
    assert len({(timestamp + 0.01) // 0.3 for timestamp in timestamps}) == 12


def test_low_rate_limit_uses_single_partition(recommendations):
    model = models.ChatModel(LoggingClient, calls_per_minute=6)
    assert (
        model.answer(
            prompts.build_high_risk_prompts(recommendations)
        ).rdd.getNumPartitions()
        == 1
    )


def test_resumed_backfill_does_not_repeat_calls(
    spark, recommendations, model, log, tmp_path
):
    def plan_backfill():
        backfill = insights.InsightBackfill(spark, str(tmp_path))
        return backfill.plan(recommendations, rows_per_chunk=3)

    assert (
        0
        < plan_backfill().run(model, max_chunks=1).count()
        == len(read_logged_calls(log))
        < 12
    )
    plan_backfill().run(model)
    saved_df = plan_backfill().run(model)
    assert sorted(saved_df.select("facility_id", "status").collect()) == [
        (facility_id, "failed" if facility_id < 2 else "parsed")
        for facility_id in range(12)
    ]
    assert len(read_logged_calls(log)) == 12


def test_live_run_reuses_saved_responses_after_crash(
    recommendations, model, log, tmp_path, monkeypatch
):
    def write_and_crash(table, rows, batch, original_write=AppendTable.write):
        original_write(table, rows, batch)
        raise OSError("made-up crash")

    run_job = partial(
        insights.comment_on_high_risk, recommendations, model, str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "write", write_and_crash)
        run_job()
    assert 0 < len(read_logged_calls(log)) < 12
    assert run_job().count() == len(read_logged_calls(log)) == 12


def test_query_candidates_returns_all_rows_when_limit_is_none(spark, recommendations):
    recommendations.selectExpr("*", "explode(sequence(1, 5))").createOrReplaceTempView(
        "many"
    )
    counts = [
        prompts.query_candidates(spark, limit=n, view="many").count()
        for n in (50, None)
    ]
    assert counts == [50, 60]


def test_requests_use_dashboard_prompt_or_fall_back_without_model(
    spark, recommendations, model, log, tmp_path
):
    request = {
        "request_id": 1,
        "facility_id": "000",
        "insight_condition": "Heart Failure",
    }
    requests_df = make_input_df(spark, [request, request], "dashboard_requests")

    responses_df = insights.answer_requests(
        recommendations, requests_df, model, str(tmp_path)
    )
    assert [row.ai_insight for row in responses_df.collect()] == ["Error: too slow"]
    prompt = read_logged_calls(log)[0]["messages"][1]["content"]
    assert (
        "Ratio: 1.3000 (" in prompt
        and "Avg: 100.84%" in prompt
        and "Score: 75.0/" in prompt
    )
    assert "Improvement" not in prompt

    no_action_df = recommendations.drop("recommended_action")
    fallback_row = insights.answer_requests(
        no_action_df, requests_df, None, str(tmp_path)
    ).first()
    assert fallback_row[-2:] == (replies.NOT_CONFIGURED, replies.MANUAL_REVIEW)


def test_live_commentary_covers_all_high_risk_rows(spark, model, tmp_path, monkeypatch):
    data_dir = write_data_dir(tmp_path, readmissions_raw=ROWS)

    def count_by_insight():
        return dict(
            live_model_insights(spark, data_dir).groupBy("ai_insight").count().collect()
        )

    assert count_by_insight() == {replies.NOT_CONFIGURED: 12}
    monkeypatch.setattr(
        "careratio.queries.commentary.configured_model", lambda _: model
    )
    assert count_by_insight() == {"Above the nation.": 10, replies.BATCH_FAILURE: 2}


def test_hosted_client_sends_api_key_only_in_header(spark, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if len(sent_requests) > 1:
            raise OSError("made-up-key was refused")
        return io.BytesIO(b'{"choices": [{"message": {"content": "Hello"}}]}')

    monkeypatch.setenv("CARERATIO_MODEL_KEY", "made-up-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with configured(spark, {models.MODEL_URL: URL, models.MODEL_NAME: "small"}):
        hosted_model = models.configured_model(spark)
    client = hosted_model.make_client()

    assert hosted_model.calls_per_minute == 30
    assert client([], temperature=0.3, max_tokens=300) == "Hello"
    expected_body = {
        "model": "small",
        "messages": [],
        "temperature": 0.3,
        "max_tokens": 300,
    }
    assert (sent_requests[0].full_url, json.loads(sent_requests[0].data)) == (
        URL,
        expected_body,
    )
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    with pytest.raises(OSError, match=r"^\*\*\* was refused"):
        client([], temperature=0.3, max_tokens=300)
