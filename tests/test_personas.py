"""Tests for persona rules, prompts and LLM calls. Responses, endpoint and API key are fake; no requests are sent."""

import io
import json
import urllib.request
from pathlib import Path

import pytest

from tests import awkward
from tests.support import assert_rows_equal, make_df, collect_rows, write_tables
from tillwise.operators.personas import rounded_means, with_rule_persona
from tillwise.plans import personas
from tillwise.sources import language_model
from tillwise.sources.store import MissingTableError


def test_rule_boundaries(spark):
    cases = [
        (49.99, 4.01, "Champions"),
        (49.99, 4.0, "New / Promising"),
        (50.0, 9.0, "Loyal Customers"),
        (150.0, 1.0, "Loyal Customers"),
        (150.01, 9.0, "At Risk / Lost"),
        (None, 9.0, "Loyal Customers"),
    ]
    personas_df = with_rule_persona(
        make_df(spark, [case[:2] for case in cases], "recency double, frequency double")
    )
    assert_rows_equal(personas_df.drop("recommendation"), cases)
    assert personas_df.select("recommendation").dropna().distinct().count() == 4


def test_means_round_half_to_even(spark):
    rows = [(0, int(i == 0), 3 * int(i == 0), 1.015) for i in range(8)]
    schema = (
        "cluster_id bigint, recency bigint, frequency bigint, monetary_value double"
    )
    assert_rows_equal(
        rounded_means(make_df(spark, rows[:1], schema)).select("monetary_value"),
        [(1.02,)],
    )
    float_error_df = make_df(spark, [(0, 1, 1, 189.72500000000002)], schema)
    assert_rows_equal(
        rounded_means(float_error_df).select("monetary_value"), [(189.72,)]
    )
    assert_rows_equal(
        rounded_means(make_df(spark, rows, schema)).select("recency", "frequency"),
        [(0.12, 0.38)],
    )


def test_prompts_include_means_and_serialize_to_json(spark, awkward_dir):
    prompts_df = personas.persona_prompts(spark, awkward_dir)
    profiles_df = personas.profile_personas(spark, awkward_dir)
    assert_rows_equal(
        prompts_df.select(prompts_df.columns[:4]),
        collect_rows(profiles_df.select(profiles_df.columns[:4])),
    )
    for cluster_id, *means, prompt, request_json in prompts_df.collect():
        formatted_means = [
            "unknown" if mean is None else f"{mean:.2f}" for mean in means
        ]
        assert all(
            part in prompt
            for part in (
                f"segment {cluster_id} ",
                *formatted_means,
                "Spanish",
                "[Name]: text",
            )
        )
        assert json.loads(request_json) == {"contents": [{"parts": [{"text": prompt}]}]}


def test_persona_file_is_json_object_keyed_by_cluster(spark, small_dir, out_dir):
    profiles = personas.profile_personas(spark, small_dir, out_dir).collect()
    export_dir = f"{out_dir}/exports/customer_personas"
    published = json.loads(
        Path(export_dir, "customer_personas.json").read_text(encoding="utf-8")
    )
    assert published == {
        str(profile.cluster_id): profile.persona for profile in profiles
    }


def test_missing_segment_table_raises_with_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="customer_segments was not found"):
        personas.profile_personas(
            spark, write_tables(tmp_path, {"fact_sales": awkward.FACT_SALES})
        )


def test_calls_llm_once_per_segment_and_falls_back_on_failure(
    spark, awkward_dir, tmp_path
):
    call_log = tmp_path / "calls"
    response = awkward.llm_response("[Fieles]: Compran a menudo.")

    def fake_transport(request_json):
        with call_log.open("a") as file:
            file.write("call\n")
        if "segment 1 " in request_json:
            raise TimeoutError
        return response if "segment 0 " in request_json else "<html>busy</html>"

    profiles = personas.generate_persona_texts(
        spark, awkward_dir, transport=fake_transport
    ).collect()
    assert len(call_log.read_text().split()) == len(profiles) == 6
    for profile in profiles:
        assert profile.persona.startswith(
            "[Fieles]: " if profile.cluster_id == 0 else f"[{profile.rule_name}]: "
        )


def test_missing_endpoint_falls_back_to_rule_personas(spark, awkward_dir):
    profiles = personas.generate_persona_texts(spark, awkward_dir).collect()
    assert profiles and all(
        profile.persona.startswith(f"[{profile.rule_name}]: ") for profile in profiles
    )


def test_http_transport_posts_json_with_api_key_header(monkeypatch):
    def fake_urlopen(request, timeout):
        sent = [
            request.full_url,
            request.get_method(),
            request.data.decode(),
            request.get_header("X-key"),
            timeout,
        ]
        return io.BytesIO(json.dumps(sent).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(language_model.API_KEY_ENV_VAR, "not-a-real-key")
    response = language_model.build_http_transport(
        "https://model.invalid/generate", "X-Key"
    )('{"ñ": 1}')
    assert json.loads(response) == [
        "https://model.invalid/generate",
        "POST",
        '{"ñ": 1}',
        "not-a-real-key",
        10,
    ]


def test_missing_endpoint_logs_fallback_warning(spark, awkward_dir, caplog):
    personas.generate_persona_texts(spark, awkward_dir)
    assert "no language model is asked" in caplog.text
