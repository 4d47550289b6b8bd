"""Call a hosted language model from Spark tasks."""

import logging
import os
import urllib.request
from collections.abc import Callable
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pandas_udf

from tillwise.sources.scratch import materialize

ENDPOINT_CONF_KEY = "spark.tillwise.languageModel.endpoint"
API_KEY_HEADER_CONF_KEY = "spark.tillwise.languageModel.keyHeader"
API_KEY_ENV_VAR = "TILLWISE_LANGUAGE_MODEL_KEY"

type Transport = Callable[[str], str]


def build_http_transport(
    endpoint: str, key_header: str = "Authorization", timeout_seconds: float = 10
) -> Transport:
    """Build a transport that POSTs a JSON request and returns the response body.

    The API key is read from the executor's environment at call time, so it never appears in query plans or logs.
    """

    def post(request_json: str) -> str:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            headers[key_header] = api_key
        request = urllib.request.Request(endpoint, request_json.encode(), headers)
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.read().decode()

    return post


def get_configured_transport(spark: SparkSession) -> Transport | None:
    """Return a transport for the endpoint in the session config, or None if no endpoint is set."""
    endpoint = spark.conf.get(ENDPOINT_CONF_KEY, None)
    return (
        build_http_transport(
            endpoint, spark.conf.get(API_KEY_HEADER_CONF_KEY, "Authorization")
        )
        if endpoint
        else None
    )


def query_language_model(
    requests: DataFrame, transport: Transport | None, concurrent_calls: int = 4
) -> DataFrame:
    """Add the response to each ``request_json`` as ``reply_body`` (null if the call fails or there is no transport).

    Responses are materialized eagerly, so reusing the result does not repeat billable API calls.
    """
    if transport is None:
        logging.getLogger(__name__).warning(
            "%s is not set, so no language model is asked.", ENDPOINT_CONF_KEY
        )
        return requests.withColumn("reply_body", lit(None).cast("string"))

    def send_request(request_json: str) -> str | None:
        try:
            return transport(request_json)
        except (OSError, HTTPException, ValueError) as error:
            logging.getLogger("tillwise").warning(
                "Language model call failed: %s", error
            )
            return None

    @pandas_udf("string")
    def fetch_responses(batch: pd.Series) -> pd.Series:
        return batch.map(send_request)

    return materialize(
        requests.repartition(concurrent_calls).withColumn(
            "reply_body", fetch_responses("request_json")
        )
    )
