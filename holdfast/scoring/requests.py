"""On-demand scoring for a table of requests, each with a customer ID or inline features."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.numbers import finite_or_null, parse_number
from holdfast.functions.sql import (
    array,
    case_when,
    is_in,
    literal,
    aliased_columns,
    struct,
    with_columns,
)
from holdfast.functions.text import parse_json
from holdfast.models.churn_model import ChurnModel
from holdfast.models.inputs import NUMERIC
from holdfast.operators.joins import salted_join
from holdfast.scoring.scorer import DECISION_SCHEMA, score
from holdfast.session import map_concurrently
from holdfast.settings import REQUEST_BATCH
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_dataframe, union

ANONYMOUS_CUSTOMER = "adhoc-customer"
# Requests with these outcomes are scored. Every other outcome has a rejection message.
ACCEPTED_OUTCOMES = ("lookup", "inline")
REJECTION_MESSAGES = {
    "invalid": "The request has neither a customer id nor features.",
    "unknown_source": "No model is available for the requested source.",
    "not_found": "The source has no customer with this id.",
}
REJECTION_REASON = case_when(
    (f"outcome = {literal(outcome)}", literal(msg))
    for outcome, msg in REJECTION_MESSAGES.items()
)
IS_ACCEPTED = is_in("outcome", ACCEPTED_OUTCOMES)

_REQUEST_METADATA_COLUMNS = ("request_id", "received_at", "persist", "outcome")
_CUSTOMER_KEY = ("model_source", "customer_id")


def parse_requests(
    raw_df: DataFrame, active_source: str | None, available_sources: Collection[str]
) -> DataFrame:
    """Deduplicate requests and derive each one's source, customer ID, ``payload`` and preliminary outcome.

    Requests with the outcome 'lookup' must still be validated against the known customer IDs.
    """
    request_columns = aliased_columns(
        model_source=f"if(model_source NOT IN ('', 'auto'), model_source, {literal(active_source)})",
        given_id="if(customer_id = '', NULL, customer_id)",
        payload=parse_json("features", "map<string, string>"),
        persist="coalesce(persist, false)",
    )
    requests = raw_df.filter("request_id IS NOT NULL").dropDuplicates(["request_id"])
    is_empty = "given_id IS NULL AND coalesce(cardinality(payload), 0) <= 0"
    outcome = case_when(
        [
            (is_empty, "'invalid'"),
            (
                f"model_source IS NULL OR NOT ({is_in('model_source', available_sources)})",
                "'unknown_source'",
            ),
            ("given_id IS NOT NULL", "'lookup'"),
        ],
        "'inline'",
    )
    customer_id = f"if({is_empty}, NULL, coalesce(given_id, payload['customer_id'], {literal(ANONYMOUS_CUSTOMER)}))"
    parsed_df = requests.select("request_id", "received_at", *request_columns)
    return materialize(
        with_columns(parsed_df, {"customer_id": customer_id, "outcome": outcome}).drop(
            "given_id"
        )
    )


def _join_lookup_requests(requests: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Join lookup requests to a table with one row per source and customer, marking unmatched ones 'not_found'."""
    lookups_df = requests.filter("outcome = 'lookup'").select(
        *_REQUEST_METADATA_COLUMNS, *_CUSTOMER_KEY
    )
    joined_df = salted_join(
        lookups_df,
        with_columns(customers_df, {"_found": "true"}),
        _CUSTOMER_KEY,
        "request_id",
    )
    return with_columns(
        joined_df, {"outcome": "if(_found, outcome, 'not_found')"}
    ).drop("_found")


def validate_customer_ids(
    requests: DataFrame, known_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return parsed requests with their final outcome, checking lookups against each source's distinct customer IDs."""
    ids_df = union(
        df.select("customer_id", *aliased_columns(model_source=literal(source)))
        for source, df in known_ids.items()
    )
    return union(
        [
            _join_lookup_requests(requests, ids_df),
            requests.filter("outcome <> 'lookup'").select(
                *_REQUEST_METADATA_COLUMNS, *_CUSTOMER_KEY
            ),
        ]
    )


def extract_inline_features(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Extract feature rows from inline requests for the model's source. Missing or invalid values become null."""
    numbers_expr = f"transform_values(payload, (name, text) -> {finite_or_null(parse_number('text'))})"
    fields = {
        spec.feature: f"{'numbers' if spec.kind == NUMERIC else 'payload'}[{literal(spec.feature)}]"
        for spec in model.inputs
    }
    inline_df = requests.filter(
        f"outcome = 'inline' AND model_source = {literal(model.source)}"
    )
    return with_columns(inline_df, {"numbers": numbers_expr}).select(
        *_REQUEST_METADATA_COLUMNS, "customer_id", *aliased_columns(**fields)
    )


def align_model_inputs(
    requests: DataFrame, models: Mapping[str, ChurnModel]
) -> DataFrame:
    """Return one row per inline request and model input, with the value to score and whether it is a default."""

    def build_inputs_expr(model: ChurnModel) -> str:
        return array(
            struct(
                feature=literal(spec.feature),
                default_number=(
                    spec.or_default("NULL") if spec.kind == NUMERIC else "double(NULL)"
                ),
                default_text=(
                    "string(NULL)" if spec.kind == NUMERIC else spec.or_default("NULL")
                ),
            )
            for spec in model.inputs
        )

    inputs_expr = case_when(
        (
            (f"model_source = {literal(source)}", build_inputs_expr(model))
            for source, model in models.items()
        ),
        "cast(NULL AS array<struct<feature: string, default_number: double, default_text: string>>)",
    )
    inputs_df = requests.filter("outcome = 'inline'").selectExpr(
        "request_id", "payload", f"inline({inputs_expr})"
    )
    raw_values_df = with_columns(
        inputs_df,
        {"text": "payload[feature]", "is_number": "default_number IS NOT NULL"},
    )
    parsed_df = with_columns(
        raw_values_df, {"number": f"if(is_number, {parse_number('text')}, NULL)"}
    )
    value_columns = aliased_columns(
        number_value=f"coalesce({finite_or_null('number')}, default_number)",
        text_value="if(is_number, NULL, coalesce(text, default_text))",
        defaulted=f"if(is_number, {finite_or_null('number')} IS NULL, text IS NULL)",
    )
    return parsed_df.select("request_id", "feature", *value_columns)


@dataclass(frozen=True)
class RequestScorer:
    """Scores requests using a fixed model and a feature table (one row per customer) for each source."""

    models: Mapping[str, ChurnModel]
    features: Mapping[str, DataFrame]
    active: str | None

    def answer(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per request with its outcome and, if accepted, the output columns of ``score``."""
        requests = parse_requests(raw_df, self.active, self.models)
        rejected_df = requests.filter(f"NOT ({IS_ACCEPTED})").select(
            *_REQUEST_METADATA_COLUMNS, *_CUSTOMER_KEY
        )
        if not self.models:
            return union(
                [
                    rejected_df,
                    create_small_dataframe(raw_df.sparkSession, [], DECISION_SCHEMA),
                ]
            )
        scored_df = union(
            map_concurrently(
                raw_df.sparkSession,
                partial(self._decide, requests),
                self.models.values(),
            )
        )
        customer_scores_df = scored_df.filter("request_id IS NULL").drop(
            *_REQUEST_METADATA_COLUMNS
        )
        return union(
            [
                _join_lookup_requests(requests, customer_scores_df),
                scored_df.filter("request_id IS NOT NULL"),
                rejected_df,
            ]
        )

    def _decide(self, requests: DataFrame, model: ChurnModel) -> DataFrame:
        """Score a source's inline requests and requested customers, deduplicating lookups by customer ID."""
        lookups_df = requests.filter(
            f"outcome = 'lookup' AND model_source = {literal(model.source)}"
        )
        customers_df = self.features[model.source].join(
            lookups_df.select("customer_id").distinct(), "customer_id", "semi"
        )
        features_df = materialize(
            union([model.align(customers_df), extract_inline_features(requests, model)])
        )
        return materialize(
            score(features_df, model, REQUEST_BATCH, keep=_REQUEST_METADATA_COLUMNS)
        )
