"""Edge-case rows for the input tables. All are synthetic, including the malformed JSON and timestamps."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.schemas import SCHEMAS

_EVENT = {
    "customer_id": "ODD-1",
    "session_id": "s",
    "feature_name": "billing",
    "event_time": "2026-01-10 08:00:00",
}
_PAYMENT = {
    "customer_id": "ODD-1",
    "transaction_time": "2026-01-01",
    "amount": 20.0,
    "status": "failed",
}
_TICKET = {"ticket_id": "ODD-T", "customer_id": "ODD-1", "opened_at": "2026-01-02"}
_PREDICTION_ACTION_FIELDS = {
    "customer_id": "ODD-1",
    "batch_id": "20260114_020000",
    "churn_probability": 0.9,
    "risk_segment": "high_risk",
}
_PREDICTION = {
    **_PREDICTION_ACTION_FIELDS,
    "prediction_time": datetime(2026, 1, 14),
    "model_source": "demo",
    "model_name": "m",
    "model_version": "v",
    "explanation_json": "[]",
}
_ACTION = {
    **_PREDICTION_ACTION_FIELDS,
    "created_at": datetime(2026, 1, 14),
    "action_type": "call",
    "channel": "phone",
    "rationale": 'a,"b"\nc',
    "payload_json": "{}",
    "experiment_group": "control",
    "status": "queued",
}
_REQUEST = {
    "received_at": datetime(2026, 1, 16),
    "model_source": "demo",
    "persist": True,
}
_RUN = {
    "run_timestamp": datetime(2024, 1, 1),
    "model_source": "retired",
    "model_name": "m",
    "model_version": "v",
}
_SCORES = {
    "customer_id": "9",
    "logistic_regression": 0.5,
    "random_forest": 0.5,
    "boosted_shallow": 0.5,
}

EDGE_CASE_ROWS = {
    "customers": [
        {},
        {"customer_id": "", "monthly_revenue": 1e6},
        {
            "customer_id": "ODD-1",
            "plan": "pro-ANNUAL été",
            "monthly_revenue": nan,
            "status": "CHURNED",
        },
        {"customer_id": "ODD-1", "plan": "Basic", "signup_date": "2025-01-01"},
        {
            "customer_id": "odd-1",
            "plan": " pro",
            "signup_date": "2027-01-01",
            "monthly_revenue": -inf,
        },
        {
            "customer_id": "Ö'\"\\${x}",
            "country": "it's",
            "signup_date": "2025-02-30",
            "status": "churned ",
        },
        {
            "customer_id": "😀" * 65,
            "signup_date": "2025-03-09 02:30:00",
            "acquisition_channel": 'a,"b"\r\nc',
        },
    ],
    "activity_events": [
        {},
        {},
        {**_EVENT, "duration_minutes": inf, "events_in_session": -3},
        {**_EVENT, "event_time": "2026-01-10 08:00:00.000", "events_in_session": 9},
        {**_EVENT, "feature_name": "Billing", "events_in_session": 2**31 - 1},
        {**_EVENT, "feature_name": None},
        {**_EVENT, "feature_name": ""},
        {**_EVENT, "feature_name": "unlisted", "event_time": "2031-05-05"},
        {
            **_EVENT,
            "feature_name": "unlisted",
            "event_time": "2031-05-05 01:00:00",
            "session_id": "t",
        },
        {**_EVENT, "event_time": "2026-01-15"},
        {**_EVENT, "event_time": "2025-12-16", "session_id": "on the edge"},
        {
            **_EVENT,
            "event_time": "2025-12-15 23:59:59.999999",
            "session_id": "just outside",
        },
        {**_EVENT, "event_time": "2025-11-20", "session_id": "eight weeks ago"},
        {**_EVENT, "event_time": "2026-01-10T08:00:00"},
        {**_EVENT, "event_time": "2026-01-10 24:00:00"},
        {**_EVENT, "customer_id": "nobody", "event_time": "1999-01-01"},
    ],
    "transaction_events": [
        {},
        {**_PAYMENT, "days_late": 400},
        {**_PAYMENT, "days_late": 1},
        {**_PAYMENT, "status": "FAILED"},
        {**_PAYMENT, "status": "succeeded ", "amount": nan},
        {**_PAYMENT, "status": "succeeded ", "amount": None},
    ],
    "support_tickets": [
        {},
        {**_TICKET, "resolved_at": "2026-01-01", "satisfaction_score": 11.0},
        {**_TICKET, "priority": "HIGH"},
        {**_TICKET, "ticket_id": "ODD-U", "resolved_at": "soon", "category": "x" * 33},
        {**_TICKET, "ticket_id": "ODD-V", "opened_at": None},
        {**_TICKET, "ticket_id": "ODD-V"},
    ],
    "telecom_train": [
        {},
        {
            "customer_id": "77",
            "churn": "Yes",
            "monthly_revenue": " 1.5e1\t",
            "handsets": "-1",
            "handset_models": "2",
        },
        {
            "customer_id": "77",
            "churn": "yes",
            "monthly_revenue": "1d",
            "monthly_minutes": "1e999",
            "age_hh1": "--",
        },
        {
            "customer_id": "78",
            "churn": "No",
            "months_in_service": "-1",
            "occupation": " nan ",
        },
    ],
    "telecom_holdout": [
        {},
        {
            "customer_id": "77",
            "months_in_service": "121",
            "service_area": "only here",
            "marital_status": "it's",
        },
        {
            "customer_id": "77",
            "months_in_service": "120",
            "current_equipment_days": "-2",
        },
    ],
    "validation_scores": [
        {**_SCORES, "churn": 1, "boosted_deep": 0.5},
        {**_SCORES, "churn": 0, "boosted_deep": 0.5},
        {**_SCORES, "churn": 2, "boosted_deep": 0.5},
        {**_SCORES, "churn": 1, "boosted_deep": 1.5},
    ],
    "prediction_logs": [
        {**_PREDICTION, "explanation_json": '[{"feature": "a"}] and more'},
        {
            **_PREDICTION,
            "explanation_json": '[{"feature": "a"}, null]',
            "actual_churn": 7,
        },
        {**_PREDICTION, "explanation_json": '[{"feature": "a"}, 1]'},
        {
            **_PREDICTION,
            "explanation_json": "[{'feature': 'it\\'s', 'impact': 'high', 'message': 'm'}, {}]",
        },
        {
            **_PREDICTION,
            "customer_id": "odd-1",
            "churn_probability": nan,
            "actual_churn": 1,
        },
        {
            **_PREDICTION,
            "customer_id": "far out",
            "churn_probability": 1.5,
            "actual_churn": 1,
        },
        {**_PREDICTION, "model_source": "retired", "batch_id": "it's old"},
    ],
    "retention_actions": [
        _ACTION,
        {**_ACTION, "action_type": "write", "experiment_group": "treatment"},
        {**_ACTION, "customer_id": "odd-1", "churn_probability": nan},
        {**_ACTION, "batch_id": "no predictions", "churn_probability": inf},
    ],
    "scoring_requests": [
        {**_REQUEST, "customer_id": "ODD-1"},
        {**_REQUEST, "customer_id": "77", "model_source": "telecom"},
        {**_REQUEST, "customer_id": "nobody", "features": '{"recency_days": 3}'},
        {**_REQUEST, "customer_id": "ODD-1", "model_source": "retired"},
        {**_REQUEST, "features": "{}"},
        {**_REQUEST, "features": "{'recency_days': 3}"},
        {
            **_REQUEST,
            "features": '{"customer_id": 12, "recency_days": "1e300", "plan": 3, "tickets_90d": true}',
        },
        {
            **_REQUEST,
            "features": '{"customer_id": null, "recency_days": "NaN"}',
            "model_source": None,
        },
    ],
    "model_runs": [
        {**_RUN, "metrics_json": "[1]"},
        {**_RUN, "metrics_json": '{"average_precision": "0.9", "roc_auc": 0.7}'},
        {**_RUN, "metrics_json": '{"average_precision": 0.1'},
    ],
}


def write_with_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    """Copy the input tables, appending the edge-case rows to each."""
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_rows = [
            {source_table.column_names[0]: 10**9 + i, **row}
            for i, row in enumerate(EDGE_CASE_ROWS.get(name, ()))
        ]
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(extra_rows, source_table.schema)]
        )
        # Parquet statistics exclude NaN, which can cause incorrect results in DuckDB.
        pq.write_table(
            combined_table, target_dir / f"{name}.parquet", write_statistics=False
        )
