"""Test scoring request parsing and responses. All request bodies are synthetic; some are deliberately malformed."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from reviewmill.operators.serving import build_responses
from reviewmill.sources.inputs import InputTables
from reviewmill.sources.requests import parse_requests
from tests.support import datasets, plain
from tests.support.frames import create_df

REQUEST_SCHEMA = "request_id bigint, body string"

scalars = st.none() | st.booleans() | st.integers() | st.text(max_size=3)
records = (
    scalars
    | st.lists(scalars, max_size=2)
    | st.fixed_dictionaries(
        {},
        optional={
            "Review": st.none() | st.text(max_size=8),
            "review": scalars,
            "label_idx": scalars,
        },
    )
)
requests = st.fixed_dictionaries(
    {"dataframe_records": st.lists(records, max_size=4) | records},
    optional={"x": records},
)
whole = st.builds(
    json.dumps, requests, indent=st.sampled_from([None, 1]), ensure_ascii=st.booleans()
)
bodies = (
    whole
    | st.builds(
        lambda body, trim_length: body[:-trim_length], whole, st.integers(1, 20)
    )
    | st.builds(str.__add__, whole, st.text(' ,]}{"1', max_size=3))
)


def collect_parsed_texts(spark, request_bodies):
    parsed_df = parse_requests(
        create_df(spark, enumerate(request_bodies), REQUEST_SCHEMA).repartition(2)
    )
    return [row.texts for row in parsed_df.orderBy("request_id").collect()]


def test_parsing_matches_stdlib_json_on_edge_cases(spark):
    assert collect_parsed_texts(spark, datasets.EDGE_CASE_BODIES) == [
        plain.parse_request_texts(body) for body in datasets.EDGE_CASE_BODIES
    ]


@given(st.lists(bodies, min_size=60, max_size=80))
def test_parsing_matches_stdlib_json_on_generated_bodies(spark, values):
    assert collect_parsed_texts(spark, values) == [
        plain.parse_request_texts(body) for body in values
    ]


def test_responses_preserve_record_order_and_ignore_placeholder_label(
    spark, odd_folder
):
    large_batch = ["good", "bad", None] * 400
    request_bodies = [
        datasets.request_body("This lamp is amazing!", "Terrible kettle"),
        datasets.request_body(*large_batch),
        datasets.request_body(),
        "not json",
    ]
    requests_df = create_df(
        spark, list(enumerate(request_bodies)) * 3, REQUEST_SCHEMA
    ).repartition(4)
    assert sorted(
        build_responses(
            requests_df, InputTables(spark, odd_folder).model_in_service()
        ).collect()
    ) == [
        (0, '{"predictions":[1.0,0.0]}'),
        (1, '{"predictions":[' + ",".join(["1.0", "0.0", "null"] * 400) + "]}"),
        (2, '{"predictions":[]}'),
        (3, None),
    ]
